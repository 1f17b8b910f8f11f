"""Exact hard-negative mining for contrastive training, pruned by the angular triangle inequality.

An anchor's positives are its top-scoring rows with the same label. A hard negative has a different
label and scores just below a positive. Scores are inner products of vectors rounded down to
integers, so they do not depend on the order of summation.

Every vector is stored with its norm and its angles to a few reference directions. Anchor-row pairs
are then partitioned into tiles of bounded size. Within a tile, the angles bound the scores first
per block and then per row, and only pairs whose bounds overlap a target score window are scored
exactly. Each tile emits its top hits per window, and Spark ranks them across tiles. Only the
references are broadcast, and skewed labels or many duplicates just produce more tiles. Pruning
skips most of the work for clustered vectors, but little for uniform high-dimensional ones.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from airtide.llm.angle_bounds import (
    Vectors,
    compute_reference_angles,
    fit_reference_directions,
    search_tile,
)
from airtide.llm.batches import lists_to_matrix, prepare_workers, matrix_to_lists
from airtide.operators.columns import with_column_no_pushdown
from airtide.operators.keys import first_row_per_key, lookup_join, top_n_per_key
from airtide.schema import to_ddl
from airtide.session import stage

_HITS_SCHEMA = dict.fromkeys(
    ["anchor_id", "window_id", "ceiling", "row_id", "score"], "bigint"
)
_INT64_MAX = 2**63 - 1
# Small inputs are still split into one tile per core, subject to this minimum tile size.
_MIN_TILE_ROWS = 256


def build_angle_index(
    embeddings: DataFrame,
    is_anchor: Column,
    scale: float = 256,
    n_references: int = 8,
    sample_rows: int = 2_048,
) -> DataFrame:
    """Build an index of each valid row's integer ``vector``, ``norm``, ``angles`` and anchor flag.

    Each ``embedding`` component x is quantised to ``floor(scale * x)``. The reference directions
    are fitted on at most ``sample_rows`` rows, which affects speed but not results.

    Rows are dropped if their ``vec_id``, ``label`` or vector is null, a component is null or not
    finite, or the norm is so large that scores could overflow a long. Rows are deduplicated by id,
    keeping the first by label and vector. Vectors may differ in length and are zero-padded. Other
    columns are only used to evaluate ``is_anchor``, where null is treated as false.
    """
    prepare_workers(embeddings.sparkSession)
    embedding_expr = "CAST(embedding AS array<double>)"
    valid_rows = (
        embeddings.filter(f"forall({embedding_expr}, x -> abs(x) < double('Infinity'))")
        .select(
            F.col("vec_id").cast("long"),
            F.col("label").cast("string"),
            F.expr(
                f"transform({embedding_expr}, x -> floor({float(scale)}D * x)) AS vector"
            ),
            is_anchor.eqNullSafe(True).alias("is_anchor"),
        )
        .dropna()
    )
    vectors = stage(
        first_row_per_key(
            valid_rows,
            ["vec_id"],
            [F.col("label"), F.col("vector"), F.desc("is_anchor")],
        ).selectExpr(
            "*", "sqrt(aggregate(vector, 0D, (sum, x) -> sum + double(x) * x)) AS norm"
        )
    ).filter(F.col("norm") * F.col("norm") < 0.999 * _INT64_MAX)
    sample = (
        vectors.orderBy(F.xxhash64("vec_id"))
        .limit(sample_rows)
        .select("vector")
        .toArrow()
    )
    directions = fit_reference_directions(
        _to_padded_matrix(sample["vector"]), n_references
    )

    def with_angles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            components = _to_padded_matrix(batch["vector"], directions.shape[1])
            angles = compute_reference_angles(
                directions, components, batch["norm"].to_numpy()
            )
            yield batch.append_column("angles", matrix_to_lists(angles))

    schema = dict(vectors.dtypes) | {"angles": "array<float>"}
    return stage(vectors.mapInArrow(with_angles, to_ddl(schema)))


def mine_hard_negatives(
    index: DataFrame,
    n_positives: int = 5,
    n_negatives: int = 5,
    min_percent: int = 80,
    tile_rows: int = 16_384,
) -> DataFrame:
    """Mine (``anchor_id``, ``positive_id``, ``negative_id``) triplets from an angle index.

    ``index`` comes from :func:`build_angle_index`. Rows are ranked by descending score, then
    ascending id. An anchor's positives are the top ``n_positives`` other rows with its label. Each
    is paired with the top ``n_negatives`` rows with a different label whose ``negative_score`` is
    between ``min_percent`` and 100 percent of the ``positive_score``, with a 1-based ``rank``. A
    positive that scores below zero or has no such rows yields no triplets, and neither does an
    empty index. A tile holds at most about ``tile_rows`` anchors and as many rows.
    """
    anchors = index.filter("is_anchor")
    unbounded_window = f"array(struct(0L AS window_id, -{_INT64_MAX}L AS floor, {_INT64_MAX}L AS ceiling))"
    unbounded_anchors = anchors.withColumn("windows", F.expr(unbounded_window))
    positive_hits = _search_top_k(
        unbounded_anchors, index, True, n_positives, tile_rows
    ).filter("score >= 0")
    floor_expr = f"(CAST(score AS decimal(19)) * {min_percent} + 99) DIV 100"
    windows = positive_hits.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.expr(
            f"collect_list(struct(row_id AS window_id, {floor_expr} AS floor, score AS ceiling))"
        ).alias("windows")
    )
    negative_hits = _search_top_k(
        stage(anchors.join(windows, "vec_id")), index, False, n_negatives, tile_rows
    )
    return negative_hits.selectExpr(
        "anchor_id",
        "window_id AS positive_id",
        "rank",
        "row_id AS negative_id",
        "ceiling AS positive_score",
        "score AS negative_score",
    )


def _search_top_k(
    anchors: DataFrame, rows: DataFrame, same_label: bool, count: int, tile_rows: int
) -> DataFrame:
    """Return the top ``count`` rows in each of the anchors' ``windows``, with their ``rank``."""
    # ``pool`` is the blocking key, one per label in a same-label search. Each pool is tiled.
    pool = F.xxhash64("label") if same_label else F.lit(0)
    # Add the column through a generator so that a literal join key is not constant-folded.
    anchors, rows = (
        with_column_no_pushdown(df, "pool", pool) for df in (anchors, rows)
    )
    cores = rows.sparkSession.sparkContext.defaultParallelism
    parts_by_size = f"ceil(count(*) / {tile_rows})"
    parts_by_cores = f"least({cores}, ceil(count(*) / {_MIN_TILE_ROWS}))"
    anchor_parts = anchors.groupBy("pool").agg(
        F.expr(f"{parts_by_size} AS anchor_parts")
    )
    row_parts = rows.groupBy("pool").agg(
        F.expr(f"greatest({parts_by_size}, {parts_by_cores}) AS row_parts")
    )
    grid = stage(anchor_parts.join(row_parts, "pool"))
    n_tiles = grid.agg(F.expr("sum(anchor_parts * row_parts)")).first()[0] or 1

    def group_by_tile(
        df: DataFrame, hash_axis: str, replicate_axis: str
    ) -> GroupedData:
        tile_cols = ["pool", "anchor_part", "row_part"]
        return (
            lookup_join(df, grid, ["pool"], "vec_id")
            .selectExpr(
                *(f"{name} AS {name}" for name in df.columns),
                f"pmod(xxhash64(vec_id), {hash_axis}_parts) AS {hash_axis}_part",
                f"explode(sequence(0, {replicate_axis}_parts - 1)) AS {replicate_axis}_part",
            )
            # Tiles are small but CPU-heavy, so data size must not determine the partition count.
            .repartition(min(4 * n_tiles, 8 * cores), *tile_cols)
            .groupBy(*tile_cols)
        )

    hits = (
        group_by_tile(anchors, "anchor", "row")
        .cogroup(group_by_tile(rows, "row", "anchor"))
        .applyInArrow(partial(_find_tile_hits, same_label, count), to_ddl(_HITS_SCHEMA))
    )
    order = [F.desc("score"), F.asc("row_id")]
    return top_n_per_key(hits, ["anchor_id", "window_id"], order, count, "rank")


def _find_tile_hits(
    same_label: bool, count: int, anchors: pa.Table, rows: pa.Table
) -> pa.Table:
    if not len(anchors) or not len(rows):
        return pa.table({})
    width = pc.max(pc.list_value_length(anchors["vector"])).as_py()
    labels = rows["label"].unique()

    def to_vectors(table: pa.Table) -> Vectors:
        return Vectors(
            table["vec_id"].to_numpy(),
            pc.index_in(table["label"], labels).fill_null(-1).to_numpy(),
            _to_padded_matrix(table["vector"], width),
            table["norm"].to_numpy(),
            lists_to_matrix(table["angles"]),
        )

    window_counts = pc.list_value_length(anchors["windows"]).to_numpy()
    is_window = np.arange(window_counts.max()) < window_counts[:, None]
    # Pad unused window slots with a lower bound that no score can reach.
    window_id, floor, ceiling = windows = np.full((3, *is_window.shape), _INT64_MAX)
    windows[:, is_window] = [
        f.to_numpy() for f in pc.list_flatten(anchors["windows"]).flatten()
    ]
    hits = search_tile(
        to_vectors(anchors), floor, ceiling, to_vectors(rows), same_label, count
    )
    anchor_id = anchors["vec_id"].take(hits.window // window_counts.max())
    columns = (
        anchor_id,
        window_id.take(hits.window),
        ceiling.take(hits.window),
        *hits[1:],
    )
    return pa.table([*columns], [*_HITS_SCHEMA])


def _to_padded_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int | None = None
) -> np.ndarray:
    """Convert lists to matrix rows, zero-padded to ``width`` (default: the longest list).

    Components beyond ``width`` are truncated, as they would only be multiplied by zeros.
    """
    sizes = np.asarray(pc.list_value_length(vectors), np.int64)
    width = sizes.max(initial=0) if width is None else width
    if sizes.max(initial=0) > width:
        vectors = pc.list_slice(vectors, 0, width) if width else vectors[:0]
    matrix = np.zeros((len(sizes), width), np.int64)
    matrix[np.arange(width) < sizes[:, None]] = np.asarray(pc.list_flatten(vectors))
    return matrix
