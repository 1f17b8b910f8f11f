"""Find near-duplicate embeddings, using binary codes to select candidates for exact comparison.

Vectors are quantized with :mod:`~airtide.llm.rotation_codes`, and only the codes are replicated
into LSH buckets. Within a bucket, pairs whose upper confidence bound is below the threshold are
pruned. The vectors of the remaining pairs are fetched and compared in double precision.

Vectors near the pivot of an oversized bucket form a *cluster* (the ``crowd`` column), whose pairs
would collide in many bands. These pairs are skipped in the regular bands and compared once in a
dedicated bucket. Vectors within half the threshold angle of a pivot form a *clique* (the ``group``
column). By the triangle inequality they are all linked to each other, so their links are counted
without pairwise comparison.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtide.llm.batches import lists_to_matrix, prepare_workers, matrix_to_lists
from airtide.llm.components import with_component_id
from airtide.llm.rotation_codes import Banding, Quantizer
from airtide.llm.tiles import find_edges_in_tiles, shares_earlier_band
from airtide.operators.keys import lookup_join, salted_join
from airtide.session import stage

# Number of bands per pass, which limits how many copies of each code are shuffled at a time.
BANDS_AT_ONCE = 32

_CROWD_BAND = -1
_ENCODED_AT_ONCE = 1024
# Margin that prevents floating-point error from wrongly including a vector in a clique.
_ROUNDING_GUARD = 1e-9


@dataclass(frozen=True)
class VectorSearchConfig:
    """Similarity threshold and search parameters for near-duplicate vectors.

    Pairs with a similarity of at least ``cosine`` are linked. LSH misses a pair exactly at the
    threshold with probability at most ``miss_rate``, and closer pairs far less often. Upper
    confidence bounds are ``deviations`` standard errors above the estimates. Buckets are sized for
    ``block_rows`` vectors, and larger ones are split.
    """

    cosine: float = 0.9
    miss_rate: float = 1e-4
    deviations: float = 5.0
    min_bits: int = 256
    block_rows: int = 768
    seed: int = 42

    def __post_init__(self):
        if not (0 < self.cosine <= 1 and 0 < self.miss_rate < 1):
            raise ValueError("cosine must lie in (0, 1] and miss_rate in (0, 1)")

    def quantizer(self, dims: int) -> Quantizer:
        """Return the quantizer for vectors with ``dims`` dimensions."""
        return Quantizer(dims, self.min_bits, self.seed)

    def banding(self, num_vectors: int) -> Banding:
        """Return LSH bands that maintain the target bucket size and miss rate as the table grows."""
        band_bits = max(0, math.ceil(math.log2(max(num_vectors, 1) / self.block_rows)))
        return Banding.reaching(
            self.cosine, self.miss_rate, band_bits, 2 * self.min_bits, self.seed
        )


def similar_vector_groups(
    vectors: DataFrame, config: VectorSearchConfig = VectorSearchConfig()
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row of ``vectors``.

    ``n_links`` counts the other rows linked directly. ``component_id`` is the smallest ``vec_id``
    in the connected component, and that vector is kept. Pairs below the threshold are never linked.

    The threshold is inclusive. An ``embedding`` that is null, empty or all zeros, or contains a
    null or non-finite value, has no links. Vectors of different dimensions are never linked.
    Duplicate rows are treated as separate vectors and linked to each other. A row with a null id is
    kept only if its component has no non-null id. Other columns are ignored, and empty input gives
    empty output.
    """
    prepare_workers(vectors.sparkSession)
    is_float32 = vectors.select("embedding").dtypes[0][1] == "array<float>"
    values = F.col("embedding").cast("array<float>" if is_float32 else "array<double>")
    is_finite = F.forall(
        values, lambda value: F.coalesce(F.abs(value) < math.inf, F.lit(False))
    )
    is_valid = is_finite & F.exists(values, lambda value: value != 0)
    # Materialize the generated ids so that they stay stable across task retries.
    rows = stage(
        vectors.select(
            F.col("vec_id").cast("long"),
            F.when(is_valid, values).alias("embedding"),
            F.monotonically_increasing_id().alias("id"),
        )
    )
    payloads = rows.filter("embedding IS NOT NULL").select("id", "embedding")
    banding = config.banding(rows.count())
    codes = stage(
        payloads.mapInArrow(
            partial(_encode, config, banding),
            "id long, dims int, code array<long>, factors array<float>, keys array<long>",
        )
    )

    def assign_buckets(codes: DataFrame) -> DataFrame:
        exploded = codes.select("*", F.posexplode("keys").alias("band", "key"))
        return exploded.withColumn("bucket", F.xxhash64("dims", "key")).drop(
            "keys", "key"
        )

    clusters = stage(_cluster_by_pivot(assign_buckets(codes), payloads, config))
    clustered_codes = stage(codes.join(clusters, "id", "left"))
    band_members = (
        assign_buckets(clustered_codes)
        .withColumn("group", F.col("crowd"))
        .drop("crowd", "pivot")
    )
    cluster_bucket_columns = {"band": F.lit(_CROWD_BAND), "bucket": F.col("crowd")}
    cluster_members = clustered_codes.filter("crowd IS NOT NULL").withColumns(
        cluster_bucket_columns
    )
    members = band_members.union(cluster_members.select(*band_members.columns))
    filter_fn = partial(_filter_candidates, config, banding)
    verify_fn = partial(_verify_candidates, config)

    def find_edges_for_bands(first_band: int) -> DataFrame:
        pass_members = members.filter(
            F.col("band").between(first_band, first_band + BANDS_AT_ONCE - 1)
        )
        return stage(
            find_edges_in_tiles(
                pass_members, payloads, filter_fn, verify_fn, config.block_rows
            )
        )

    clique_members = clusters.filter("group IS NOT NULL")
    clique_degrees = stage(
        clique_members.groupBy("group").agg((F.count("*") - 1).alias("n_links"))
    )
    edges = reduce(
        DataFrame.union,
        map(find_edges_for_bands, range(_CROWD_BAND, banding.bands, BANDS_AT_ONCE)),
        lookup_join(clique_members, clique_degrees, ["group"], "id").selectExpr(
            "id", "n_links", "pivot AS other"
        ),
    )
    degrees = edges.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    return (
        with_component_id(rows.select("id", "vec_id"), edges, "vec_id")
        .join(degrees, "id", "left")
        .selectExpr(
            "vec_id",
            "coalesce(n_links, 0) AS n_links",
            "component_id",
            "vec_id <=> component_id AS kept",
        )
    )


def _cluster_by_pivot(
    members: DataFrame, payloads: DataFrame, config: VectorSearchConfig
) -> DataFrame:
    """Assign each ``id`` near a pivot to a cluster (``crowd``).

    Clique members also get a ``group`` and ``pivot``. A pivot is the bucket member with the
    smallest id hash, so buckets dominated by the same cluster usually choose the same pivot. A
    clique is fully contained in its pivot's cluster. Cluster and clique ids are negative to avoid
    collisions with row ids.
    """
    oversized_buckets = stage(
        members.groupBy("band", "bucket")
        .agg(
            F.count("*").alias("size"), F.min_by("id", F.xxhash64("id")).alias("pivot")
        )
        .filter(F.col("size") > 2 * config.block_rows)
    )
    pivot_vectors = payloads.toDF("pivot", "centre").join(
        oversized_buckets, "pivot", "left_semi"
    )
    candidates = lookup_join(
        members, oversized_buckets, ["band", "bucket"], "id"
    ).select("id", "pivot")
    similarities = stage(
        salted_join(
            candidates.distinct().join(payloads, "id"), pivot_vectors, ["pivot"], "id"
        ).select(
            "id",
            "pivot",
            F.arrow_udf(_cosine_similarities, "double")("embedding", "centre").alias(
                "cos"
            ),
        )
    )

    def assign_pivots(min_cosine: float) -> DataFrame:
        matches = similarities.filter(F.col("cos") >= min_cosine)
        return matches.groupBy("id").agg(
            F.min_by("pivot", F.xxhash64("pivot")).alias("pivot")
        )

    angle = math.acos(config.cosine)
    cluster_assignments = stage(
        assign_pivots(math.cos(1.5 * angle)).toDF("id", "leader")
    )
    clique_assignments = assign_pivots(math.cos(angle / 2) + _ROUNDING_GUARD)
    pivot_leaders = cluster_assignments.toDF("pivot", "pivot_leader").join(
        oversized_buckets, "pivot", "left_semi"
    )
    return cluster_assignments.join(
        salted_join(clique_assignments, pivot_leaders, ["pivot"], "id"), "id", "left"
    ).selectExpr(
        "id",
        "pivot",
        "-1 - pivot AS group",
        "-1 - coalesce(pivot_leader, leader) AS crowd",
    )


def _encode(
    config: VectorSearchConfig, banding: Banding, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for dims, rows in _batch_by_dimension(batch["embedding"]):
            vectors, norms = _rescale_vectors(batch["embedding"].take(rows))
            codes, factors = config.quantizer(dims).encode(vectors / norms[:, None])
            yield pa.record_batch(
                {
                    "id": batch["id"].take(rows),
                    "dims": np.full(len(rows), dims, np.int32),
                    "code": matrix_to_lists(codes),
                    "factors": matrix_to_lists(factors),
                    "keys": matrix_to_lists(banding.keys(codes)),
                }
            )


def _filter_candidates(
    config: VectorSearchConfig, banding: Banding, rows: pa.Table, columns: pa.Table
) -> np.ndarray:
    quantizer = config.quantizer(rows["dims"][0].as_py())
    band = rows["band"][0].as_py()
    codes, other_codes = (lists_to_matrix(side["code"]) for side in (rows, columns))
    factors, other_factors = (
        lists_to_matrix(side["factors"]) for side in (rows, columns)
    )
    estimate = quantizer.estimate(codes, factors, other_codes, other_factors)
    margin = config.deviations * quantizer.error(factors, other_factors, config.cosine)
    candidate_mask = estimate + margin >= config.cosine
    earlier_keys = (
        banding.keys(side)[:, : max(band, 0)] for side in (codes, other_codes)
    )
    return candidate_mask & ~shares_earlier_band(*earlier_keys, candidate_mask)


def _verify_candidates(
    config: VectorSearchConfig,
    rows: pa.Table,
    columns: pa.Table,
    candidate_mask: np.ndarray,
) -> np.ndarray:
    (left, left_norms), (right, right_norms) = _rescale_vectors(
        rows["embedding"]
    ), _rescale_vectors(columns["embedding"])
    return candidate_mask & (
        left @ right.T / np.outer(left_norms, right_norms) >= config.cosine
    )


def _cosine_similarities(vectors: pa.Array, others: pa.Array) -> pa.Array:
    cosines = np.empty(len(vectors))
    for _, rows in _batch_by_dimension(vectors):
        left, left_norms = _rescale_vectors(vectors.take(rows))
        right, right_norms = _rescale_vectors(others.take(rows))
        cosines[rows] = np.vecdot(left, right) / (left_norms * right_norms)
    return pa.array(cosines)


def _batch_by_dimension(vectors: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the dimension and row indices of each size-limited batch of equal-length vectors."""
    lengths = pc.list_value_length(vectors).to_numpy()
    for dims in np.unique(lengths).tolist():
        rows = np.flatnonzero(lengths == dims)
        for start in range(0, len(rows), _ENCODED_AT_ONCE):
            yield dims, rows[start : start + _ENCODED_AT_ONCE]


def _rescale_vectors(
    vectors: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return rescaled float64 vectors and their norms.

    Scaling by a power of two prevents overflow without introducing rounding error.
    """
    matrix = lists_to_matrix(vectors).astype(np.float64)
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix, np.linalg.norm(matrix, axis=1)
