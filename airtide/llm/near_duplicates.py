"""Near-duplicate detection with MinHash LSH, odd sketch filtering and exact Jaccard verification.

1. Documents with identical shingle sets are collapsed into one equivalence *class*.
2. Classes with the same band key share a bucket. Each is compared with its bucket's pivot (the
   most representative member), which connects a group of near duplicates in linear time.
3. Buckets that still span several components are searched exhaustively, in bounded-size tiles.

A pair's shingle sets are fetched only if its sketch distance shows that it may meet the threshold.
Joins are salted for classes, buckets and pivots that are too large for a single task.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airtide.llm.batches import (
    rebatch_by_text_size,
    lists_to_matrix,
    sizes_to_offsets,
    prepare_workers,
    matrix_to_lists,
)
from airtide.llm.components import connected_components, with_component_id
from airtide.llm.documents import join_by_key, row_key, select_texts, anti_join_by_key
from airtide.llm.hot_keys import HotKeys
from airtide.llm.odd_sketches import MinHashSketcher, hamming_distances, shingle_sets
from airtide.llm.tiles import find_edges_in_tiles, shares_earlier_band
from airtide.session import stage

_BATCH_BYTES = 2 << 20


@dataclass(frozen=True)
class NearDuplicateConfig:
    """Similarity threshold and search settings for near-duplicate detection.

    Two sets of ``shingle_words``-word shingles match if their Jaccard similarity is at least
    ``percent`` percent. ``block_rows`` limits a bucket's rows per task and does not affect results.
    """

    shingle_words: int = 5
    percent: int = 75
    sketcher: MinHashSketcher = MinHashSketcher()
    block_rows: int = 256

    def reached(self, intersection_size, size, other_size):
        """Return whether two sets with these sizes and overlap meet the Jaccard threshold."""
        return 100 * intersection_size >= self.percent * (
            size + other_size - intersection_size
        )

    @property
    def max_distance(self) -> int:
        """The maximum Hamming distance expected between the sketches of matching sets."""
        return self.sketcher.max_distance(self.percent / 100)


def near_duplicate_groups(
    docs: DataFrame, config: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` in the connected component; that document is kept.
    A text that is null or has no words matches nothing and is kept. Duplicate rows each produce an
    output row. A row with a null id is matched normally but is kept only if no row in its component
    has an id. Texts are never truncated, empty input gives empty output, and other columns are
    ignored.
    """
    return _assign_duplicate_groups(docs, config).select(
        "key.doc_id", "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame, config: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, that :func:`near_duplicate_groups` marks as kept.

    Kept rows with the same id and text are deduplicated to a single row.
    """
    key_counts = _assign_duplicate_groups(docs, config).groupBy("key", "kept").count()
    duplicate_keys = stage(key_counts.filter("NOT kept OR count > 1"))
    unique_docs = anti_join_by_key(docs, duplicate_keys)
    if duplicate_keys.filter("kept").isEmpty():
        return unique_docs
    repeated_docs = join_by_key(
        docs, duplicate_keys.filter("kept").select("key"), "left_semi"
    )
    deduplicated = repeated_docs.groupBy(row_key()).agg(
        F.any_value(F.struct("*")).alias("row")
    )
    return unique_docs.union(deduplicated.select("row.*"))


def _assign_duplicate_groups(docs: DataFrame, config: NearDuplicateConfig) -> DataFrame:
    prepare_workers(docs.sparkSession)
    texts = select_texts(docs)
    signatures = stage(
        texts.select(row_key(), "text").mapInArrow(
            partial(_compute_signatures, config),
            "key struct<doc_id: long, text_hash: long>, n_shingles long, digest binary,"
            " bands array<long>, sketch array<long>",
        )
    )
    # Materialize the generated ids so that they stay stable when tasks are rerun.
    classes = stage(
        signatures.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(
            F.min("key.doc_id").alias("first_doc"),
            F.count("*").alias("size"),
            *(
                F.any_value(name).alias(name)
                for name in ("key", "n_shingles", "bands", "sketch")
            ),
        )
        .withColumn("id", F.monotonically_increasing_id())
    )
    members, hot_buckets, hot_pivots = _find_candidate_buckets(classes)
    candidate_keys = classes.join(members, "id", "left_semi").select("key", "id")
    sets = stage(
        join_by_key(texts, candidate_keys)
        .select("id", "text")
        .dropDuplicates(["id"])
        .mapInArrow(
            partial(_compute_shingle_sets, config), "id long, shingles array<long>"
        )
    )
    pivot_edges = stage(_find_pivot_edges(members, hot_pivots, classes, sets, config))
    grouped_members = members.join(connected_components(pivot_edges), "id", "left")
    edges = pivot_edges.union(
        _find_remaining_edges(grouped_members, hot_buckets, classes, sets, config)
    )
    components = with_component_id(
        classes.select("id", "digest", "first_doc"), edges, "first_doc"
    )
    # Texts without words have no class and all share one digest, which would skew the join.
    empty_docs = signatures.filter("n_shingles = 0").withColumn(
        "component_id", F.col("key.doc_id")
    )
    return (
        HotKeys.among(classes, "digest")
        .join(
            signatures.filter("n_shingles > 0"),
            stage(components.select("digest", "component_id")),
            "key",
        )
        .unionByName(empty_docs)
        .selectExpr(
            "key", "n_shingles", "component_id", "key.doc_id <=> component_id AS kept"
        )
    )


def _find_candidate_buckets(classes: DataFrame) -> tuple[DataFrame, HotKeys, HotKeys]:
    """Return the members of non-singleton buckets, the hot buckets and the hot pivots.

    Each member row includes its bucket's ``size`` and ``pivot``. The pivot is the member with the
    largest total bucket size, which among edited copies is typically the original.
    """
    members = classes.select("id", F.posexplode("bands").alias("band", "bucket"))
    bucket_sizes = stage(
        members.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    )
    hot_buckets = HotKeys.among(bucket_sizes, "bucket")
    total_size = F.sum("size").over(Window.partitionBy("id"))
    scored_members = stage(
        hot_buckets.join(members, bucket_sizes, "id").withColumn("company", total_size)
    )
    pivot_id = F.max(F.struct("company", "id")).id.alias("pivot")
    pivots = stage(scored_members.groupBy("bucket", "size").agg(pivot_id))
    pivot_sizes = pivots.groupBy(F.col("pivot").alias("other")).agg(
        F.sum("size").alias("size")
    )
    members_with_pivot = stage(
        hot_buckets.join(scored_members.drop("company", "size"), pivots, "id")
    )
    return members_with_pivot, hot_buckets, HotKeys.among(pivot_sizes, "other")


def _find_pivot_edges(
    members: DataFrame,
    hot_pivots: HotKeys,
    classes: DataFrame,
    sets: DataFrame,
    config: NearDuplicateConfig,
) -> DataFrame:
    def join_both_sides(pairs: DataFrame, lookup: DataFrame, column: str) -> DataFrame:
        values = lookup.select("id", column)
        return hot_pivots.join(
            pairs.join(values, "id"), values.toDF("other", f"other_{column}"), "id"
        )

    pairs = (
        members.filter("id != pivot")
        .select("id", F.col("pivot").alias("other"))
        .distinct()
    )
    differing_bits = F.zip_with(
        "sketch", "other_sketch", lambda a, b: F.bit_count(a.bitwiseXOR(b))
    )
    distance = F.aggregate(differing_bits, F.lit(0), lambda acc, bits: acc + bits)
    candidates = join_both_sides(pairs, classes, "sketch").filter(
        distance <= config.max_distance
    )
    intersection = F.array_intersect("shingles", "other_shingles")
    sizes = (
        F.size(column).cast("long")
        for column in (intersection, "shingles", "other_shingles")
    )
    pairs_with_shingles = join_both_sides(
        candidates.select("id", "other"), sets, "shingles"
    )
    return pairs_with_shingles.filter(config.reached(*sizes)).select("id", "other")


def _find_remaining_edges(
    members: DataFrame,
    hot_buckets: HotKeys,
    classes: DataFrame,
    sets: DataFrame,
    config: NearDuplicateConfig,
) -> DataFrame:
    """Find enough edges to connect similar bucket members that are still in separate components."""
    non_pivots = members.filter("id != pivot AND size > 2")
    group = F.coalesce("group", "id")
    mixed_buckets = (
        non_pivots.groupBy("bucket")
        .agg((F.min(group) < F.max(group)).alias("mixed"))
        .filter("mixed")
    )
    unresolved = stage(
        hot_buckets.join(non_pivots, stage(mixed_buckets), "id", "left_semi")
    )

    # Documents that share boilerplate can fill a bucket without being similar. A shingle unique to
    # one member cannot be in any intersection, which prunes most of them without comparing pairs.
    is_large_bucket = F.col("size") > config.block_rows
    unique_shingle_counts = (
        sets.join(unresolved.filter(is_large_bucket), "id", "left_semi")
        .select("id", F.explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("id").alias("id"), F.count("*").alias("holders"))
        .filter("holders = 1")
        .groupBy("id")
        .agg(F.count("*").alias("own"))
    )
    signatures = classes.select("id", "n_shingles", "bands", "sketch")
    max_overlap = F.col("n_shingles") - F.coalesce(
        F.when(is_large_bucket, F.col("own")), F.lit(0)
    )
    candidates = (
        unresolved.join(signatures, "id")
        .join(unique_shingle_counts, "id", "left")
        .select(
            "band",
            "bucket",
            "group",
            *signatures.columns,
            max_overlap.alias("shareable"),
        )
        .filter(
            config.reached(F.col("shareable"), F.col("n_shingles"), F.col("shareable"))
        )
    )
    prefilter = partial(_filter_candidates, config, config.max_distance)
    verify = partial(_verify_candidates, config)
    edges = find_edges_in_tiles(
        stage(candidates), sets, prefilter, verify, config.block_rows
    )
    return edges.select("id", "other")


def _compute_signatures(
    config: NearDuplicateConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches, _BATCH_BYTES):
        sets = shingle_sets(batch["text"], config.shingle_words)
        bands, sketches = config.sketcher.sign(sets)
        yield pa.record_batch(
            {
                "key": batch["key"],
                "n_shingles": [len(shingle_set) for shingle_set in sets],
                "digest": [xxhash.xxh3_128_digest(shingle_set) for shingle_set in sets],
                "bands": matrix_to_lists(bands),
                "sketch": matrix_to_lists(sketches),
            }
        )


def _compute_shingle_sets(
    config: NearDuplicateConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches, _BATCH_BYTES):
        sets = shingle_sets(batch["text"], config.shingle_words)
        offsets = sizes_to_offsets([len(shingle_set) for shingle_set in sets])
        shingles = pa.ListArray.from_arrays(offsets, np.concatenate(sets))
        yield pa.record_batch({"id": batch["id"], "shingles": shingles})


def _filter_candidates(
    config: NearDuplicateConfig, max_distance: int, rows: pa.Table, columns: pa.Table
) -> np.ndarray:
    distance = hamming_distances(
        lists_to_matrix(rows["sketch"]), lists_to_matrix(columns["sketch"])
    )
    max_overlap = np.minimum.outer(
        rows["shareable"].to_numpy(), columns["shareable"].to_numpy()
    )
    sizes = rows["n_shingles"].to_numpy()[:, None], columns["n_shingles"].to_numpy()
    candidate_mask = (distance <= max_distance) & config.reached(max_overlap, *sizes)
    if not candidate_mask.any():
        return candidate_mask
    band = rows["band"][0].as_py()
    earlier_bands = (
        lists_to_matrix(side["bands"])[:, :band] for side in (rows, columns)
    )
    return candidate_mask & ~shares_earlier_band(*earlier_bands, candidate_mask)


def _verify_candidates(
    config: NearDuplicateConfig,
    rows: pa.Table,
    columns: pa.Table,
    candidate_mask: np.ndarray,
) -> np.ndarray:
    row_sets, column_sets = (side["shingles"].to_numpy() for side in (rows, columns))
    edge_mask = np.zeros_like(candidate_mask)
    for row, column in np.argwhere(candidate_mask):
        left, right = row_sets[row], column_sets[column]
        intersection_size = np.count_nonzero(
            left.take(left.searchsorted(right), mode="clip") == right
        )
        edge_mask[row, column] = config.reached(
            intersection_size, len(left), len(right)
        )
    return edge_mask
