"""Store a corpus as a single compressed stream of token ids with random access.

Documents are ordered by ``doc_id``, each terminated by an end id. The stream is written in
*parts*, one per task. Each part consists of *shards* of whole documents, each with its own Re-Pair
:class:`~airtide.llm.grammar.Grammar`. The output directory contains:

``shards/``  Parquet, one row per shard: its ``part``, its ``start`` in that part, ``n_tokens``,
             ``doc_ids`` with their ``doc_offsets``, and the grammar's arrays as binary columns.
``parts/``   Parquet, one row per part: its token offset in the stream. It is written last, so
             its presence marks the output as complete.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtide.llm.batches import (
    BATCH_BYTES,
    rebatch_by_text_size,
    sizes_to_offsets,
    to_binary_array,
)
from airtide.llm.documents import select_texts
from airtide.llm.grammar import FIELDS, Grammar
from airtide.llm.tokenizing import SharedTokenizer
from airtide.session import LARGE_ROW_PARQUET_OPTIONS, stage

# Caps the parts table, which is collected and broadcast. Past this limit, parts get larger instead.
MAX_PARTS = 200_000

_SHARD_SCHEMA = pa.schema(
    {
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "doc_offsets": pa.list_(pa.int64()),
        **dict.fromkeys(FIELDS, pa.binary()),
    }
)
_SHARD_DDL = (
    "start long, n_tokens long, doc_ids array<long>, doc_offsets array<long>, "
    + ", ".join(f"{name} binary" for name in FIELDS)
)
_PART_DDL = "part int, part_start long"
# Block size, in tokens, for the equi-join that matches requested ranges to their shards.
_LOOKUP_BLOCK = 1 << 20


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    shard_tokens: int = 1 << 19,
    part_bytes: int = 32 << 20,
) -> None:
    """Encode ``docs`` and write them under ``path``, which must not contain previous output.

    A null or empty text is stored as just ``end_id``. Rows with a null id come first, rows with the
    same id are ordered by text, and duplicate rows are kept. A shard ends with the document that
    brings it to at least ``shard_tokens``; a part covers about ``part_bytes`` of text. Empty input
    produces an output with no shards. Other columns are ignored.
    """
    spark = docs.sparkSession
    texts = select_texts(docs)
    tokenizer = SharedTokenizer.load(spark, tokenizer_path)
    (total_bytes,) = texts.agg(F.sum(F.octet_length("text"))).first()
    n_parts = max(
        math.ceil((total_bytes or 0) / part_bytes),
        spark.sparkContext.defaultParallelism,
    )
    (
        texts.repartitionByRange(min(n_parts, MAX_PARTS), "doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(
            partial(_compress_shards, tokenizer, end_id, shard_tokens), _SHARD_DDL
        )
        .withColumn("part", F.spark_partition_id())
        .write.options(**LARGE_ROW_PARQUET_OPTIONS)
        .parquet(f"{path}/shards")
    )
    totals = sorted(_read_shards(spark, path).groupBy("part").sum("n_tokens").collect())
    starts = accumulate((total for _, total in totals), initial=0)
    parts = [(part, start) for (part, _), start in zip(totals, starts)]
    spark.createDataFrame(parts, _PART_DDL).coalesce(1).write.parquet(f"{path}/parts")


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read all documents as ``doc_id``, ``start`` (stream offset), ``n_tokens`` and ``ids``.

    The ids are little-endian unsigned 32-bit integers and include the end id. No shuffle is needed.
    """
    return _read_shards_with_global_offsets(spark, path).mapInArrow(
        _decompress_documents, "doc_id long, start long, n_tokens long, ids binary"
    )


def read_token_ranges(path: str, ranges: DataFrame) -> DataFrame:
    """Read the ``ids`` of each distinct (``start``, ``stop``) range without decoding the rest.

    A range may span documents and shards. It is clipped to the stream, and produces no row if it is
    empty, is outside the stream or has a null bound. Only parts that overlap a range are scanned.
    """

    def explode_blocks(start: str, stop: str) -> list:
        bounds = (
            F.expr(f"{pos} DIV {_LOOKUP_BLOCK}") for pos in (start, f"({stop} - 1)")
        )
        return ["*", F.explode(F.sequence(*bounds)).alias("block")]

    requested_ranges = stage(
        ranges.selectExpr("bigint(start) AS low", "bigint(stop) AS high").filter(
            "low < high"
        )
    )
    part_filter = F.col("part").isin(_find_overlapping_parts(path, requested_ranges))
    shards = _read_shards_with_global_offsets(ranges.sparkSession, path).filter(
        part_filter
    )
    shard_blocks = shards.selectExpr("start", "start + n_tokens AS stop").select(
        explode_blocks("start", "stop")
    )
    shard_ranges = (
        requested_ranges.select(explode_blocks("low", "high"))
        .join(shard_blocks, "block")
        .filter("low < stop AND start < high")
        .select("start", "low", "high")
        .distinct()
    )
    matched_shards = shards.join(shard_ranges, "start", "left_semi")
    fragments = (
        matched_shards.groupBy("start")
        .cogroup(shard_ranges.withColumnRenamed("start", "shard").groupBy("shard"))
        .applyInArrow(
            _decompress_ranges, "start long, stop long, shard long, ids binary"
        )
    )
    sorted_fragments = F.sort_array(F.collect_list(F.struct("shard", "ids")))
    merged_ids = F.aggregate(
        sorted_fragments, F.lit(b""), lambda acc, x: F.concat(acc, x.ids)
    )
    return fragments.groupBy("start", "stop").agg(merged_ids.alias("ids"))


def _read_shards(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(f"{_SHARD_DDL}, part int").parquet(f"{path}/shards")


def _read_parts(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_PART_DDL).parquet(f"{path}/parts")


def _find_overlapping_parts(path: str, ranges: DataFrame) -> list[int]:
    parts = sorted(_read_parts(ranges.sparkSession, path).collect())
    part_boundaries = np.array([start for _, start in parts[1:]], np.int64)

    @F.arrow_udf("long")
    def find_part_index(positions: pa.Array) -> pa.Array:
        return pa.array(part_boundaries.searchsorted(positions, side="right"))

    part_indices = ranges.select(
        F.explode(
            F.sequence(find_part_index("low"), find_part_index(F.col("high") - 1))
        )
    )
    return (
        [parts[index].part for (index,) in part_indices.distinct().collect()]
        if parts
        else []
    )


def _read_shards_with_global_offsets(spark: SparkSession, path: str) -> DataFrame:
    """Read the shards, with ``start`` relative to the beginning of the stream."""
    return (
        _read_shards(spark, path)
        .join(F.broadcast(_read_parts(spark, path)), "part")
        .withColumn("start", F.col("part_start") + F.col("start"))
        .drop("part_start")
    )


def _compress_shards(
    tokenizer: SharedTokenizer,
    end_id: int,
    shard_tokens: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def build_shard() -> pa.RecordBatch:
        offsets = sizes_to_offsets([len(ids) for ids in documents])
        metadata = dict(
            start=start, n_tokens=stop - start, doc_ids=doc_ids, doc_offsets=offsets
        )
        grammar = Grammar.compress(np.concatenate(documents))
        return pa.RecordBatch.from_pylist(
            [metadata | grammar.to_bytes()], _SHARD_SCHEMA
        )

    start, stop, doc_ids, documents = 0, 0, [], []
    for batch in rebatch_by_text_size(batches, BATCH_BYTES):
        ids, offsets = tokenizer.encoder().encode(batch["text"], end_id)
        for doc_id, (doc_start, doc_stop) in zip(
            batch["doc_id"].to_pylist(), pairwise(offsets.tolist())
        ):
            doc_ids.append(doc_id)
            documents.append(ids[doc_start:doc_stop])
            stop += doc_stop - doc_start
            if stop - start >= shard_tokens:
                yield build_shard()
                start, doc_ids, documents = stop, [], []
    if documents:
        yield build_shard()


def _decompress_documents(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(len(batch)):
            (shard,) = batch.slice(row, 1).to_pylist()
            offsets = np.array(shard["doc_offsets"])
            ids = Grammar.from_bytes(shard).expand(0, shard["n_tokens"])
            yield pa.record_batch(
                {
                    "doc_id": pa.array(shard["doc_ids"], pa.int64()),
                    "start": shard["start"] + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": to_binary_array(ids, offsets),
                }
            )


def _decompress_ranges(shards: pa.Table, ranges: pa.Table) -> pa.Table:
    (shard,) = shards.to_pylist()
    grammar = Grammar.from_bytes(shard)
    lows, highs = (
        np.clip(
            ranges[bound].to_numpy() - shard["start"], 0, shard["n_tokens"]
        ).tolist()
        for bound in ("low", "high")
    )
    ids = [grammar.expand(low, high).tobytes() for low, high in zip(lows, highs)]
    return pa.table(
        {
            "start": ranges["low"],
            "stop": ranges["high"],
            "shard": ranges["shard"],
            "ids": ids,
        }
    )
