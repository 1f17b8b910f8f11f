"""Exact token counts, with large documents encoded in parallel as overlapping chunks.

Chunk boundaries can split words, so a chunk's first and last tokens may differ from those of the
full text. Adjacent chunks are therefore merged inside their overlap, at a position where both start
the same pre-token with the same ids. Merging there is safe because:

* the left chunk is correct from its own merge point onwards, and its pre-token ends a safety margin
  before the chunk does, so the full text has a pre-token boundary there too;
* pre-tokenizers scan forwards statelessly and token merges never cross a pre-token boundary, so
  from a true boundary onwards the right chunk tokenizes exactly like the full text.

If an overlap has no such position, for example inside one very long word, it is widened and only
the two adjacent chunks are re-encoded. Once it would cover a whole chunk, the two are combined.
"""

import math
from bisect import bisect_left
from collections.abc import Iterator
from functools import partial, reduce
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Encoding

from airtide.llm.batches import BATCH_BYTES, rebatch_by_text_size
from airtide.llm.documents import select_texts
from airtide.llm.tokenizing import SharedTokenizer
from airtide.session import stage

WIDENING = 4

# Maximum number of characters a split pattern may read past the end of a pre-token.
_LOOKAHEAD = 4
# Encoding with offsets is slow, so partitions are much smaller than Spark's default.
_TASK_BYTES = 4 << 20
_MARKS = "array<struct<position: long, ids: array<long>, dropped: long>>"
_MARKS_TYPE = pa.list_(
    pa.struct(
        {"position": pa.int64(), "ids": pa.list_(pa.int64()), "dropped": pa.int64()}
    )
)


class _Chunk(NamedTuple):
    """The span between two consecutive chunk boundaries, with the overlap after each boundary."""

    start: int
    overlap: int
    stop: int
    next_overlap: int


_CHUNK = "digest binary, " + ", ".join(f"{name} long" for name in _Chunk._fields)


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    chunk_chars: int = 32_768,
    overlap_chars: int = 128,
) -> DataFrame:
    """Return ``doc_id``, UTF-8 ``n_bytes``, ``n_tokens`` and ``n_chunks`` for each row of ``docs``.

    Counts match encoding the full text without adding special tokens. A text of up to
    ``chunk_chars`` is a single chunk and is never shuffled. Null or empty texts have zero bytes and
    tokens. Duplicate rows and rows with a null id are counted normally, empty input gives empty
    output, and columns other than ``doc_id`` and ``text`` are ignored.
    """
    if not 0 < 2 * overlap_chars <= chunk_chars:
        raise ValueError(
            "overlap_chars must be positive and at most half of chunk_chars"
        )
    tokenizer = SharedTokenizer.load(docs.sparkSession, tokenizer_path)
    # Count short texts in the first pass so that later passes only read the long ones.
    first_pass = stage(
        select_texts(docs).mapInArrow(
            partial(_count_short_texts, tokenizer, chunk_chars),
            "doc_id long, n_bytes long, n_tokens long, text string",
        )
    )
    short_counts = (
        first_pass.filter("text IS NULL")
        .drop("text")
        .withColumn("n_chunks", F.lit(1).cast("long"))
    )
    long_docs = first_pass.filter("text IS NOT NULL").withColumn(
        "digest", F.unhex(F.sha2("text", 256))
    )
    counts = _count_long_texts(long_docs, tokenizer, chunk_chars, overlap_chars)
    long_counts = long_docs.select("doc_id", "n_bytes", "digest").join(counts, "digest")
    return short_counts.unionByName(long_counts.select(*short_counts.columns))


def _count_long_texts(
    long_docs: DataFrame, tokenizer: SharedTokenizer, size: int, overlap: int
) -> DataFrame:
    """Count tokens per distinct text, widening each overlap only until its boundary aligns."""
    tasks_by_size = math.ceil(
        (long_docs.agg(F.sum("n_bytes")).first()[0] or 0) / _TASK_BYTES
    )
    tasks = max(tasks_by_size, long_docs.sparkSession.sparkContext.defaultParallelism)
    encode = partial(
        _encoded, tokenizer=tokenizer, size=size, overlap=overlap, tasks=tasks
    )
    texts = long_docs.select("digest", "text")
    counts = []
    chunks = stage(encode(texts))
    while True:
        boundaries = stage(_align_chunk_boundaries(chunks))
        totals = boundaries.groupBy("digest").agg(
            F.expr("sum(n_tokens - dropped) AS n_tokens"),
            F.expr("count(*) AS n_chunks"),
            F.expr("count(dropped) = count(*) AS aligned"),
            F.expr(
                "sort_array(collect_list(struct(start, overlap, dropped))) AS seams"
            ),
        )
        counts.append(totals.filter("aligned").drop("seams"))
        unaligned = boundaries.filter("dropped IS NULL").select("digest", "start")
        if unaligned.isEmpty():
            return reduce(DataFrame.union, counts)
        reusable_chunks = (
            chunks.join(unaligned, "digest", "left_semi")
            .join(unaligned, ["digest", "start"], "left_anti")
            .join(unaligned.toDF("digest", "stop"), ["digest", "stop"], "left_anti")
        )
        retry_texts = texts.join(totals.filter("NOT aligned"), "digest")
        chunks = stage(reusable_chunks.unionByName(encode(retry_texts)))


def _encoded(
    texts: DataFrame, tokenizer: SharedTokenizer, size: int, overlap: int, tasks: int
) -> DataFrame:
    chunks = texts.mapInArrow(
        partial(_split_into_chunks, size, overlap), f"{_CHUNK}, text string"
    ).distinct()
    return chunks.repartition(tasks, "digest", "start").mapInArrow(
        partial(_encode_chunks, tokenizer),
        f"{_CHUNK}, n_tokens long, head {_MARKS}, tail {_MARKS}",
    )


def _align_chunk_boundaries(chunks: DataFrame) -> DataFrame:
    """Count tokens ``dropped`` when merging each chunk with the previous one; null if unaligned."""
    stack_args = "start, overlap, n_tokens, head, NULL, stop, NULL, NULL, NULL, tail"
    value_columns = "overlap", "n_tokens", "head", "tail"
    boundaries = (
        chunks.selectExpr(
            "digest", f"stack(2, {stack_args}) AS (start, {', '.join(value_columns)})"
        )
        .groupBy("digest", "start")
        .agg(*(F.any_value(name, True).alias(name) for name in value_columns))
        .filter("head IS NOT NULL")
    )
    dropped_per_match = F.flatten(
        F.transform(
            "tail",
            lambda left: F.transform(
                F.filter(
                    "head",
                    lambda x: (x.position == left.position) & (x.ids == left.ids),
                ),
                lambda right: left.dropped + right.dropped,
            ),
        )
    )
    dropped = F.when(F.col("start") == 0, 0).otherwise(F.get(dropped_per_match, 0))
    return boundaries.withColumn("dropped", dropped).drop("head", "tail")


def _count_short_texts(
    tokenizer: SharedTokenizer, size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count tokens in texts of up to ``size`` characters, keeping ``text`` only for longer ones."""
    for batch in rebatch_by_text_size(batches, BATCH_BYTES):
        texts = batch["text"].fill_null("")
        is_long = pc.greater(pc.utf8_length(texts), size)
        _, offsets = tokenizer.encoder().encode(pc.if_else(is_long, "", texts))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": pc.binary_length(texts).cast(pa.int64()),
                "n_tokens": np.diff(offsets),
                "text": pc.if_else(is_long, texts, None),
            }
        )


def _split_into_chunks(
    size: int, overlap: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split each text into chunks. For rows with ``seams``, emit only chunks changed by widening."""
    for batch in rebatch_by_text_size(batches, BATCH_BYTES):
        rows = []
        for row in batch.to_pylist():
            text, boundaries = row["text"], row.get("seams")
            evenly_spaced = [
                (start, overlap)
                for start in range(0, max(len(text) - overlap, 1), size - overlap)
            ]
            for chunk in (
                _widen_overlaps(boundaries, len(text))
                if boundaries
                else _chunks_from_boundaries(evenly_spaced, len(text))
            ):
                chunk_text = text[chunk.start : chunk.stop + chunk.next_overlap]
                rows.append(
                    {"digest": row["digest"], **chunk._asdict(), "text": chunk_text}
                )
        yield pa.RecordBatch.from_pylist(rows)


def _chunks_from_boundaries(
    boundaries: list[tuple[int, int]], length: int
) -> list[_Chunk]:
    return [
        _Chunk(*left, *right) for left, right in pairwise([*boundaries, (length, 0)])
    ]


def _widen_overlaps(boundaries: list[dict], length: int) -> list[_Chunk]:
    chunks = _chunks_from_boundaries(
        [(b["start"], b["overlap"]) for b in boundaries], length
    )
    new_boundaries = []
    for boundary, chunk in zip(boundaries, chunks):
        if boundary["dropped"] is not None:
            new_boundaries.append((chunk.start, chunk.overlap))
        elif chunk.start + WIDENING * chunk.overlap <= chunk.stop:
            new_boundaries.append((chunk.start, WIDENING * chunk.overlap))
    return sorted(set(_chunks_from_boundaries(new_boundaries, length)) - set(chunks))


def _encode_chunks(
    tokenizer: SharedTokenizer, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hf_tokenizer = tokenizer.encoder().tokenizer
        # A special token split by a chunk boundary is tokenized as ordinary text on both sides.
        added_tokens = hf_tokenizer.get_added_tokens_decoder().values()
        margin = _LOOKAHEAD + max(
            (len(token.content) for token in added_tokens), default=0
        )
        counts, heads, tails = [], [], []
        for chunk in batch.to_pylist():
            encoding = hf_tokenizer.encode(chunk["text"], add_special_tokens=False)
            next_boundary = chunk["stop"] - chunk["start"]
            head = _pre_tokens(encoding, 0, margin, chunk["overlap"] - margin)
            tail = _pre_tokens(
                encoding, next_boundary, margin, chunk["next_overlap"] - margin
            )
            counts.append(len(encoding))
            heads.append(head)
            tails.append(
                [
                    (position, ids, len(encoding) - offset)
                    for position, ids, offset in tail
                ]
            )
        yield pa.record_batch(
            {
                **{name: batch[name] for name in ("digest", *_Chunk._fields)},
                "n_tokens": pa.array(counts, pa.int64()),
                "head": pa.array(heads, _MARKS_TYPE),
                "tail": pa.array(tails, _MARKS_TYPE),
            }
        )


def _pre_tokens(
    encoding: Encoding, origin: int, low: int, high: int
) -> list[tuple[int, list[int], int]]:
    """Return the pre-tokens entirely between ``low`` and ``high``, relative to character ``origin``.

    Each is a tuple of its position, its token ids and the number of preceding tokens.
    """

    def get_span(token: int) -> tuple[int, int]:
        start, stop = encoding.token_to_chars(token)
        return start - origin, stop - origin

    pre_tokens, ids = [], encoding.ids
    tokens = range(len(encoding))
    first, stop = (
        bisect_left(tokens, pos, key=lambda token: get_span(token)[0])
        for pos in (low, high)
    )
    # Include one extra token on each side to detect pre-tokens that extend outside the range.
    for _, word in groupby(
        tokens[max(first - 1, 0) : stop + 1], encoding.token_to_word
    ):
        word = list(word)
        if word[0] >= first and word[-1] < stop and get_span(word[-1])[1] <= high:
            pre_tokens.append(
                (get_span(word[0])[0], ids[word[0] : word[-1] + 1], word[0])
            )
    return pre_tokens
