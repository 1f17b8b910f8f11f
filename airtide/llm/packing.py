"""Pack documents into training sequences by minimum bin slack (Gupta and Ho, 1999).

Each document is split into full windows and one remainder. The pieces are shuffled into pools of
bounded size, and each pool is packed by one task: every window starts with the longest remaining
piece, and a subset-sum search over the other lengths fills as much of the free space as possible.
"""

import math
from bisect import bisect_right, insort
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtide.llm.batches import (
    BATCH_BYTES,
    rebatch_by_text_size,
    flatten_bytes,
    sizes_to_offsets,
    to_binary_array,
)
from airtide.llm.documents import select_texts
from airtide.llm.tokenizing import SharedTokenizer

_PIECES_DDL = "doc_id long, start long, length long, doc_tokens long"


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    capacity: int = 2048,
    max_slack: int = 8,
    pool_pieces: int = 4096,
) -> DataFrame:
    """Pack documents into sequences of at most ``capacity`` tokens, returning one row per piece.

    Each document is encoded as its token ids plus ``eos_id``; a null or empty text is just
    ``eos_id``. A piece holds ``length`` of its document's ``doc_tokens`` tokens, beginning at
    ``start``, as little-endian uint32 ``ids``. It is placed at ``offset`` in ``sequence_id``.

    If the best fit leaves more than ``max_slack`` tokens free, another piece is split to fill the
    gap, so only the last sequence of a pool can need more padding. Setting ``max_slack`` to
    ``capacity`` never splits a document that fits in a window. The expected pool size is at most
    ``pool_pieces`` pieces.

    The result does not depend on the order or partitioning of ``docs``: ties in length are broken
    by ``doc_id``. Duplicate rows and rows with a null id are all packed, empty input gives empty
    output, and columns other than ``doc_id`` and ``text`` are ignored.
    """
    if capacity < 1 or pool_pieces < 1 or max_slack < 0:
        raise ValueError(
            "capacity and pool_pieces must be positive, and max_slack not negative"
        )
    texts = select_texts(docs)
    tokenizer = SharedTokenizer.load(docs.sparkSession, tokenizer_path)
    # Use the narrowest dtype that holds the token ids to reduce shuffle size.
    dtype = np.min_scalar_type(max(tokenizer.largest_id, eos_id))
    n_rows, total_bytes = texts.agg(F.count("*"), F.sum(F.octet_length("text"))).first()
    # Each token covers at least one byte, which bounds the piece count before tokenizing.
    n_pools = max(1, math.ceil((n_rows + (total_bytes or 0) / capacity) / pool_pieces))

    def pack_group(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        n_windows = 0
        for pieces in _rebatch_by_rows(batches, 2 * pool_pieces):
            packed = _pack_pool(pieces, dtype, capacity, max_slack)
            window_ids = n_windows + packed.pop("window")
            n_windows = window_ids[-1] + 1
            columns = {**packed, "sequence_id": window_ids * n_pools + key[0].as_py()}
            yield from pa.table(columns).to_batches()

    split_documents = partial(_tokenize_and_split, tokenizer, eos_id, capacity, dtype)
    return (
        texts.mapInArrow(split_documents, f"{_PIECES_DDL}, ids binary")
        .withColumn(
            "pool", F.pmod(F.xxhash64("doc_id", "start", "ids"), F.lit(n_pools))
        )
        .groupBy("pool")
        .applyInArrow(
            pack_group, f"{_PIECES_DDL}, sequence_id long, offset long, ids binary"
        )
    )


def to_sequences(pieces: DataFrame, pad_id: int, capacity: int = 2048) -> DataFrame:
    """Assemble :func:`pack_documents` output into ``sequence_id``, ``n_tokens`` and padded ``ids``.

    A sequence is padded to ``capacity`` unless its length is a power of two. ``offsets`` lists
    the start position of each piece, for building attention masks.
    """
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    grouped = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), parts.alias("parts")
    )
    pad_length = F.when(F.bit_count("n_tokens") == 1, 0).otherwise(
        capacity - F.col("n_tokens")
    )
    padding = F.unhex(
        F.repeat(F.lit(pad_id.to_bytes(4, "little").hex()), pad_length.cast("int"))
    )
    token_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return grouped.select(
        "sequence_id",
        "n_tokens",
        F.col("parts.offset").alias("offsets"),
        F.concat(token_ids, padding).alias("ids"),
    )


def solve_subset_sum(
    length_counts: Iterable[tuple[int, int]], max_sum: int
) -> dict[int, int]:
    """Return the count of each length that maximizes the total without exceeding ``max_sum``.

    ``length_counts`` yields (length, count) pairs; earlier lengths are preferred. Bit s of the
    bitset is set if a subset of the lengths seen so far sums to s.
    """
    reachable = 1
    mask = (2 << max_sum) - 1
    history = []
    for length, count in length_counts:
        if reachable >> max_sum:
            break
        history.append((length, reachable))
        # Binary splitting: groups of 1, 2, 4, ... copies can represent every count.
        count = min(count, max_sum // length)
        group_size = 1
        while count:
            group_size = min(group_size, count)
            reachable |= reachable << group_size * length & mask
            count = count - group_size
            group_size = 2 * group_size
    selected, target = {}, reachable.bit_length() - 1
    for length, prev_reachable in reversed(history):
        while not prev_reachable >> target & 1:
            selected[length] = selected.get(length, 0) + 1
            target -= length
    return selected


def pack_windows(
    lengths: list[int], capacity: int, max_slack: int
) -> Iterator[list[tuple[int, int, int]]]:
    """Yield each window's pieces as (index in ``lengths``, offset in the piece, token count)."""
    pending = defaultdict(list)
    for index in reversed(range(len(lengths))):
        pending[lengths[index]].append((index, 0))
    sizes = sorted(pending)

    def pop_piece(size: int) -> tuple[int, int, int]:
        index, offset = pending[size].pop()
        if not pending[size]:
            del sizes[bisect_right(sizes, size) - 1]
        return index, offset, size

    while sizes:
        slack = capacity - sizes[-1]
        window = [pop_piece(sizes[-1])]
        # Prefer long pieces, saving the short ones to fill gaps in later windows.
        candidate_sizes = reversed(sizes[: bisect_right(sizes, slack)])
        for size, count in solve_subset_sum(
            ((s, len(pending[s])) for s in candidate_sizes), slack
        ).items():
            window += [pop_piece(size) for _ in range(count)]
            slack -= size * count
        if slack > max_slack and sizes:
            index, offset, size = pop_piece(sizes[-1])
            window.append((index, offset, slack))
            if not pending[size - slack]:
                insort(sizes, size - slack)
            pending[size - slack].append((index, offset + slack))
        yield window


def _tokenize_and_split(
    tokenizer: SharedTokenizer,
    eos_id: int,
    capacity: int,
    dtype: np.dtype,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Tokenize each document and split its ids into full windows and a remainder."""
    for batch in rebatch_by_text_size(batches, BATCH_BYTES):
        ids, offsets = tokenizer.encoder().encode(batch["text"], eos_id)
        doc_tokens = np.diff(offsets)
        piece_counts = -(-doc_tokens // capacity)
        doc_indices = np.repeat(np.arange(len(batch)), piece_counts)
        start = (
            np.arange(len(doc_indices)) - sizes_to_offsets(piece_counts)[doc_indices]
        ) * capacity
        length = np.minimum(doc_tokens[doc_indices] - start, capacity)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "start": start,
                "length": length,
                "doc_tokens": doc_tokens[doc_indices],
                "ids": to_binary_array(ids.astype(dtype), sizes_to_offsets(length)),
            }
        )


def _rebatch_by_rows(
    batches: Iterator[pa.RecordBatch], max_rows: int
) -> Iterator[pa.Table]:
    """Split a pool into tables of up to ``max_rows``. Only heavily duplicated rows need several."""
    buffered = []
    for batch in batches:
        buffered.append(batch)
        while sum(map(len, buffered)) > max_rows:
            pieces = pa.Table.from_batches(buffered)
            buffered = pieces[max_rows:].to_batches()
            yield pieces[:max_rows]
    yield pa.Table.from_batches(buffered)


def _pack_pool(
    pieces: pa.Table, dtype: np.dtype, capacity: int, max_slack: int
) -> dict:
    """Pack one pool and return the columns of its pieces, with windows numbered from 0."""
    pieces = pieces.sort_by(
        [(name, "ascending") for name in ("doc_id", "start", "ids")]
    )
    ids, input_offsets = flatten_bytes(pieces["ids"])
    ids, input_offsets = ids.view(dtype), input_offsets // dtype.itemsize
    windows = list(pack_windows(pieces["length"].to_pylist(), capacity, max_slack))
    index, piece_offsets, length = np.array(
        [piece for window in windows for piece in window]
    ).T
    piece_counts = np.array([len(window) for window in windows])
    window_ids = np.repeat(np.arange(len(windows)), piece_counts)
    output_offsets = sizes_to_offsets(length)
    parts = [
        ids[start : start + size]
        for start, size in zip(input_offsets[index] + piece_offsets, length)
    ]
    return {
        "doc_id": pieces["doc_id"].take(index),
        "start": pieces["start"].to_numpy()[index] + piece_offsets,
        "length": length,
        "doc_tokens": pieces["doc_tokens"].take(index),
        "window": window_ids,
        "offset": output_offsets[:-1]
        - output_offsets[sizes_to_offsets(piece_counts)[window_ids]],
        "ids": to_binary_array(np.concatenate(parts, dtype="<u4"), output_offsets),
    }
