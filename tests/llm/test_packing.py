from collections import Counter, defaultdict
from itertools import product

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from airtide.llm.packing import (
    pack_windows,
    solve_subset_sum,
    pack_documents,
    to_sequences,
)
from tests.llm.corpus import (
    WORD_BPE,
    make_text_df,
    reference_token_ids,
    make_edge_case_rows,
    random_text,
    with_conflicting_columns,
)


@given(
    st.dictionaries(st.integers(1, 30), st.integers(1, 5), max_size=4),
    st.integers(0, 60),
)
def test_subset_sum_solution_is_optimal(length_counts, capacity):
    selected = solve_subset_sum(length_counts.items(), capacity)
    sums = (
        np.dot(counts, list(length_counts))
        for counts in product(*(range(n + 1) for n in length_counts.values()))
    )
    assert all(count <= length_counts[length] for length, count in selected.items())
    packed_length = sum(length * count for length, count in selected.items())
    assert packed_length == max(total for total in sums if total <= capacity)


def test_fills_windows_where_greedy_longest_first_leaves_a_gap():
    windows = pack_windows([5, 4, 4, 3, 2, 2], capacity=10, max_slack=10)
    assert [sorted(size for *_, size in window) for window in windows] == [
        [2, 3, 5],
        [2, 4, 4],
    ]


@given(st.lists(st.integers(1, 20), max_size=40), st.integers(0, 20))
def test_windows_contain_each_token_once_and_respect_max_slack(lengths, max_slack):
    windows = list(pack_windows(lengths, 20, max_slack))
    tokens = [
        (i, start + k)
        for window in windows
        for i, start, size in window
        for k in range(size)
    ]
    assert sorted(tokens) == [
        (i, k) for i, length in enumerate(lengths) for k in range(length)
    ]
    sizes = [sum(size for *_, size in window) for window in windows]
    assert all(size <= 20 for size in sizes) and all(
        size >= 20 - max_slack for size in sizes[:-1]
    )
    assert max_slack < 20 or sum(map(len, windows)) == len(lengths)


def test_pieces_reconstruct_documents_and_fill_sequences(spark):
    rows = make_edge_case_rows(
        random_text(0, 5000), *(random_text(seed, seed % 40) for seed in range(1, 300))
    )
    docs = with_conflicting_columns(make_text_df(spark, rows))
    pieces = pack_documents(
        docs, WORD_BPE, 1, capacity=64, max_slack=2, pool_pieces=300
    ).collect()

    expected = [(i, [*reference_token_ids(WORD_BPE, text), 1]) for i, text in rows]
    assert Counter(
        (piece.doc_id, piece.doc_tokens, *token)
        for piece in pieces
        for token in enumerate(np.frombuffer(piece.ids, "<u4").tolist(), piece.start)
    ) == Counter(
        (i, len(ids), *token) for i, ids in expected for token in enumerate(ids)
    )
    seq_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == seq_lengths[
            piece.sequence_id
        ] and 4 * piece.length == len(piece.ids)
        seq_lengths[piece.sequence_id] += piece.length
    assert max(seq_lengths.values()) == 64 and sum(
        seq_lengths.values()
    ) > 0.99 * 64 * len(seq_lengths)

    repartitioned_pieces = pack_documents(
        docs.repartition(5), WORD_BPE, 1, 64, 2, 300
    ).collect()
    assert Counter(repartitioned_pieces) == Counter(pieces)


def test_duplicate_rows_exceeding_pool_size_are_packed_in_batches(spark):
    docs = make_text_df(spark, [(1, "a b c")] * 1_000)
    pieces = pack_documents(docs, WORD_BPE, 1, capacity=16, pool_pieces=20).collect()
    assert (
        len({(piece.sequence_id, piece.offset) for piece in pieces})
        == len(pieces)
        == 1_000
    )
    assert set(Counter(piece.sequence_id for piece in pieces).values()) == {4}


def test_sequences_are_padded_unless_their_length_is_a_power_of_two(spark):
    def make_piece(sequence_id, offset, *ids):
        return sequence_id, offset, len(ids), np.array(ids, "<u4").tobytes()

    pieces = spark.createDataFrame(
        [make_piece(0, 2, 7), make_piece(0, 0, 5, 6), make_piece(1, 0, 1, 2, 3, 4)],
        "sequence_id long, offset long, length long, ids binary",
    )
    sequences = sorted(to_sequences(pieces, pad_id=300, capacity=6).collect())
    assert [
        (row.offsets, np.frombuffer(row.ids, "<u4").tolist()) for row in sequences
    ] == [
        ([0, 2], [5, 6, 7, 300, 300, 300]),
        ([0], [1, 2, 3, 4]),
    ]


def test_empty_input_returns_no_pieces(spark):
    assert pack_documents(make_text_df(spark, []), WORD_BPE, 1).collect() == []
