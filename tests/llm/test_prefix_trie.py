"""All conversations here are made up for the tests."""

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from airtide.llm.batches import sizes_to_offsets
from airtide.llm.prefix_trie import ROOT_ID, build_prefix_trie
from airtide.llm.turn_segments import build_hashed_segments
from airtide.llm.z_fast import PREFIX_DTYPE, PrefixIndex, Paths, ZFastTrie, two_fattest
from tests.llm.corpus import with_conflicting_columns

COLUMNS = "conv_id depth parent_conv_id n_convs n_children n_leaves saved_bytes".split()


def reference_trie(conversations):
    """Return the expected trie rows for a mapping of conversation ID to (role, text) turns."""
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    children = Counter(node[:-1] for node in members if node)
    leaves, saved_bytes = Counter(), Counter()
    for node, conv_ids in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved_bytes[node[:depth]] += (
                (len(conv_ids) - 1) * len(node[-1][1].encode()) if node else 0
            )
    return sorted(
        (
            min(conv_ids),
            len(node),
            min(members[node[:-1]]) if node else None,
            len(conv_ids),
        )
        + (children[node], leaves[node], saved_bytes[node])
        for node, conv_ids in members.items()
    )


def make_turns_df(spark, rows):
    columns = [[row[i] for row in rows] for i in range(4)]
    column_types = {
        "conv_id": "int64",
        "turn": "int64",
        "role": "string",
        "text": "string",
    }
    return spark.createDataFrame(pa.table(columns, pa.schema(column_types)))


def run_prefix_trie(spark, conversations, **options):
    rows = [
        (c, n, *turn)
        for c, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    random.Random(0).shuffle(rows)
    ids_df = spark.createDataFrame(pa.table({"conv_id": list(conversations)}))
    return build_prefix_trie(make_turns_df(spark, rows), ids_df, **options)


def words_to_paths(words):
    prefixes = [
        word[:depth].encode() for word in words for depth in range(len(word) + 1)
    ]
    lengths = np.array([len(word) for word in words])
    hashes = np.array(
        [hashlib.md5(prefix).digest() for prefix in prefixes], PREFIX_DTYPE
    )
    return Paths(hashes, sizes_to_offsets(lengths + 1)[:-1], lengths)


def test_two_fattest_returns_number_with_most_trailing_zeros():
    low, high = np.triu_indices(70, 1)
    expected = [
        max(range(a + 1, b + 1), key=lambda n: n & -n) for a, b in zip(low, high)
    ]
    assert two_fattest(low, high).tolist() == expected


WORDS = st.lists(st.text("ab", max_size=25), min_size=1, max_size=60)


@settings(max_examples=150, deadline=None, database=None)
@given(WORDS, WORDS)
def test_trie_is_compact_and_finds_longest_matching_prefix(indexed_words, query_words):
    trie = ZFastTrie(words_to_paths(indexed_words))
    prefixes = {
        word[:depth] for word in indexed_words for depth in range(len(word) + 1)
    }
    branch_nodes = {
        prefix for prefix in prefixes if {prefix + "a", prefix + "b"} <= prefixes
    }
    assert sorted(trie.bottom) == sorted(map(len, {"", *indexed_words, *branch_nodes}))
    expected = [
        max(depth for depth in range(len(w) + 1) if w[:depth] in prefixes)
        for w in query_words
    ]
    assert trie.locate(words_to_paths(query_words))[1].tolist() == expected


def test_deep_trie_search_uses_few_lookups(monkeypatch):
    trie = ZFastTrie(words_to_paths(["a" * length + "b" for length in range(500)]))
    probes = []
    original_find = PrefixIndex.find
    monkeypatch.setattr(
        PrefixIndex, "find", lambda *args: probes.append(1) or original_find(*args)
    )
    assert trie.locate(words_to_paths(["a" * 437 + "c"]))[1].tolist() == [437]
    assert len(probes) <= 11


@pytest.mark.parametrize(
    "options",
    [
        {"crown_share": 0},
        {},
        {"crown_share": 1},
        {"crown_share": 1, "max_crown_turns": 40},
    ],
)
def test_trie_matches_reference_regardless_of_options(spark, setting, options):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    rng, conversations = random.Random(5), {0: []}
    for conv_id in range(1, 600):
        base_turns = conversations[rng.randrange(conv_id)]
        new_turns = [
            ("user", rng.choice(["", "é", "yes", "no"]))
            for _ in range(rng.randrange(9))
        ]
        conversations[conv_id] = base_turns[: rng.randrange(30)] + new_turns
    conversations |= dict.fromkeys(range(-300, 0), conversations[77])
    trie = run_prefix_trie(spark, conversations, **options)
    assert sorted(trie.nodes.select(COLUMNS).collect()) == reference_trie(conversations)
    depths_df = trie.ends.join(trie.nodes.select("node_id", "depth"), "node_id").drop(
        "node_id"
    )
    assert dict(depths_df.collect()) == {
        c: len(turns) for c, turns in conversations.items()
    }


def test_segmenting_conversations_does_not_change_trie(spark):
    rng, conversations = random.Random(7), {0: []}
    for conv_id in range(1, 200):
        base_turns = conversations[rng.randrange(conv_id)]
        new_turns = [
            ("user", rng.choice(["", "é", "yes"])) for _ in range(rng.randrange(9))
        ]
        conversations[conv_id] = base_turns[: rng.randrange(30)] + new_turns
    # Skew the data so one conversation has a third of all turns. Its prefixes, with both lower
    # and higher IDs, end on and between segment boundaries.
    long_conv = conversations[150] + [("user", "again")] * 1_000
    conversations |= {
        500: long_conv,
        -1: long_conv[:8],
        -2: long_conv[:13],
        501: long_conv[:400],
    }
    segmented, unsegmented = (
        run_prefix_trie(spark, conversations, segment_turns=turns)
        for turns in (4, 10_000)
    )
    nodes = segmented.nodes.collect()
    assert sorted(
        tuple(node[name] for name in COLUMNS) for node in nodes
    ) == reference_trie(conversations)
    assert sorted(nodes) == sorted(unsegmented.nodes.collect())
    assert sorted(segmented.ends.collect()) == sorted(unsegmented.ends.collect())


def test_segments_respect_size_limit_with_duplicate_turns(spark):
    rows = [(1, None, None, None)] * 2_500 + [(2, 0, "user", "hello")]
    segments_df = build_hashed_segments(make_turns_df(spark, rows), None, 1_000)
    actual = sorted(
        segments_df.select("conv_id", "segment", "length", "goes_on").collect()
    )
    assert actual == [
        (1, 0, 1_000, True),
        (1, 1, 1_000, True),
        (1, 2, 500, False),
        (2, 0, 1, False),
    ]


def test_handles_edge_case_rows(spark):
    long_text = "x" * 3_000_000
    rows = [
        *[
            (1, None, None, None),
            (1, 4, "user", long_text + "a"),
            (1, 4, "user", long_text + "a"),
        ],
        *[(2, -9, "", ""), (2, 70, "user", long_text + "a")],
        *[(3, 0, "", None), (3, 1, "user", long_text + "b")],
        *[(4, 0, "ab", "c"), (5, 0, "a", "bc"), (None, 0, "user", "lost")],
        *[
            (6, 0, "user", "p"),
            (6, 0, "user", "q"),
            (7, 3, "user", "q"),
            (7, 3, "user", "p"),
        ],
    ]
    conversations = defaultdict(list)
    for conv_id, _, role, text in rows[:-2] + rows[:-3:-1]:
        conversations[conv_id].append((role or "", text or ""))
    del conversations[None]
    nodes_df = build_prefix_trie(
        with_conflicting_columns(make_turns_df(spark, rows))
    ).nodes
    assert sorted(nodes_df.select(COLUMNS).collect()) == reference_trie(conversations)
    parents = dict(nodes_df.select("node_id", "parent_id").collect())
    assert parents.pop(ROOT_ID) is None and set(parents.values()) <= {ROOT_ID, *parents}


def test_empty_input_returns_no_nodes_and_empty_conversations_return_root(spark):
    assert build_prefix_trie(make_turns_df(spark, [])).nodes.collect() == []
    nodes_df = run_prefix_trie(spark, {3: [], 8: []}).nodes
    assert nodes_df.select(COLUMNS).collect() == [(3, 0, None, 2, 0, 1, 0)]
