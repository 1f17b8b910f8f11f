from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from airtide.llm.hot_keys import DEFAULT_KEY_ROWS, KEY_ROWS_SETTING
from airtide.llm.near_duplicates import (
    NearDuplicateConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from airtide.llm.odd_sketches import MinHashSketcher, hamming_distances, shingle_sets
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    make_text_df,
    make_edge_case_rows,
    random_text,
    with_conflicting_columns,
)


def test_shingle_set_overlaps_match_brute_force():
    texts = [
        *EDGE_CASE_TEXTS,
        "a b",
        "A\x0bB ",
        "a b c d e",
        "b c d e",
        "a a a a a a a",
        "É",
        "é",
        random_text(1, 50),
    ]
    hashed_sets = shingle_sets(pa.array(texts), 5)
    reference_sets = [brute_force.shingles(text) for text in texts]
    overlaps = [len(np.intersect1d(a, b)) for a in hashed_sets for b in hashed_sets]
    assert overlaps == [len(a & b) for a in reference_sets for b in reference_sets]


@pytest.mark.parametrize("similarity", [0.75, 0.9, 0.98])
def test_sketches_estimate_jaccard_and_similar_pairs_share_lsh_band(similarity):
    sketcher = MinHashSketcher()
    unions = np.random.default_rng(0).integers(2**63, size=(2000, 200))
    num_exclusive = round(100 * (1 - similarity))
    left_bands, left_sketches = sketcher.sign(list(unions[:, num_exclusive:]))
    right_bands, right_sketches = sketcher.sign(list(unions[:, :-num_exclusive]))
    distances = np.diag(hamming_distances(left_sketches, right_sketches))
    assert sketcher.estimate(distances).mean() == pytest.approx(similarity, abs=0.003)
    assert sketcher.estimate(distances).std() < 0.035
    assert distances.max() <= sketcher.max_distance(0.75)
    assert (left_bands == right_bands).any(axis=1).all()


@pytest.mark.parametrize("key_rows", [DEFAULT_KEY_ROWS, 20])
def test_groups_match_brute_force(spark, setting, key_rows):
    setting(KEY_ROWS_SETTING, key_rows)
    base_text = random_text(1, 150)
    shared_prefix = random_text(2, 120)
    chain_words = random_text(3, 700).split()
    rows = make_edge_case_rows(
        *(replace_random_words(base_text, 1 + seed % 6, seed) for seed in range(160)),
        *(
            f"{shared_prefix} {random_text(100 + seed, 8 + seed % 50)}"
            for seed in range(140)
        ),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 600, 12)),
        *[random_text(4, 20)] * 150,
        random_text(4, 20).upper().replace(" ", "\n "),
        *(" ".join(random_text(5, 104).split()[:size]) for size in (104, 79)),
        *(" ".join(random_text(6, 104).split()[:size]) for size in (104, 78)),
        *(replace_random_words(random_text(7, 100_000), 50, seed) for seed in range(2)),
        "two words",
        "Two  words",
        None,
    ) + [(None, random_text(4, 20))]
    actual = near_duplicate_groups(
        with_conflicting_columns(make_text_df(spark, rows)),
        NearDuplicateConfig(block_rows=16),
    ).collect()
    assert Counter(actual) == Counter(brute_force.near_duplicates(rows))


def test_deduplication_keeps_one_unmodified_row_per_group(spark):
    text = random_text(1, 200)
    rows = [
        (3, text),
        (3, text),
        (8, replace_random_words(text, 1, 0)),
        (9, text),
        (5, None),
        (6, ""),
        (7, "other"),
    ]
    docs = with_conflicting_columns(make_text_df(spark, rows))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted(deduplicated_df.collect()) == sorted(
        set(docs.filter("doc_id < 8").collect())
    )


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(make_text_df(spark, [])).collect() == []
