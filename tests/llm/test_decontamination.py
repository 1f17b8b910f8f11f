import random
import re
from collections import Counter

import pytest

from airtide.llm import decontamination
from airtide.llm.decontamination import (
    find_contaminated_spans,
    measure_contamination,
    drop_contaminated,
)
from airtide.operators import keys
from tests.llm import brute_force
from tests.llm.corpus import (
    make_text_df,
    make_edge_case_rows,
    get_physical_plan,
    random_text,
    with_conflicting_columns,
)

BENCHMARK_WORDS = random_text(1, 40).split()


def assert_matches_brute_force(spark, rows, items, width=13):
    docs = with_conflicting_columns(make_text_df(spark, rows))
    benchmark = make_text_df(spark, items, "item_id")
    actual = [
        (*r[:3], tuple(r[3]), r[4])
        for r in measure_contamination(docs, benchmark, width).collect()
    ]
    assert Counter(actual) == Counter(brute_force.contamination(rows, items, width))


def test_finds_matching_windows_at_any_offset(spark):
    short_texts = [random_text(size + 50, size) for size in (1, 2, 3, 7, 12)]
    items = make_edge_case_rows(
        " ".join(BENCHMARK_WORDS),
        " ".join(BENCHMARK_WORDS[20:]),
        random_text(7, 5000),
        *short_texts,
    )
    rows = make_edge_case_rows(
        "; ".join(BENCHMARK_WORDS).upper(),
        *(
            f"{random_text(k, 9)} {' '.join(BENCHMARK_WORDS[k : k + size])} zz"
            for k in range(28)
            for size in (12, 13)
        ),
        *(
            f"{'zz ' * offset}{' '.join(BENCHMARK_WORDS[:13])} zz"
            for offset in range(2030, 2052)
        ),
        *(f"zz {text}_zz" for text in short_texts),
        " ".join(random_text(7, 5000).split()[2040:2060]),
        f"{random_text(8, 200_000, 'qrstuvw')} {' '.join(BENCHMARK_WORDS)}",
    )
    assert_matches_brute_force(spark, rows, items)


@pytest.mark.parametrize("width", [5, 13])
def test_repetitive_texts_with_tied_hashes(spark, width):
    rng = random.Random(width)

    def make_rows(count, min_words, max_words):
        return [
            (i, " ".join(rng.choices("aaab", k=rng.randint(min_words, max_words))))
            for i in range(count)
        ]

    assert_matches_brute_force(
        spark, make_rows(150, 0, 90), make_rows(12, 9, 30), width
    )


def test_shared_preamble_does_not_cause_join_fanout(spark, monkeypatch):
    monkeypatch.setattr(keys, "MAX_BROADCAST_ROWS", 0)
    items = [
        (i, f"{' '.join(BENCHMARK_WORDS)} {random_text(1_000 + i, 5)}")
        for i in range(400)
    ]
    rows = [(i, f"{' '.join(BENCHMARK_WORDS)} own{i}") for i in range(400)]
    matches = decontamination._find_window_matches(
        make_text_df(spark, rows), make_text_df(spark, items, "item_id"), 13
    )
    assert matches.occurrences.count() == 400 * (len(BENCHMARK_WORDS) - 12)
    assert_matches_brute_force(spark, rows + items[:9], items)


def test_drops_documents_with_at_least_five_percent_overlap(spark):
    rows = [
        (size, " ".join(BENCHMARK_WORDS[:13] + ["zz"] * (size - 13)))
        for size in (260, 261)
    ] + [(1, None)]
    docs = with_conflicting_columns(make_text_df(spark, rows * 2))
    benchmark = make_text_df(spark, [(5, " ".join(BENCHMARK_WORDS))], "item_id")
    clean_df = drop_contaminated(docs, benchmark)
    assert clean_df.columns == docs.columns
    assert sorted(row.doc_id for row in clean_df.collect()) == [1, 1, 261, 261]
    assert not re.search(
        "Python|Pandas|Cartesian",
        get_physical_plan(measure_contamination(docs, benchmark)),
    )


def test_overlapping_windows_merge_into_spans(spark):
    docs = make_text_df(
        spark,
        [(1, " ".join(["zz", *BENCHMARK_WORDS[:20], "zz", *BENCHMARK_WORDS[25:]]))],
    )
    spans = find_contaminated_spans(
        docs, make_text_df(spark, [(5, " ".join(BENCHMARK_WORDS))], "item_id")
    )
    assert sorted(spans.collect()) == [(1, 5, 1, 21), (1, 5, 22, 37)]


def test_empty_tables(spark):
    assert_matches_brute_force(spark, [], [(1, "some words")])
    assert_matches_brute_force(spark, [(1, "some words")], [])
