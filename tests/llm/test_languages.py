import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from airtide.llm.languages import (
    BloomFilterConfig,
    drop_unidentified,
    identify_languages,
    train_language_model,
)
from tests.llm.corpus import (
    make_text_df,
    make_edge_case_rows,
    random_text,
    with_conflicting_columns,
)

# Synthetic languages, too many for a one-byte bitmask. Adjacent alphabets share most letters.
ALPHABETS = {
    f"l{k}": "abcdefghijklmnopqrstuvwxyzäöüßéñ"[2 * k : 2 * k + 8] for k in range(11)
}


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (lang, random_text(seed, 600, alphabet))
        for lang, alphabet in ALPHABETS.items()
        for seed in range(5)
    ]
    edge_case_rows = [
        (None, "ignored"),
        ("l0", None),
        ("digits", "12 34"),
        ("l0", random_text(0, 10, ALPHABETS["l9"])),
    ]
    return spark.createDataFrame(rows + edge_case_rows, "lang string, text string")


@pytest.fixture(scope="module")
def model(labelled):
    return train_language_model(labelled)


def test_identifies_language_of_unseen_texts(spark, model):
    rows = [
        (lang, random_text(seed, 12, alphabet).upper())
        for lang, alphabet in ALPHABETS.items()
        for seed in range(50, 70)
    ]
    predictions = identify_languages(
        spark.createDataFrame(rows, "lang string, text string"), model
    ).collect()
    assert set(model.languages) == set(ALPHABETS)
    assert np.mean([row.lang == row.lang_pred for row in predictions]) > 0.98


def test_long_text_is_scored_without_truncation(model):
    text = f"{random_text(1, 30_000, ALPHABETS['l0'])} {random_text(2, 60_000, ALPHABETS['l9'])}"
    (prediction,) = model.predict(pa.array([text])).to_pylist()
    assert prediction["lang_pred"] == "l9" and 0.55 < prediction["score"] < 0.7


def test_corrects_for_bloom_filter_false_positives(labelled):
    undersized_model = train_language_model(labelled, BloomFilterConfig(slot_bits=13))
    match_rates = undersized_model.shares(
        pa.array([random_text(0, 5000, "".join(map(chr, range(0x4E00, 0x5200))))])
    )
    assert undersized_model.chance.min() > 0.3 and np.abs(match_rates).max() < 0.05


def reference_ngrams(text):
    words = [f" {word} " for word in re.findall(r"[^\W\d_]+", text.lower())]
    ngrams = (
        word[i : i + n]
        for word in words
        for n in range(1, 5)
        for i in range(len(word) - n + 1)
    )
    return [ngram for ngram in ngrams if ngram != " "]


def test_bloom_filters_match_exact_ngram_sets(labelled):
    model = train_language_model(labelled, min_share=0, min_ratio=0)
    ngrams_by_lang = {}
    for lang, text in labelled.dropna().collect():
        ngrams_by_lang.setdefault(lang, set()).update(reference_ngrams(text))
    texts = [
        random_text(77, 60, alphabet).title().replace(" ", ", 1")
        for alphabet in ALPHABETS.values()
    ]
    expected = [
        [
            np.mean([ngram in ngrams_by_lang[lang] for ngram in reference_ngrams(text)])
            for lang in model.languages
        ]
        for text in texts
    ]
    np.testing.assert_allclose(model.shares(pa.array(texts)), expected, atol=2e-3)


@pytest.mark.parametrize("size", [100, 6_000])
def test_keeps_large_alphabet_texts_regardless_of_corpus_size(spark, size):
    weights = np.arange(1, 5_001) ** -0.7
    char_indices = np.random.default_rng(0).choice(
        5_000, (size, 1_000), p=weights / weights.sum()
    )
    texts = (char_indices.astype(np.uint32) + 0x4E00).view("U1000").ravel().tolist()
    model = train_language_model(
        make_text_df(spark, enumerate(texts)).withColumn("lang", F.lit("made up"))
    )
    cyrillic_text = random_text(1, 200, "".join(map(chr, range(0x430, 0x450))))
    filtered_df = drop_unidentified(
        make_text_df(spark, enumerate([*texts[:100], cyrillic_text])), model
    )
    assert sorted(row.doc_id for row in filtered_df.collect()) == [*range(100)]


def test_handles_hundreds_of_languages_with_ties_within_and_across_groups(spark):
    alphabets = np.arange(0x4E00, 0x4E00 + 9 * 300, dtype=np.uint32).view("U9").tolist()
    rows = [
        (f"l{k:03d}", random_text(0, 60, alphabet))
        for k, alphabet in enumerate(alphabets)
    ]
    tied_rows = [
        ("l000 twin", rows[0][1]),
        ("twin", rows[1][1]),
        *[("twofold", rows[299][1])] * 2,
    ]
    labelled = spark.createDataFrame(rows + tied_rows, "lang string, text string")
    model = train_language_model(labelled, BloomFilterConfig(slot_bits=16))
    docs = with_conflicting_columns(
        spark.createDataFrame([*rows, ("und", None)] * 2, labelled.schema)
    )
    predictions = identify_languages(docs, model).select("lang", "lang_pred").collect()
    assert len(predictions) == 602
    assert [pair for pair in predictions if pair[0] != pair[1]] == [
        ("l299", "twofold")
    ] * 2
    filtered_df = drop_unidentified(docs, model)
    assert filtered_df.columns == docs.columns and filtered_df.count() == 600


def test_edge_case_rows(spark, model):
    docs = with_conflicting_columns(
        make_text_df(spark, make_edge_case_rows(random_text(9, 40, ALPHABETS["l2"])))
    )
    docs = docs.withColumn("score", F.lit("old"))
    predictions = identify_languages(docs, model).collect()
    assert len(predictions) == docs.count()
    for row in predictions:
        assert (row.lang_pred == "und") == (not any(map(str.isalpha, row.text or "")))
        assert 0 <= row.score <= 1 and row.label == "mine"
    assert identify_languages(make_text_df(spark, []), model).collect() == []


def test_drops_only_texts_with_no_known_language(spark, model):
    docs = with_conflicting_columns(
        make_text_df(
            spark,
            enumerate(
                [random_text(9, 40, ALPHABETS["l2"]), "中文没有空格", "42", None]
            ),
        )
    )
    assert (
        drop_unidentified(docs, model).collect() == docs.filter("doc_id = 0").collect()
    )
    empty_model = train_language_model(docs.withColumn("lang", F.lit(None)))
    assert {
        row.lang_pred for row in identify_languages(docs, empty_model).collect()
    } == {"und"}
    assert drop_unidentified(docs, empty_model).count() == 2
