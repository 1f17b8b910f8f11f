"""All URLs in these tests are synthetic."""

import math
import random
import re
from collections import Counter, defaultdict
from urllib.parse import urlsplit

import numpy as np
import pytest
from pyspark.sql import functions as F

from airtide.llm.queries import URL_RULES
from airtide.llm.urls import UrlRule, classify_urls, train_url_model, lexical_features
from tests.llm.corpus import make_text_df, random_text, with_conflicting_columns

LABELLED_SCHEMA = "url string, blocked boolean"


def generate_labelled_urls(seed, count):
    rng = random.Random(seed)
    for _ in range(count):
        host, *path = random_text(rng.random(), rng.randint(2, 4)).split()
        tld = rng.choice(["com", "org", "net", "test"])
        has_tracking = rng.random() < 0.25
        query = (
            f"?a={rng.getrandbits(40)}&b=1&c=2"
            if has_tracking
            else rng.choice(["", "?p=2"])
        )
        url = f"https://{host}.example.{tld}/{'/'.join(path)}{query}"
        yield url, has_tracking or tld == "test"


@pytest.fixture(scope="module")
def model(spark):
    train_df = spark.createDataFrame(
        [*generate_labelled_urls(0, 900), (None, True), ("x", None)], LABELLED_SCHEMA
    )
    return train_url_model(train_df, max_examples=500, trees=5)


def test_classifies_unseen_urls_by_lexical_features(spark, model):
    predictions = classify_urls(
        spark.createDataFrame(generate_labelled_urls(1, 400), LABELLED_SCHEMA),
        [],
        model,
    ).collect()
    assert (
        np.mean([row.blocked == (row.verdict == "block") for row in predictions]) > 0.97
    )


def reference_suffixes(url):
    _, host, path, _, _ = urlsplit(url)
    suffixes = [".".join(host.split(".")[-n_labels:]) for n_labels in (1, 2, 3)]
    suffixes += [
        "".join(re.findall(pattern, path)) for pattern in (r"\.[^./]*$", r"^/[^/]*/")
    ]
    return list(enumerate(suffixes))


def reference_features(url, labels_by_suffix, base_rate):
    def entropy(text):
        return -sum(
            n / len(text) * math.log2(n / len(text)) for n in Counter(text).values()
        )

    _, host, path, query, _ = urlsplit(url)
    features = [
        *map(len, (url, host, path, query)),
        host.count(".") + 1,
        path.count("/"),
    ]
    features += [
        host.count("-"),
        query.count("="),
        sum(map(str.isdigit, url)) / len(url),
    ]
    features += [entropy(url), entropy(host)]
    for labels in map(labels_by_suffix.__getitem__, reference_suffixes(url)):
        labels = labels if len(labels) >= 10 else []
        features += [(sum(labels) + 10 * base_rate) / (len(labels) + 10), len(labels)]
    return features


def reference_leaf(debug_string, features):
    """Evaluate a tree from its debug string (one If or Else per line, indented by depth)."""
    depth = 2
    for line in debug_string.splitlines()[1:]:
        if len(line) - len(line.lstrip()) == depth:
            if "Predict" in line:
                return float(line.split()[-1])
            _, _, feature, op, threshold = line.rstrip(")").split()
            depth += (features[int(feature)] <= float(threshold)) == (op == "<=")


def test_scores_match_reference_implementation(spark):
    train_rows = list(generate_labelled_urls(2, 300))
    labels_by_suffix = defaultdict(list)
    for url, blocked in train_rows:
        for suffix in reference_suffixes(url):
            labels_by_suffix[suffix].append(blocked)
    model = train_url_model(spark.createDataFrame(train_rows, LABELLED_SCHEMA), trees=3)
    trees = [tree.toDebugString for tree in model.trees.trees]
    for row in model.score(
        spark.createDataFrame(generate_labelled_urls(3, 100), LABELLED_SCHEMA)
    ).collect():
        x = reference_features(
            row.url, labels_by_suffix, np.mean([label for _, label in train_rows])
        )
        margin = np.dot(
            model.trees.treeWeights, [reference_leaf(tree, x) for tree in trees]
        )
        assert row.block_score == pytest.approx(1 / (1 + math.exp(-2 * margin)))


def test_allows_url_when_score_equals_threshold(spark):
    model = train_url_model(spark.createDataFrame([("a", True)], LABELLED_SCHEMA))
    pages_df = make_text_df(spark, [(1, "x://d/")], "page_id", "url")
    assert classify_urls(pages_df, [], model, threshold=1.0).first().verdict == "allow"


def test_parses_host_and_path_and_applies_longest_matching_rule(spark, model):
    expected = {
        "http://W.Example.ORG/es/5?x=/y#z": (
            "w.example.org",
            "/es/5",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/12": (
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "x://com/de/\n://b": ("com", "/de/\n://b", "com/de/", "block"),
        "http://example.org?/es/": ("example.org", "", None),
        "http://É.org:80/": ("É.org:80", "/", None),
        f"http://a.net/{'b.' * 100_000}": ("a.net", f"/{'b.' * 100_000}", None),
        "example.org/es/": ("", "", None),
        "": ("", "", None),
        None: ("", "", None),
    }
    pages_df = with_conflicting_columns(
        make_text_df(spark, [(None, url) for url in expected] * 2, "page_id", "url")
    )
    actual = classify_urls(
        pages_df.withColumn("host", F.lit("old")), URL_RULES, model
    ).collect()
    assert len(actual) == 2 * len(expected)
    for row in actual:
        model_verdict = "block" if row.block_score > 0.5 else "allow"
        assert (row.host, row.path, row.rule, row.verdict) == (
            *expected[row.url],
            model_verdict,
        )[:4]
        assert row.features == row.probability == "mine"


def test_lexical_features(spark):
    features = lexical_features(F.lit("x://a-b.ab/1/2/?p=3&q#r"))
    row = (
        spark.range(1)
        .select(*(value.alias(name) for name, value in features.items()))
        .first()
    )
    assert row[:9] == (23, 6, 5, 5, 2, 2, 1, 2, 3 / 23)
    assert row.host_entropy == pytest.approx(2 / 3 * np.log2(3) + 1 / 3 * np.log2(6))


@pytest.mark.parametrize("labels, guess", [([], "allow"), ([("a", True)], "block")])
def test_handles_empty_or_single_class_labels_and_tied_rules(spark, labels, guess):
    model = train_url_model(spark.createDataFrame(labels, LABELLED_SCHEMA))
    pages_df = make_text_df(spark, enumerate(["x://a.b/c", "x://d/"]), "page_id", "url")
    classified_df = classify_urls(
        pages_df, [UrlRule("allow", "b", "/c"), UrlRule("block", "b", "/c")], model
    )
    assert [row.verdict for row in classified_df.orderBy("page_id").collect()] == [
        "block",
        guess,
    ]


def test_empty_input_returns_no_verdicts(spark, model):
    assert (
        classify_urls(
            make_text_df(spark, [], "page_id", "url"), URL_RULES, model
        ).collect()
        == []
    )
