"""URL filtering with allow/block rules, falling back to gradient-boosted trees if no rule matches.

The model uses only lexical URL features, all computed by built-in expressions, so scoring is a
single pass over the ``url`` column without a shuffle.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtide.llm.documents import temp_column_name
from airtide.session import stage

ALLOW, BLOCK = "allow", "block"

# Pseudo-count for smoothing each suffix's block rate toward the global rate. Suffixes with fewer
# examples than this are dropped, since their rate would leak their labels.
_PRIOR_EXAMPLES = 10


@dataclass(frozen=True)
class UrlRule:
    """A ``verdict`` for URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK) or not self.host:
            raise ValueError(
                f"a rule needs a host and the verdict {ALLOW!r} or {BLOCK!r}"
            )

    def __str__(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class UrlModel:
    """A gradient-boosted URL classifier with its suffix statistics and global ``block_rate``.

    Unless the training data has both classes, ``trees`` is None and every score is the block rate.
    """

    trees: GBTClassificationModel | None
    suffixes: DataFrame
    block_rate: float

    def score(self, pages: DataFrame) -> DataFrame:
        """Add ``block_score``, the probability that each page's ``url`` should be blocked."""
        if self.trees is None:
            return pages.withColumn("block_score", F.lit(self.block_rate))
        # Nest the input columns in a struct to avoid name collisions with intermediate columns.
        packed = pages.select(F.struct("*").alias("page"), F.col("url").cast("string"))
        scored = self.trees.transform(
            _with_features(packed, self.suffixes, self.block_rate)
        )
        score_col = temp_column_name()
        unpacked = scored.select(
            "page.*", vector_to_array("probability")[1].alias(score_col)
        )
        return unpacked.withColumn("block_score", F.col(score_col)).drop(score_col)


def extract_host(url: Column) -> Column:
    """Extract the text after the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing A-Z."""
    return F.translate(
        _part(url, r"://([^/?#]*)"), string.ascii_uppercase, string.ascii_lowercase
    )


def extract_path(url: Column) -> Column:
    """Extract the text after the host up to ``?`` or ``#``; empty if the URL has no ``://``."""
    return _part(url, r"://[^/?#]*([^?#]*)")


def find_matching_rule(url: Column, rules: Sequence[UrlRule]) -> Column:
    """Return a struct of the matching ``rule`` and its ``verdict``, or null if none matches.

    The longest rule takes precedence. Ties prefer block rules, then the longer host.
    """
    ordered = sorted(
        rules, key=lambda r: (-len(str(r)), r.verdict != BLOCK, -len(r.host))
    )
    entries = (
        (str(rule), rule.verdict, f".{rule.host}", rule.path) for rule in ordered
    )
    rule_array = F.array(*(F.struct(*map(F.lit, entry)) for entry in entries)).cast(
        "array<struct<rule: string, verdict: string, domain: string, prefix: string>>"
    )

    def find_first_match(parts: Column) -> Column:
        matches = F.filter(
            rule_array,
            lambda r: parts.host.endswith(r.domain) & parts.path.startswith(r.prefix),
        )
        return F.get(matches, 0).dropFields("domain", "prefix")

    url_parts = F.struct(
        F.concat(F.lit("."), extract_host(url)).alias("host"),
        extract_path(url).alias("path"),
    )
    return F.transform(F.array(url_parts), find_first_match)[0]


def label_by_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Return the URLs that match a rule as labelled examples for :func:`train_url_model`."""
    verdict = find_matching_rule(F.col("url"), rules).verdict
    return pages.select("url", (verdict == BLOCK).alias("blocked")).dropna()


def lexical_features(url: Column) -> dict[str, Column]:
    """Return lexical feature expressions by name. A null URL is treated as an empty string."""
    url = F.coalesce(url, F.lit(""))
    host, path, query = (
        extract_host(url),
        extract_path(url),
        _part(url, r"^[^?#]*\?([^#]*)"),
    )
    return {
        "length": F.length(url),
        "host_length": F.length(host),
        "path_length": F.length(path),
        "query_length": F.length(query),
        "host_depth": F.regexp_count(host, F.lit(r"[^.]+")),
        "path_depth": F.regexp_count(path, F.lit(r"[^/]+")),
        "host_hyphens": F.regexp_count(host, F.lit("-")),
        "parameters": F.regexp_count(query, F.lit(r"[^&;]+")),
        "digit_ratio": F.regexp_count(url, F.lit("[0-9]"))
        / F.greatest(F.length(url), F.lit(1)),
        "entropy": _entropy(url),
        "host_entropy": _entropy(host),
    }


def train_url_model(
    labelled: DataFrame,
    max_examples: int = 200_000,
    trees: int = 12,
    max_depth: int = 4,
    seed: int = 42,
) -> UrlModel:
    """Train the classifier on distinct (``url``, ``blocked``) examples.

    Rows with a null in either column are dropped. Larger inputs are randomly downsampled to at most
    ``max_examples`` rows, which also bounds the size of the broadcast suffix statistics.
    """
    labelled = labelled.selectExpr(
        "CAST(url AS string)", "CAST(blocked AS double) AS label"
    )
    labelled = labelled.dropna()
    num_buckets = -(-labelled.count() // max_examples) or 1
    sampled = labelled.filter(
        F.pmod(F.xxhash64(F.lit(seed), "url"), F.lit(num_buckets)) == 0
    ).distinct()
    examples = stage(
        sampled.orderBy(F.xxhash64("url"), "url", "label").limit(max_examples)
    )
    block_rate = examples.agg(F.avg("label")).first()[0] or 0.0
    smoothed = (F.sum("label") + _PRIOR_EXAMPLES * block_rate) / (
        F.count("*") + _PRIOR_EXAMPLES
    )
    suffix_stats = stage(
        examples.select(
            "label", F.explode(F.array(*_suffix_hashes(F.col("url")))).alias("suffix")
        )
        .groupBy("suffix")
        .agg(smoothed.alias("rate"), F.count("*").alias("seen"))
        .filter(F.col("seen") >= _PRIOR_EXAMPLES)
    )
    if block_rate in (0.0, 1.0):
        return UrlModel(None, suffix_stats, block_rate)
    classifier = GBTClassifier(
        maxIter=trees,
        maxDepth=max_depth,
        stepSize=0.3,
        minInstancesPerNode=5,
        seed=seed,
    )
    train_df = stage(
        _with_features(examples, suffix_stats, block_rate).select("label", "features")
    )
    return UrlModel(classifier.fit(train_df), suffix_stats, block_rate)


def classify_urls(
    pages: DataFrame, rules: Sequence[UrlRule], model: UrlModel, threshold: float = 0.5
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``block_score`` for each page's ``url``.

    If no rule matches, a URL is blocked only when its score is strictly above ``threshold``. A null
    URL or one without ``://`` has an empty host and path, matches no rule and is scored as usual.
    URLs are classified row by row without truncation, so duplicates are preserved and empty input
    gives empty output. Existing columns with the same names as the outputs are overwritten.
    """
    url = F.col("url").cast("string")
    rule_match = find_matching_rule(url, rules)
    model_verdict = F.when(F.col("block_score") > threshold, BLOCK).otherwise(ALLOW)
    return model.score(pages).withColumns(
        {
            "host": extract_host(url),
            "path": extract_path(url),
            "rule": rule_match.rule,
            "verdict": F.coalesce(rule_match.verdict, model_verdict),
        }
    )


def _with_features(
    df: DataFrame, suffix_stats: DataFrame, block_rate: float
) -> DataFrame:
    """Add a ``features`` vector of lexical features and suffix statistics for each ``url``."""
    feature_cols = list(lexical_features(F.col("url")).values())
    for i, suffix_hash in enumerate(_suffix_hashes(F.col("url"))):
        lookup_df = suffix_stats.toDF(f"suffix_{i}", f"rate_{i}", f"seen_{i}")
        df = df.join(
            F.broadcast(lookup_df), suffix_hash == F.col(f"suffix_{i}"), "left"
        )
        feature_cols.append(F.coalesce(f"rate_{i}", F.lit(block_rate)))
        feature_cols.append(F.coalesce(f"seen_{i}", F.lit(0)))
    return df.withColumn(
        "features", array_to_vector(F.array(*feature_cols).cast("array<double>"))
    )


def _suffix_hashes(url: Column) -> list[Column]:
    """Hash the last one, two and three host labels, the file extension and the first directory."""
    host, path = extract_host(url), extract_path(url)
    parts = [F.substring_index(host, ".", -num_labels) for num_labels in (1, 2, 3)]
    parts += [_part(path, r"(\.[^./]*+)\z"), _part(path, r"^(/[^/]*/)")]
    return [F.xxhash64(F.lit(i), part) for i, part in enumerate(parts)]


def _part(text: Column, pattern: str) -> Column:
    return F.regexp_extract(F.coalesce(text, F.lit("")), pattern, 1)


def _entropy(text: Column) -> Column:
    """Compute the character-level Shannon entropy of a string, in bits."""

    def compute_entropy(text: Column) -> Column:
        probabilities = F.transform(
            F.array_distinct(F.regexp_extract_all(text, F.lit("(?s)."), 0)),
            lambda character: 1 - F.length(F.replace(text, character)) / F.length(text),
        )
        return F.aggregate(
            probabilities, F.lit(0.0), lambda acc, p: acc - p * F.log2(p)
        )

    return F.transform(F.array(text), compute_entropy)[0]
