"""Text quality classifier: logistic regression on hashed word n-grams, trained with FTRL.

Follow-the-regularised-leader (McMahan et al., "Ad click prediction", 2013) keeps two accumulators
per feature and derives the weight from them in closed form. This gives each feature its own
learning rate, and L1 regularisation leaves most weights at exactly zero.

Training is distributed with iterative parameter mixing (McDonald et al., 2010). Examples are
hash-partitioned into shards (the ``lane`` column). In each epoch, every shard makes one pass over
its examples from the shared state, then Spark averages each feature's accumulators over the shards
that updated it. Shard assignment and example order depend only on the data, so input partitioning
and task retries do not change the model.

A model retains its accumulators, so it can be saved and later trained incrementally on new labels
without the original training data.
"""

import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass, replace
from functools import cached_property, partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast, StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtide.llm.batches import (
    BATCH_BYTES,
    rebatch_by_text_size,
    flatten_bytes,
    prepare_workers,
    find_run_starts,
    splitmix64,
    slices,
    to_binary_array,
)
from airtide.llm.documents import select_texts
from airtide.operators.keys import lookup_join
from airtide.session import stage

EXAMPLES_PER_SHARD = 4_000
MAX_EXAMPLES = 200_000

_FEATURE_DTYPE = np.dtype([("bucket", "<i4"), ("value", "<f2")])
_REPEAT_MARKER_HASH = xxhash.xxh3_64_intdigest(b"")
# Accumulators are shuffled in strided blocks (the slab column), far smaller than a row per feature.
_PARAM_BLOCK_DDL = "slab int, sums binary"
_MAX_PARAM_BLOCKS = 1_024

# A token is a run of bytes of the same class. All non-ASCII bytes are treated as letters.
_BLANK, _LINE_END, _LETTER, _DIGIT, _MARK = range(5)
_BYTE_CLASSES = np.full(256, _MARK, np.uint8)
_BYTE_CLASSES[: ord(" ") + 1] = _BLANK
_BYTE_CLASSES[ord("\n")] = _LINE_END
_BYTE_CLASSES[[code for code in range(256) if code > 127 or chr(code).isalpha()]] = (
    _LETTER
)
_BYTE_CLASSES[ord("0") : ord("9") + 1] = _DIGIT


class SparseRows(NamedTuple):
    """Sparse vectors in CSR layout: row r is ``features[offsets[r]:offsets[r + 1]]``."""

    features: np.ndarray
    offsets: np.ndarray

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with a dense weight vector."""
        terms = weights[self.features["bucket"]] * self.features["value"]
        return np.add.reduceat(terms, self.offsets[:-1])


@dataclass(frozen=True)
class NgramHasher:
    """Feature hasher that maps n-grams of up to ``max_order`` tokens to 2^``bits`` buckets.

    Case is preserved and runs of punctuation or newlines count as tokens, because capitalisation,
    punctuation and layout are strong quality signals. Numbers are distinguished only by length. An
    alphabetic token that matches either of the previous two is replaced with a repeat marker, so
    the model learns repetition independently of the word.
    """

    bits: int = 18
    max_order: int = 2

    @property
    def bias(self) -> int:
        """Index of the bias feature: the last bucket, whose value is 1 for every text."""
        return 1 << self.bits

    def vectors(self, texts: pa.Array) -> SparseRows:
        """Vectorize each full text as the square roots of its bucket frequencies, plus the bias."""
        token_rows, token_hashes = _words(texts)
        num_features, ngrams = self.bias + 1, token_hashes
        flat_indices = [np.arange(len(texts)) * num_features + self.bias]
        for shift in range(self.max_order):
            if shift:
                ngrams = splitmix64(ngrams[:-1]) ^ token_hashes[shift:]
            buckets = (splitmix64(ngrams) >> 64 - self.bits).astype(np.int64)
            flat_indices.append(
                (token_rows[shift:] * num_features + buckets)[
                    token_rows[shift:] == token_rows[: len(ngrams)]
                ]
            )
        flat_indices = np.sort(np.concatenate(flat_indices))
        run_starts = find_run_starts(flat_indices)
        rows, buckets = np.divmod(flat_indices[run_starts], num_features)
        counts = np.diff(run_starts, append=len(flat_indices))
        totals = np.maximum(np.bincount(rows, counts) - 1, 1)
        features = np.empty(len(rows), _FEATURE_DTYPE)
        features["bucket"] = buckets
        features["value"] = np.where(
            buckets == self.bias, 1, np.sqrt(counts / totals[rows])
        )
        return SparseRows(features, rows.searchsorted(np.arange(len(texts) + 1)))


@dataclass(frozen=True)
class FtrlOptimizer:
    """FTRL-Proximal optimizer with learning rate ``alpha / (beta + sqrt(n))``.

    For each feature, ``n`` accumulates squared gradients and ``z`` accumulates gradients minus a
    proximal term.
    """

    alpha: float = 4.0
    beta: float = 1.0
    l1: float = 0.2
    l2: float = 0.01

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Return the weights that minimise the cumulative regularised loss."""
        soft_thresholded = z.clip(-self.l1, self.l1) - z
        return soft_thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def update(
        self, z: np.ndarray, n: np.ndarray, features: np.ndarray, label: int
    ) -> None:
        """Update the accumulators in place with one training example."""
        buckets = features["bucket"].astype(np.intp)
        values = features["value"].astype(float)
        old_z, old_n = z[buckets], n[buckets]
        weights = self.weights(old_z, old_n)
        gradient = (_sigmoid(weights @ values) - label) * values
        n[buckets] = new_n = old_n + gradient * gradient
        z[buckets] = (
            old_z + gradient - (np.sqrt(new_n) - np.sqrt(old_n)) / self.alpha * weights
        )


@dataclass(frozen=True)
class QualityModel:
    """Classifier with two accumulators (``sums``) per bucket. Size is independent of the corpus."""

    hashing: NgramHasher
    rule: FtrlOptimizer
    sums: np.ndarray

    @cached_property
    def weights(self) -> np.ndarray:
        """Dense weight vector with one entry per bucket."""
        return self.rule.weights(*self.sums)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the settings and non-zero accumulators to a new Parquet directory."""
        nonzero_buckets = np.flatnonzero(self.sums.any(axis=0))
        z, n = self.sums[:, nonzero_buckets]
        settings = {"hashing": asdict(self.hashing), "rule": asdict(self.rule)}
        row = pa.Table.from_pylist(
            [{**settings, "buckets": nonzero_buckets, "z": z, "n": n}]
        )
        spark.createDataFrame(row).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityModel":
        """Load a model written by :meth:`save`."""
        (row,) = spark.read.parquet(path).toArrow().to_pylist()
        hashing = NgramHasher(**row["hashing"])
        sums = np.zeros((2, hashing.bias + 1))
        sums[:, row["buckets"]] = row["z"], row["n"]
        return cls(hashing, FtrlOptimizer(**row["rule"]), sums)

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the predicted probability of label 1 for each text."""
        logits = np.zeros(len(texts))
        for rows in slices(texts, BATCH_BYTES):
            logits[rows] = self.hashing.vectors(texts[rows]).dot(self.weights)
        return _sigmoid(logits)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    hashing: NgramHasher = NgramHasher(),
    rule: FtrlOptimizer = FtrlOptimizer(),
    epochs: int = 3,
    examples_per_shard: int = EXAMPLES_PER_SHARD,
    max_examples: int | None = MAX_EXAMPLES,
) -> QualityModel:
    """Train on the full ``text`` of documents whose ``doc_id`` has a ``label_col`` of 0 or 1.

    If there are more than ``max_examples`` labels, roughly that many are sampled by hash; None
    disables sampling. Null ids and other label values are ignored. Label rows are deduplicated but
    documents are not, and a document with both labels counts once for each. Null text is treated as
    empty. With no examples, all weights are zero and every text scores 0.5.
    """
    initial_model = QualityModel(hashing, rule, np.zeros((2, hashing.bias + 1)))
    return update_quality_model(
        initial_model, docs, labels, label_col, epochs, examples_per_shard, max_examples
    )


def update_quality_model(
    model: QualityModel,
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    epochs: int = 1,
    examples_per_shard: int = EXAMPLES_PER_SHARD,
    max_examples: int | None = MAX_EXAMPLES,
) -> QualityModel:
    """Continue training from ``model`` and return a new model.

    Examples are selected as in :func:`train_quality_model`. Weights of frequently seen features
    change slowly, while new features adapt quickly. With no examples, the weights are unchanged.
    """
    spark = docs.sparkSession
    hashing = model.hashing
    rule = model.rule
    prepare_workers(spark)
    valid_labels = _select_valid_labels(labels, label_col)
    num_labels = valid_labels.count()
    if max_examples is not None and num_labels > max_examples:
        valid_labels = valid_labels.filter(
            f"pmod(xxhash64(doc_id), {num_labels}) < {max_examples}"
        )
        num_labels = max_examples
    num_shards = max(1, math.ceil(num_labels / examples_per_shard))
    examples = (
        lookup_join(select_texts(docs), valid_labels, ["doc_id"], "text")
        .withColumn("draw", F.xxhash64("doc_id", "label", "text"))
        .withColumn("lane", F.pmod("draw", F.lit(num_shards)).cast("int"))
        .repartitionById(num_shards, "lane")
        .sortWithinPartitions("lane", "draw")
        .mapInArrow(
            partial(_vectorize_examples, hashing),
            "lane int, label double, features binary",
        )
        .persist(StorageLevel.DISK_ONLY)
    )
    sums = model.sums.copy()
    num_blocks = min(math.ceil(num_shards / 4), _MAX_PARAM_BLOCKS)
    try:
        for _ in range(epochs):
            broadcast_sums = spark.sparkContext.broadcast(sums)
            averaged_blocks = (
                examples.mapInArrow(
                    partial(_train_shards, rule, broadcast_sums, num_blocks),
                    f"lane int, {_PARAM_BLOCK_DDL}",
                )
                .repartitionById(num_blocks, "slab")
                .sortWithinPartitions("slab", "lane")
                .mapInArrow(_average_param_blocks, _PARAM_BLOCK_DDL)
                .collect()
            )
            broadcast_sums.destroy()
            for block_id, packed in averaged_blocks:
                means = np.frombuffer(packed).reshape(2, -1)
                np.copyto(sums[:, block_id::num_blocks], means, where=~np.isnan(means))
    finally:
        examples.unpersist()
    return replace(model, sums=sums)


def score_quality(
    docs: DataFrame, model: QualityModel, output_col: str = "score"
) -> DataFrame:
    """Add the predicted probability of label 1 for each ``text``, which is never truncated.

    Null or empty text is scored using only the bias. Rows are scored independently with no shuffle,
    so duplicates are preserved and empty input gives empty output. An existing ``output_col`` is
    overwritten.
    """
    prepare_workers(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(broadcast_model.value.scores(texts))

    return docs.withColumn(output_col, score(F.col("text").cast("string")))


def threshold_report(
    scored: DataFrame, labels: DataFrame, label_col: str = "quality", steps: int = 100
) -> DataFrame:
    """Evaluate the output of :func:`score_quality` at each ``threshold`` from 0 to 1.

    ``kept_rows`` counts all rows with a ``score`` at or above the threshold. ``precision`` and
    ``recall`` are computed for label 1 over the labelled examples, counted as in
    :func:`train_quality_model`, and are null if there are none. Pass held-out labels. Only a few
    counts are aggregated per threshold.
    """
    # score * steps can round across a threshold, so compare the score with the nearest threshold.
    nearest_step = f"int(rint(score * {steps}))"
    step_expr = f"{nearest_step} - int(score < {nearest_step} / {steps}) AS step"
    binned = stage(scored.selectExpr("bigint(doc_id) AS doc_id", step_expr))
    examples = lookup_join(
        binned, _select_valid_labels(labels, label_col), ["doc_id"], "step"
    ).groupBy("step")
    label_counts = examples.agg(
        F.count("*").alias("labelled"), F.sum("label").alias("good")
    )
    cumulative_sum = "coalesce(sum({}) OVER (ORDER BY step DESC), 0)".format
    return (
        scored.sparkSession.range(steps + 1)
        .toDF("step")
        .join(binned.groupBy("step").count(), "step", "left")
        .join(label_counts, "step", "left")
        .selectExpr(
            f"step / {steps} AS threshold",
            f"{cumulative_sum('count')} AS kept_rows",
            f"try_divide({cumulative_sum('good')}, {cumulative_sum('labelled')}) AS precision",
            f"try_divide({cumulative_sum('good')}, sum(good) OVER ()) AS recall",
        )
    )


def _select_valid_labels(labels: DataFrame, label_col: str) -> DataFrame:
    typed_labels = labels.select(
        F.col("doc_id").cast("long"), F.col(label_col).cast("double").alias("label")
    )
    return stage(
        typed_labels.filter("doc_id IS NOT NULL AND label IN (0, 1)").distinct()
    )


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of every token, in order. Distinct tokens are hashed once."""
    content, offsets = flatten_bytes(texts)
    byte_classes = _BYTE_CLASSES[content]
    content = np.where(byte_classes == _DIGIT, np.uint8(ord("0")), content)
    is_boundary = np.ones(len(content) + 1, bool)
    np.not_equal(byte_classes[1:], byte_classes[:-1], out=is_boundary[1:-1])
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    is_token = byte_classes[boundaries[:-1]] != _BLANK
    tokens = to_binary_array(content, boundaries).filter(is_token).dictionary_encode()
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, tokens.dictionary.to_pylist()), np.uint64
    )
    starts = boundaries[:-1][is_token]
    hashes = hashes[tokens.indices.to_numpy()]
    token_rows = np.repeat(np.arange(len(texts)), np.diff(starts.searchsorted(offsets)))
    is_repeat = np.zeros(len(hashes), bool)
    for lag in (1, 2):
        is_repeat[lag:] |= (hashes[lag:] == hashes[:-lag]) & (
            token_rows[lag:] == token_rows[:-lag]
        )
    hashes[is_repeat & (byte_classes[starts] == _LETTER)] = _REPEAT_MARKER_HASH
    return token_rows, hashes


def _vectorize_examples(
    hashing: NgramHasher, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches, BATCH_BYTES):
        features, offsets = hashing.vectors(batch["text"])
        packed = to_binary_array(
            features.view(np.uint8), offsets * _FEATURE_DTYPE.itemsize
        )
        yield batch.select(["lane", "label"]).append_column("features", packed)


def _train_shards(
    rule: FtrlOptimizer,
    start: Broadcast,
    num_blocks: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each shard's accumulators after one pass from ``start``, with NaN where not updated."""
    for shard_id, examples in groupby(_rows(batches), itemgetter("lane")):
        z, n = sums = start.value.copy()
        for example in examples:
            rule.update(
                z,
                n,
                np.frombuffer(example["features"], _FEATURE_DTYPE),
                example["label"],
            )
        updated_sums = np.where(n != start.value[1], sums, np.nan).astype(np.float32)
        packed = [
            updated_sums[:, block_id::num_blocks].tobytes()
            for block_id in range(num_blocks)
        ]
        block_id = np.arange(num_blocks, dtype=np.int32)
        yield pa.record_batch(
            {"lane": np.full_like(block_id, shard_id), "slab": block_id, "sums": packed}
        )


def _average_param_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Average each block's accumulators over the shards that updated them, or NaN if none did."""
    for block_id, shard_rows in groupby(_rows(batches), itemgetter("slab")):
        total = count = 0
        for row in shard_rows:
            sums = np.frombuffer(row["sums"], np.float32).astype(float)
            total = total + np.nan_to_num(sums)
            count = count + ~np.isnan(sums)
        means = total / np.where(count > 0, count, np.nan)
        yield pa.record_batch({"slab": np.int32([block_id]), "sums": [means.tobytes()]})


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
