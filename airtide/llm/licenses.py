"""Paragraph-level licence notice detection.

A multinomial logistic regression on sparse word unigrams and bigrams predicts a paragraph's licence
family, or ``unknown``. It learns the families from augmented templates, and ``unknown`` from corpus
prose and hard negatives. Its probabilities are calibrated on examples held out from a separate fit.
A finding is *confirmed* if a span of the paragraph also contains nearly all the bigrams of one of
the family's templates, and is not negated.

A paragraph is a line plus its wrapped continuation lines; very long ones are split into overlapping
chunks. Words are runs of digits, ASCII letters and non-ASCII characters, so comment markers are
ignored.
"""

import random
import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtide.llm import license_templates
from airtide.llm.batches import (
    rebatch_by_text_size,
    flatten_bytes,
    sizes_to_offsets,
    prepare_workers,
    find_run_starts,
    slices,
    to_binary_array,
)
from airtide.llm.documents import select_texts
from airtide.session import run_concurrently

UNKNOWN = "unknown"

_BATCH_BYTES = 1 << 20
_WORD = re.compile(r"[a-z0-9\x80-\U0010FFFF]+")
# Byte lookup table: lower-cases A-Z, keeps other word bytes and maps everything else to a space.
_NORMALIZATION_TABLE = np.frombuffer(
    re.sub(rb"[^a-z0-9\x80-\xff]", b" ", bytes(range(256)).lower()), np.uint8
)
# Paragraphs with these keywords might be notices, so they are not used as negative examples.
_NOTICE_KEYWORD_PATTERN = r"(?i)licen[cs]|copyright|rights|permission|public domain|redistribut|prohibited|\bcc\b|gpl"
# Calibration assumes this many ordinary paragraphs per notice-like paragraph.
_PROSE_PER_TEMPLATE = 10
# Limit classifier input to the length seen in training. Every template fits in the chunk overlap.
_PARAGRAPH_CHARS = 2_000
_OVERLAP_CHARS = 400
# A line of this length is joined to the next, unless it ends a sentence or either has no words.
_WRAPPED_CHARS = range(20, 161)
_SENTENCE_END = r"[.!?][^\pL\pN]*$"
_NEGATIONS = frozenset(["not", "never", "nor", "neither", "cannot", "t", "longer"])
_WORD_SEPARATOR = r"[^\w.!?;:]+"
_PRECEDING_NEGATION = re.compile(
    rf"\b({'|'.join(_NEGATIONS)})({_WORD_SEPARATOR}(be|been|yet|\w+ly))*{_WORD_SEPARATOR}\Z"
)
# Number of extra words allowed within a template match.
_SLACK_WORDS = 3
_FINDING_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "stop": pa.int64(),
        "probability": pa.float64(),
        "family": pa.string(),
        "similarity": pa.float64(),
        "matched": pa.int64(),
        "confirmed": pa.bool_(),
    }
)
_FINDINGS_DDL = (
    "array<struct<start: long, stop: long, probability: double, family: string,"
    " similarity: double, matched: long, confirmed: boolean>>"
)


@dataclass(frozen=True)
class Vocabulary:
    """Feature vocabulary: ``words``, followed by the sorted integer codes of ``bigrams``."""

    words: pa.Array
    bigrams: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str]) -> "Vocabulary":
        """Build a vocabulary from the words and bigrams in ``texts``."""
        words = sorted({word for text in texts for word in _words(text)})
        word_ids = {word: i for i, word in enumerate(words)}
        bigrams = {bigram for text in texts for bigram in _bigrams(text)}
        return cls(
            pa.array(words),
            np.sort([word_ids[a] * len(words) + word_ids[b] for a, b in bigrams]),
        )

    def __len__(self) -> int:
        return len(self.words) + len(self.bigrams)

    def features(self, paragraphs: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct (paragraph, feature) index pairs as two parallel arrays."""
        data, offsets = flatten_bytes(paragraphs)
        tokens = pc.ascii_split_whitespace(
            to_binary_array(_NORMALIZATION_TABLE[data], offsets).view(pa.string())
        )
        word_ids = pc.index_in(tokens.flatten(), self.words).fill_null(-1).to_numpy()
        positions = np.flatnonzero(word_ids >= 0)
        row_ids = tokens.value_parent_indices().to_numpy()[positions]
        word_ids = word_ids[positions].astype(int)
        bigram_starts = np.flatnonzero(
            (np.diff(positions) == 1) & (np.diff(row_ids) == 0)
        )
        bigram_codes = (
            word_ids[bigram_starts] * len(self.words) + word_ids[bigram_starts + 1]
        )
        bigram_ids = self.bigrams.searchsorted(bigram_codes)
        in_vocabulary = self.bigrams.take(bigram_ids, mode="clip") == bigram_codes
        row_ids = np.concatenate([row_ids, row_ids[bigram_starts[in_vocabulary]]])
        features = np.concatenate(
            [word_ids, len(self.words) + bigram_ids[in_vocabulary]]
        )
        flat_indices = np.sort(row_ids * len(self) + features)
        return np.divmod(flat_indices[find_run_starts(flat_indices)], len(self))


class TemplateMatch(NamedTuple):
    """A character span with its count (``matched``) and fraction of a template's bigrams."""

    similarity: float = 0.0
    matched: int = 0
    start: int = 0
    stop: int = 0
    denied: bool = False


@dataclass(frozen=True)
class LicenseModel:
    """Classifier with ``weights`` (feature x class) and class ``biases``; class 0 is unknown."""

    classes: tuple[str, ...]
    vocabulary: Vocabulary
    weights: np.ndarray
    biases: np.ndarray
    templates: Mapping[str, list[frozenset]]

    def logits(self, paragraphs: pa.Array) -> np.ndarray:
        """Return the unnormalized log probability of each class for each paragraph."""
        row_ids, features = self.vocabulary.features(paragraphs)
        logits = np.tile(self.biases, (len(paragraphs), 1))
        starts = find_run_starts(row_ids)
        if len(starts):
            logits[row_ids[starts]] += np.add.reduceat(
                self.weights.take(features, axis=0), starts
            )
        return logits

    def probabilities(self, paragraphs: pa.Array) -> np.ndarray:
        """Return the class probabilities for each paragraph."""
        return _softmax(self.logits(paragraphs))

    def compare(
        self, paragraph: str, family: str, min_similarity: float
    ) -> tuple[TemplateMatch, bool]:
        """Return the family's best template match and whether it is confirmed.

        The best match is the longest confirmed one, or the most similar if none is confirmed.
        """
        lowered = paragraph.encode().lower().decode()
        words = list(_WORD.finditer(lowered))
        bigrams = list(pairwise(word[0] for word in words))
        matches = [
            _match_template(template, words, bigrams)
            for template in self.templates[family]
        ]
        candidates = [
            match
            for match in matches
            if match.matched and match.similarity >= min_similarity
        ]
        negated = [match for match in candidates if match.denied]
        confirmed = [
            a
            for a in candidates
            if all(a.stop <= b.start or b.stop <= a.start for b in negated)
        ]
        if not confirmed:
            return max(matches), False
        return max(confirmed, key=lambda match: (match.matched, match.similarity)), True

    def calibration(
        self, paragraphs: pa.Array, labels: np.ndarray, sample_weights: np.ndarray
    ) -> tuple[float, float]:
        """Grid-search the logit scale and unknown-class shift that minimize held-out log loss."""
        logits = self.logits(paragraphs)
        is_unknown = np.arange(len(self.classes)) == 0
        # Smooth the targets as in Platt scaling, to account for the limited examples per class.
        smoothing = 1 / (np.bincount(labels)[labels, None] + 2)
        one_hot = np.arange(len(self.classes)) == labels[:, None]
        targets = np.where(one_hot, 1 - smoothing, smoothing / (len(self.classes) - 1))

        def loss(params: tuple[float, float]) -> float:
            probs = _softmax(params[0] * logits + params[1] * is_unknown)
            return -sample_weights @ (targets * np.log(probs + 1e-300)).sum(axis=1)

        return min(product(np.geomspace(0.25, 4, 17), np.linspace(-3, 3, 13)), key=loss)

    def rescaled(self, scale: float, shift: float) -> "LicenseModel":
        """Return a copy of the model with the scale and shift from :meth:`calibration` applied."""
        biases = scale * self.biases + shift * (np.arange(len(self.classes)) == 0)
        return replace(self, weights=scale * self.weights, biases=biases)


def train_license_model(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] | None = None,
    examples_per_family: int = 300,
    max_prose_examples: int = 3_000,
    seed: int = 42,
) -> LicenseModel:
    """Train the classifier on ``templates`` keyed by family, defaulting to the built-in ones.

    Up to ``max_prose_examples`` paragraphs sampled from ``docs`` serve as negative examples and as
    surrounding context for the notices. If there are none, training relies on the hard negatives.
    One fit holds out a fifth of the prose and of each class's templates, with all their augmented
    variants, for calibration. That calibration is applied to the final model, fitted on all data.
    """
    templates, hard_negatives = (
        templates or license_templates.templates(),
        license_templates.build_hard_negatives(),
    )
    prose = _sample_negative_paragraphs(docs, max_prose_examples, seed)
    rng = random.Random(seed)
    examples = [
        (paragraph, 0, source_id) for source_id, paragraph in enumerate(["", *prose])
    ]
    for label, class_templates in enumerate([hard_negatives, *templates.values()]):
        class_templates = rng.sample(class_templates, len(class_templates))
        for i in range(
            max(examples_per_family * (1 if label else 3), len(class_templates))
        ):
            source_id = i % len(class_templates)
            examples.append(
                (
                    _augment_template(class_templates[source_id], prose, rng),
                    label,
                    source_id,
                )
            )
    texts, labels, source_ids = zip(*examples)
    paragraphs, labels, held_out = (
        pa.array(texts),
        np.array(labels),
        np.array(source_ids) % 5 == 4,
    )
    vocabulary = Vocabulary.of(
        [
            *hard_negatives,
            *(template for family in templates.values() for template in family),
        ]
    )
    bigrams = {
        family: list(map(_bigrams, class_templates))
        for family, class_templates in templates.items()
    }

    def fit(paragraphs: pa.Array, labels: np.ndarray) -> LicenseModel:
        row_ids, features = vocabulary.features(paragraphs)
        features_by_row = np.split(
            features, row_ids.searchsorted(range(1, len(labels)))
        )
        rows = [
            (
                float(label),
                SparseVector(len(vocabulary), indices, np.ones(len(indices))),
            )
            for label, indices in zip(labels, features_by_row)
        ]
        lr_model = LogisticRegression(
            family="multinomial", regParam=1e-4, standardization=False, maxIter=30
        ).fit(
            docs.sparkSession.createDataFrame(rows, ["label", "features"]).coalesce(1)
        )
        weights = np.ascontiguousarray(lr_model.coefficientMatrix.toArray().T)
        biases = lr_model.interceptVector.toArray()
        return LicenseModel((UNKNOWN, *templates), vocabulary, weights, biases, bigrams)

    calibration_model, model = run_concurrently(
        docs.sparkSession,
        lambda: fit(paragraphs.filter(~held_out), labels[~held_out]),
        lambda: fit(paragraphs, labels),
    )
    sample_weights = np.ones(len(labels))
    num_prose = len(prose) + 1
    sample_weights[:num_prose] = (
        _PROSE_PER_TEMPLATE * (len(labels) - num_prose) / num_prose
    )
    calibration_set = (
        paragraphs.filter(held_out),
        labels[held_out],
        sample_weights[held_out],
    )
    return model.rescaled(*calibration_model.calibration(*calibration_set))


def scan_licenses(
    docs: DataFrame,
    model: LicenseModel,
    min_probability: float = 0.5,
    min_similarity: float = 0.85,
) -> DataFrame:
    """Return ``doc_id``, ``findings`` and the sorted, confirmed ``families`` for each document.

    A finding is a paragraph whose most likely class is a family, with at least ``min_probability``;
    ties with unknown resolve to unknown. It contains the paragraph's ``start`` and ``stop``
    character offsets, its ``family`` and ``probability``, the template ``similarity`` and the
    number of ``matched`` bigrams. It is ``confirmed`` if it reaches ``min_similarity`` and the
    matched span is not negated. The rest of the paragraph is then reclassified, and may confirm
    further families.

    Null and empty texts have no findings. Rows of any length are scanned in full and independently,
    without a shuffle, so duplicates are preserved and empty input gives empty output. Columns other
    than ``doc_id`` and ``text`` are ignored.
    """
    prepare_workers(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    thresholds = min_probability, min_similarity

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches, _BATCH_BYTES):
            findings = [[] for _ in range(len(batch))]
            for row_id, *finding in _find_notices(
                broadcast_model.value, batch["text"], *thresholds
            ):
                findings[row_id].append(tuple(finding))
            findings = pa.array(list(map(sorted, findings)), pa.list_(_FINDING_TYPE))
            yield pa.record_batch({"doc_id": batch["doc_id"], "findings": findings})

    confirmed_families = F.filter("findings", lambda finding: finding.confirmed).family
    findings_df = select_texts(docs).mapInArrow(
        scan_partition, f"doc_id long, findings {_FINDINGS_DDL}"
    )
    return findings_df.withColumn(
        "families", F.sort_array(F.array_distinct(confirmed_families))
    )


def best_confirmed_finding(findings: Column) -> Column:
    """Return the ``family`` and ``probability`` of the top confirmed finding, or null if none.

    Any licence grant ranks above a proprietary notice. The longest match is preferred next, because
    a licence text can mention other licences. Remaining ties are broken by highest probability,
    then by the family name that sorts last.
    """

    def build_sort_key(finding: Column) -> Column:
        is_grant = finding.family != license_templates.PROPRIETARY
        return F.struct(
            is_grant,
            *(finding[c].alias(c) for c in ("matched", "probability", "family")),
        )

    return F.array_max(
        F.transform(
            F.filter(findings, lambda finding: finding.confirmed), build_sort_key
        )
    )


def _find_notices(
    model: LicenseModel, texts: pa.Array, min_probability: float, min_similarity: float
) -> Iterator[tuple]:
    """Yield the row index and fields of each finding, once per paragraph and family."""
    paragraphs, row_ids, starts = _split_paragraphs(texts)
    stops = starts + pc.utf8_length(paragraphs).to_numpy()
    for batch_slice in slices(paragraphs, _BATCH_BYTES // 4):
        indices = range(batch_slice.start, batch_slice.stop)
        pending = paragraphs[batch_slice]
        confirmed = {}
        while indices:
            probs = model.probabilities(pending)
            remainders = {}
            top_class = probs.argmax(axis=1)
            top_prob = probs.max(axis=1)
            for hit in np.flatnonzero((top_class > 0) & (top_prob >= min_probability)):
                idx = indices[hit]
                text = pending[hit].as_py()
                family = model.classes[top_class[hit]]
                match, is_confirmed = model.compare(text, family, min_similarity)
                if (
                    idx not in confirmed
                    or is_confirmed
                    and family not in confirmed[idx]
                ):
                    fields = (
                        top_prob[hit],
                        family,
                        match.similarity,
                        match.matched,
                        is_confirmed,
                    )
                    yield row_ids[idx], starts[idx], stops[idx], *fields
                if is_confirmed:
                    confirmed.setdefault(idx, set()).add(family)
                    remainders[idx] = f"{text[: match.start]} {text[match.stop :]}"
            indices = list(remainders)
            pending = pa.array(remainders.values(), pa.string())


def _match_template(
    template: frozenset, words: list[re.Match], bigrams: list[tuple]
) -> TemplateMatch:
    """Find the roughly template-length span that contains the most template bigrams."""
    hits = [pos for pos, bigram in enumerate(bigrams) if bigram in template]
    best_hits = {}
    for i, window_start in enumerate(hits):
        window_end = window_start + len(template) + _SLACK_WORDS
        window_hits = {
            bigrams[pos]: pos for pos in reversed(hits[i:]) if pos <= window_end
        }
        best_hits = max(window_hits, best_hits, key=len)
    if not best_hits:
        return TemplateMatch()
    span = words[min(best_hits.values()) : max(best_hits.values()) + 2]
    start = span[0].start()
    extra_words = {word[0] for word in span}.difference(*template)
    negated = extra_words & _NEGATIONS or _PRECEDING_NEGATION.search(
        span[0].string, max(start - 80, 0), start
    )
    return TemplateMatch(
        len(best_hits) / len(template),
        len(best_hits),
        start,
        span[-1].end(),
        bool(negated),
    )


def _split_paragraphs(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return all paragraphs in order, with their row indices and start offsets within each row."""
    lines, row_ids, starts = _unwrap_lines(texts)
    lengths = pc.utf8_length(lines).to_numpy()
    stride = _PARAGRAPH_CHARS - _OVERLAP_CHARS
    chunk_counts = np.maximum(-((_OVERLAP_CHARS - lengths) // stride), 1)
    line_ids = np.repeat(np.arange(len(lines)), chunk_counts)
    chunk_offsets = (
        np.arange(len(line_ids)) - sizes_to_offsets(chunk_counts)[line_ids]
    ) * stride
    chunks = [
        text[offset : offset + _PARAGRAPH_CHARS]
        for text in lines.filter(chunk_counts > 1).to_pylist()
        for offset in range(0, len(text) - _OVERLAP_CHARS, stride)
    ]
    is_chunk = chunk_counts[line_ids] > 1
    indices = np.where(is_chunk, len(lines) + np.cumsum(is_chunk) - 1, line_ids)
    paragraphs = pa.concat_arrays([lines, pa.array(chunks, lines.type)]).take(indices)
    return paragraphs, row_ids[line_ids], starts[line_ids] + chunk_offsets


def _unwrap_lines(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    lines_by_row = pc.split_pattern(texts.fill_null(""), "\n")
    lines = lines_by_row.flatten()
    row_ids = lines_by_row.value_parent_indices().to_numpy()
    lengths = pc.utf8_length(lines).to_numpy()
    offsets = sizes_to_offsets(lengths + 1)
    starts = offsets[:-1] - offsets[lines_by_row.offsets.to_numpy()[row_ids]]

    short_lines = pc.if_else(lengths < _WRAPPED_CHARS.stop, lines, "")
    has_word, ends_sentence = (
        np.asarray(pc.match_substring_regex(short_lines, pattern))
        for pattern in (r"[\pL\pN]", _SENTENCE_END)
    )
    is_wrapped = has_word & ~ends_sentence & (lengths >= _WRAPPED_CHARS.start)
    is_continuation = np.append(
        False, is_wrapped[:-1] & has_word[1:] & (np.diff(row_ids) == 0)
    )
    first_line_ids = np.flatnonzero(~is_continuation)
    line_groups = pa.ListArray.from_arrays(np.append(first_line_ids, len(lines)), lines)
    return (
        pc.binary_join(line_groups, pa.scalar("\n", lines.type)),
        row_ids[first_line_ids],
        starts[first_line_ids],
    )


def _sample_negative_paragraphs(
    docs: DataFrame, sample_size: int, seed: int
) -> list[str]:
    """Sample up to ``sample_size`` paragraphs without notice keywords, from about as many docs."""
    texts = select_texts(docs)
    num_buckets = max(texts.count() // max(sample_size, 1), 1)
    sampled = (
        texts.filter(F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(num_buckets)) == 0)
        .select(F.explode(F.split("text", "\n")).alias("paragraph"))
        .filter(F.length("paragraph").between(1, _PARAGRAPH_CHARS))
        .filter(~F.col("paragraph").rlike(_NOTICE_KEYWORD_PATTERN))
        .distinct()
        .orderBy(F.xxhash64(F.lit(seed), "paragraph"))
    )
    return [paragraph for (paragraph,) in sampled.limit(sample_size).collect()]


def _augment_template(template: str, prose: Sequence[str], rng: random.Random) -> str:
    """Randomly augment a template with a version suffix, a dropped word or surrounding prose."""
    words = [*template.split(), rng.choice(license_templates.VERSION_SUFFIXES)]
    if len(words) > 6 and rng.random() < 0.2:
        del words[rng.randrange(len(words) // 2)]
    if prose and rng.random() < 0.4:
        context = rng.choice(prose).split()
        insert_at = rng.randint(0, len(context))
        words = [*context[:insert_at], *words, *context[insert_at:]]
    return " ".join(words)


def _words(text: str) -> list[str]:
    return _WORD.findall(text.encode().lower().decode())


def _bigrams(text: str) -> frozenset:
    return frozenset(pairwise(_words(text)))


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
