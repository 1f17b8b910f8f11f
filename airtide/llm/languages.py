"""Language identification using bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its n-grams. The filters share their hash functions and are
stored slot by slot, one bit per language, so ANDing an n-gram's slots gives a bitmask of all
languages that contain it. A text's matches are counted per language and corrected for each filter's
false positive rate. The language with the highest match rate is predicted.

N-grams are extracted from lower-cased runs of letters, with a boundary marker at each end.
"""

import sys
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cache, partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtide.llm.batches import (
    sizes_to_offsets,
    prepare_workers,
    find_run_starts,
    splitmix64,
    slices,
)
from airtide.llm.documents import temp_column_name
from airtide.operators.keys import first_row_per_key, lookup_join
from airtide.session import stage

UNDETERMINED = "und"
# Together with the filter size, this limits how much data is collected and broadcast at a time.
LANGUAGES_PER_GROUP = 256

_BATCH_BYTES = 1 << 20
_BLOCK_CHARS = 1 << 17
# Lookup table from a bitmask byte to its eight per-language bits.
_MASK_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    np.float64
)


@dataclass(frozen=True)
class BloomFilterConfig:
    """Filter settings: 2^``slot_bits`` slots, ``probes`` hashes, n-grams up to ``max_order``."""

    max_order: int = 4
    slot_bits: int = 21
    probes: int = 2

    def slots(self, ngram_hashes: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the slot index of every n-gram, one array per hash function."""
        for multiplier in splitmix64(
            np.arange(1, self.probes + 1, dtype=np.uint64)
        ).astype(np.uint32):
            yield ngram_hashes * (multiplier | 1) >> 32 - self.slot_bits


@dataclass(frozen=True)
class LanguageModel:
    """Bloom filters for one group of ``languages``, with any remaining filters stored in ``rest``.

    Each row of ``planes`` packs eight filters into one byte per slot. ``chance`` is each filter's
    false positive rate, and ``usual`` is its expected match rate on unseen text in its own
    language.
    """

    shape: BloomFilterConfig
    languages: tuple[str, ...]
    planes: np.ndarray
    chance: np.ndarray
    usual: np.ndarray
    rest: DataFrame | None = None

    @classmethod
    def of(cls, config: BloomFilterConfig, filters: DataFrame) -> "LanguageModel":
        """Load and bit-slice the stored filters of the languages with the most training text."""
        ranked = filters.orderBy(F.desc("size"), "lang").select("lang", "usual")
        top_rows = ranked.take(LANGUAGES_PER_GROUP + 1)
        expected_scores = dict(top_rows[:LANGUAGES_PER_GROUP])
        languages = tuple(expected_scores)
        in_group = F.col("lang").isin(*expected_scores)
        planes = np.zeros((-(-len(languages) // 8), 1 << config.slot_bits), np.uint8)
        fp_rates = np.zeros(len(languages))
        for language, packed in (
            filters.filter(in_group).select("lang", "bits").collect()
        ):
            lang_idx = languages.index(language)
            bits = np.unpackbits(np.frombuffer(packed, np.uint8))
            planes[lang_idx // 8] |= bits << 7 - lang_idx % 8
            fp_rates[lang_idx] = bits.mean() ** config.probes
        remaining = (
            filters.filter(~in_group) if len(top_rows) > len(languages) else None
        )
        return cls(
            config,
            languages,
            planes,
            fp_rates,
            np.array([*expected_scores.values()]),
            remaining,
        )

    def groups(self) -> Iterator["LanguageModel"]:
        """Yield this language group, then lazily load and yield each remaining group."""
        group = self
        while group.rest is not None:
            yield replace(group, rest=None)
            group = self.of(self.shape, group.rest)
        yield group

    def shares(self, texts: pa.Array) -> np.ndarray:
        """Return corrected n-gram match rates per text and language; NaN if it has no letters."""
        matches = np.zeros((len(texts), len(self.planes), 8))
        totals = np.zeros(len(texts))
        for row_ids, ngram_hashes in _iter_ngram_hashes(texts, self.shape.max_order):
            slots, rows = list(self.shape.slots(ngram_hashes)), slice(
                row_ids[0], row_ids[-1] + 1
            )
            bin_offsets = (row_ids - row_ids[0]) << 8
            for plane_idx, plane in enumerate(self.planes):
                masks = np.bitwise_and.reduce([plane.take(slot) for slot in slots])
                mask_counts = np.bincount(
                    bin_offsets | masks, minlength=bin_offsets[-1] + 256
                ).reshape(-1, 256)
                matches[rows, plane_idx] += mask_counts @ _MASK_BITS
            totals[rows] += np.diff(
                row_ids.searchsorted(np.arange(rows.start, rows.stop + 1))
            )
        match_rates = matches.reshape(len(texts), -1)[:, : len(self.languages)]
        match_rates /= np.where(totals > 0, totals, np.nan)[:, None]
        return (match_rates - self.chance) / np.maximum(1 - self.chance, 1e-9)

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's in-group ``lang_pred``, ``score`` and expected score (``usual``)."""
        best_idx = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        for rows in slices(texts, _BATCH_BYTES) if self.languages else ():
            match_rates = self.shares(texts[rows])
            has_letters = ~np.isnan(match_rates[:, 0])
            best_idx[rows][has_letters] = match_rates[has_letters].argmax(axis=1)
            scores[rows][has_letters] = match_rates[has_letters].max(axis=1).clip(0, 1)
        labels = pa.array([*self.languages, UNDETERMINED]).take(best_idx)
        expected_scores = np.append(self.usual, 1.0)[best_idx]
        return pa.StructArray.from_arrays(
            [labels, scores, expected_scores], ["lang_pred", "score", "usual"]
        )


def train_language_model(
    labelled_docs: DataFrame,
    config: BloomFilterConfig = BloomFilterConfig(),
    min_share: float = 1e-6,
    min_ratio: float = 0.1,
) -> LanguageModel:
    """Train a Bloom filter per language on the full ``text`` of every row that has a ``lang``.

    An n-gram is added to a language's filter if its relative frequency there is at least
    ``min_share``, and at least ``min_ratio`` times its highest relative frequency in any language.
    This keeps quotations and label noise from saturating the filters as the corpus grows, and caps
    the number of n-grams per language. A language's expected score is a leave-one-out estimate: the
    fraction of its n-grams that would still be included with one fewer occurrence.

    Any number of languages is supported. Texts without letters are ignored, duplicate rows count
    each time, and empty input gives a model with no languages.
    """
    prepare_workers(labelled_docs.sparkSession)
    ngram_counts = stage(
        labelled_docs.selectExpr("CAST(lang AS string)", "CAST(text AS string)")
        .dropna()
        .mapInArrow(
            partial(_count_ngrams, config.max_order),
            "lang string, gram int, count long",
        )
        .groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
    )
    language_totals = stage(
        ngram_counts.groupBy("lang").agg(F.sum("count").alias("size"))
    )

    def build_filter(ngrams: pa.Table) -> pa.Table:
        bits = np.zeros(1 << config.slot_bits, bool)
        for slots in config.slots(ngrams["gram"].to_numpy().view(np.uint32)):
            bits[slots] = True
        counts = ngrams["count"].to_numpy()
        total = ngrams["size"][0].as_py()
        expected_score = counts[counts - 1 >= max(min_share * total, 1)].sum() / total
        columns = {
            "size": [total],
            "usual": [expected_score],
            "bits": [np.packbits(bits).tobytes()],
        }
        return pa.table({"lang": ngrams["lang"][:1], **columns})

    filters = (
        lookup_join(ngram_counts, language_totals, ["lang"], "gram")
        .withColumn("share", F.col("count") / F.col("size"))
        .filter(F.col("share") >= min_share)
        .withColumn("top_share", F.expr("max(share) OVER (PARTITION BY gram)"))
        .filter(F.col("share") >= min_ratio * F.col("top_share"))
        .select("lang", "gram", "count", "size")
        .groupBy("lang")
        .applyInArrow(build_filter, "lang string, size long, usual double, bits binary")
    )
    return LanguageModel.of(config, stage(filters, large_rows=True))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add each full ``text``'s predicted language, ``lang_pred``, and a ``score`` from 0 to 1.

    The score is the n-gram match rate, corrected for false positives. Ties are broken by most
    training text, then by first language name. Null texts and texts without letters get ``und``
    with score 0, as do all texts if the model has no languages. Rows of any length are scored
    independently, so duplicates are preserved and empty input gives empty output. Existing
    ``lang_pred`` and ``score`` columns are overwritten.
    """
    pred_col = temp_column_name()
    output_cols = {field: F.col(pred_col)[field] for field in ("lang_pred", "score")}
    return (
        _with_language_prediction(docs, model, pred_col)
        .withColumns(output_cols)
        .drop(pred_col)
    )


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, min_score_ratio: float = 0.4
) -> DataFrame:
    """Keep rows that score at least ``min_score_ratio`` times their language's expected score.

    The threshold is relative because scores are low for large alphabets and vary with corpus size;
    the expected score tracks both effects. Kept rows are unchanged. A model with no languages
    cannot score anything, so it keeps every text that contains a letter.
    """
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    pred_col = temp_column_name()
    meets_threshold = F.expr(
        f"{pred_col}.score > 0 AND {pred_col}.score >= {min_score_ratio} * {pred_col}.usual"
    )
    return (
        _with_language_prediction(docs, model, pred_col)
        .filter(meets_threshold)
        .drop(pred_col)
    )


def _with_language_prediction(
    docs: DataFrame, model: LanguageModel, pred_col: str
) -> DataFrame:
    """Add the prediction struct as ``pred_col``.

    A single language group needs no shuffle. Multiple groups take one pass each, and the
    highest-scoring prediction is kept.
    """
    prepare_workers(docs.sparkSession)
    text = F.col("text").cast("string")

    def build_prediction(group: LanguageModel) -> Column:
        broadcast_model = docs.sparkSession.sparkContext.broadcast(group)

        @F.arrow_udf("lang_pred string, score double, usual double")
        def predict(texts: pa.Array) -> pa.Array:
            return broadcast_model.value.predict(texts)

        return predict(text).alias(pred_col)

    if model.rest is None:
        return docs.select("*", build_prediction(model))
    key_col = temp_column_name()
    salt_col = temp_column_name()
    keyed_docs = docs.withColumn(
        key_col, F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))
    )
    group_preds = (
        stage(
            keyed_docs.select(
                key_col, F.lit(group_idx).alias("group"), build_prediction(group)
            )
        )
        for group_idx, group in enumerate(model.groups())
    )
    order_by = [F.desc(f"{pred_col}.score"), F.asc("group")]
    best_preds = stage(
        first_row_per_key(
            reduce(DataFrame.union, group_preds), [key_col], order_by
        ).drop("group")
    )
    salted_docs = keyed_docs.withColumn(salt_col, F.spark_partition_id())
    return lookup_join(salted_docs, best_preds, [key_col], salt_col).drop(
        key_col, salt_col
    )


def _count_ngrams(
    max_order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            partial_counts = []
            for rows in slices(texts, _BATCH_BYTES):
                for _, hashes in _iter_ngram_hashes(texts[rows], max_order):
                    hashes = np.sort(hashes.view(np.int32))
                    starts = find_run_starts(hashes)
                    counts = np.diff(starts, append=len(hashes))
                    partial_counts.append(
                        pa.table({"gram": hashes[starts], "count": counts})
                    )
            if partial_counts:
                totals = pa.concat_tables(partial_counts).group_by(
                    "gram", use_threads=False
                )
                totals = totals.aggregate([("count", "sum")]).rename_columns(
                    ["gram", "count"]
                )
                labels = pa.repeat(language, len(totals))
                yield from totals.add_column(0, "lang", labels).to_batches()


def _iter_ngram_hashes(
    texts: pa.Array, max_order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (ascending row indices, hashes) for all n-grams of the texts, in bounded blocks."""
    lowered = [f" {text.lower()}" for text in texts.fill_null("").to_pylist()]
    joined = "".join(lowered)
    offsets = sizes_to_offsets([len(text) for text in lowered])
    for start in range(0, len(joined), _BLOCK_CHARS):
        size = min(_BLOCK_CHARS, len(joined) - start)
        block = joined[start : start + size + max_order].ljust(size + max_order)
        code_points = np.frombuffer(block.encode("utf-32-le"), np.uint32)
        is_letter = _letter_mask().take(code_points)
        code_points = code_points * is_letter
        row_ids = np.repeat(
            np.arange(len(texts)), np.diff(offsets.clip(start, start + size))
        )
        hashes = np.full(size, 0x811C9DC5, np.uint32)
        within_word = np.ones(size, bool)
        for last_idx in range(max_order):
            hashes = (hashes ^ code_points[last_idx : last_idx + size]) * np.uint32(
                0x9E3779B1
            )
            hashes ^= hashes >> 15
            # An n-gram must contain a letter and may have boundary markers only at its ends.
            if last_idx < 2:
                valid = is_letter[:size] | is_letter[last_idx : last_idx + size]
            else:
                valid = within_word = (
                    within_word & is_letter[last_idx - 1 : last_idx - 1 + size]
                )
            if len(positions := np.flatnonzero(valid)):
                yield row_ids.take(positions), hashes.take(positions)


@cache
def _letter_mask() -> np.ndarray:
    """Return a boolean lookup table of which Unicode code points are letters."""
    return np.strings.isalpha(np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1"))
