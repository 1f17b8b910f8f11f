"""Detect benchmark passages in documents by winnowing (Schleimer, Wilkerson and Aiken, 2003).

A *window* is ``window_words`` consecutive words of a benchmark item, or all of a shorter item. Its
*fingerprint* is the minimum hash of its k-grams. A document that contains the window contains the
same consecutive k-grams, so a sliding minimum over its k-gram hashes is guaranteed to select that
fingerprint while keeping only about a quarter of the k-grams. Both sides are joined on fingerprint,
and each match is expanded to its candidate windows, which are verified by the SHA-256 of their
words. Fingerprint collisions therefore cost time but never change the result.

Many items may share a passage, so each match carries only its window's ``owners``, a digest of the
set of items that contain it. Item lists are built once for all documents with the same digests.

Words are runs of digits, ASCII letters and non-ASCII characters, with A-Z lower-cased.
This module uses only built-in expressions and joins.
"""

import string
from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airtide.llm.documents import row_key, select_texts, anti_join_by_key
from airtide.operators.keys import lookup_join, salted_join
from airtide.session import stage

WINDOW_WORDS = 13
# A document is contaminated if at least one in this many words is part of a match.
WORDS_PER_HIT = 20

_SEPARATORS = "".join(chr(code) for code in range(128) if not chr(code).isalnum())
# Texts are winnowed in overlapping segments, so array sizes do not grow with document length.
_SEGMENT_WORDS = 2048
# A packed hash (column ``mark``) holds the k-gram's position in its low bits, so ties for the
# minimum resolve to the leftmost k-gram.
_POSITION_BITS = 12
_POSITION_MASK = (1 << _POSITION_BITS) - 1
# Rows in the Bloom filter that prunes fingerprints before the shuffle. Nothing else is broadcast.
_BLOOM_FILTER_ROWS = 1 << 20


class _SearchResult(NamedTuple):
    """DataFrames with one row per input document, window match, and (``owners``, item) pair."""

    documents: DataFrame
    occurrences: DataFrame
    items: DataFrame


def find_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Find the maximal word spans that each benchmark item's windows cover in each document.

    Returns ``doc_id``, ``item_id``, and the word positions ``start`` (0-based) and ``stop``
    (exclusive). Spans from duplicate rows are returned once.
    """
    matches = _find_window_matches(docs, benchmark, window_words)
    item_spans = _merge_spans(matches.occurrences, "owners").join(
        matches.items, "owners"
    )
    return _merge_spans(item_spans, "item_id").select(
        "key.doc_id", "item_id", "start", "stop"
    )


def measure_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    words_per_hit: int = WORDS_PER_HIT,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``item_ids`` and ``contaminated`` per document.

    ``n_hit`` counts the words covered by any matching window of ``benchmark`` (``item_id``,
    ``text``). Null and empty texts on either side have no words, and long texts are not truncated.
    Items with a null id count towards ``n_hit`` but are not listed. Duplicate documents each get a
    row, duplicate items count once, and other columns are ignored. Empty ``docs`` yields no rows,
    and an empty benchmark matches nothing.
    """
    matches = _find_window_matches(docs, benchmark, window_words)
    owners_hash = F.unhex(F.sha2(F.col("mix").cast("string"), 256))
    doc_stats = stage(
        _summarize_contamination(matches.occurrences, words_per_hit).withColumn(
            "mix_id", owners_hash
        )
    )
    item_lists = (
        doc_stats.select("mix_id", F.explode("mix").alias("owners"))
        .distinct()
        .join(matches.items, "owners")
        .groupBy("mix_id")
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    )
    matched_docs = salted_join(
        matches.documents.join(doc_stats, "key"), item_lists, ["mix_id"], "key"
    )
    doc_cols = "key.doc_id", "bigint(n_words) AS n_words"
    unmatched_docs = matches.documents.join(doc_stats, "key", "left_anti")
    return matched_docs.selectExpr(
        *doc_cols, "n_hit", "item_ids", "contaminated"
    ).union(unmatched_docs.selectExpr(*doc_cols, "0L", "array()", "false"))


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    words_per_hit: int = WORDS_PER_HIT,
) -> DataFrame:
    """Drop the rows that :func:`measure_contamination` flags, leaving the rest unchanged."""
    doc_stats = _summarize_contamination(
        _find_window_matches(docs, benchmark, window_words).occurrences, words_per_hit
    )
    return anti_join_by_key(docs, doc_stats.filter("contaminated"))


def _merge_spans(spans: DataFrame, group_col: str) -> DataFrame:
    """Merge adjacent or overlapping spans per document and ``group_col`` value."""
    window_spec = Window.partitionBy("key", group_col).orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "opens", F.coalesce(F.col("start") > prev_max_stop, F.lit(True))
        )
        .withColumn("span", F.count_if("opens").over(window_spec))
        .groupBy("key", group_col, "span")
        .agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
    )


def _summarize_contamination(occurrences: DataFrame, words_per_hit: int) -> DataFrame:
    """Compute ``n_hit``, ``contaminated`` and ``mix`` (distinct ``owners``) per matched document."""

    def accumulate_coverage(acc: Column, interval: Column) -> Column:
        new_words = F.greatest(
            interval.stop - F.greatest(interval.start, acc.reach), F.lit(0)
        )
        max_stop = F.greatest(acc.reach, interval.stop)
        return F.struct((acc.words + new_words).alias("words"), max_stop.alias("reach"))

    intervals = F.sort_array(F.collect_set(F.struct("start", "stop")))
    covered_words = F.aggregate(
        intervals, F.expr("named_struct('words', 0, 'reach', 0)"), accumulate_coverage
    ).words
    return (
        occurrences.groupBy("key", "n_words")
        .agg(
            covered_words.cast("long").alias("n_hit"),
            F.sort_array(F.collect_set("owners")).alias("mix"),
        )
        .withColumn("contaminated", words_per_hit * F.col("n_hit") >= F.col("n_words"))
        .drop("n_words")
    )


def _find_window_matches(
    docs: DataFrame, benchmark: DataFrame, window_words: int
) -> _SearchResult:
    """Find benchmark windows in ``docs`` with a single scan of the texts.

    Only fingerprints that pass the Bloom filter reach the join, along with their context words.
    """
    if not 0 < window_words <= _SEGMENT_WORDS:
        raise ValueError(f"window_words must be from 1 to {_SEGMENT_WORDS}")
    windows = stage(_build_benchmark_windows(benchmark, window_words))
    spans = [span for (span,) in windows.select("span").distinct().collect()] or [
        window_words
    ]
    context_start = F.greatest(F.col("at") - window_words, F.lit(0))
    prefiltered = stage(
        _apply_bloom_filter(
            _fingerprint_documents(docs, sorted(spans), window_words), windows
        )
        .filter("passes OR opens_text")
        .withColumns(
            {
                "origin": F.col("origin") + context_start,
                "at": F.col("at") - context_start,
                "words": F.when(
                    F.col("passes"),
                    F.slice("words", context_start + 1, 2 * window_words),
                ),
            }
        )
    )
    # One row per fingerprint, however many items share it, with its (offset, window length) pairs.
    alignments = windows.groupBy("fingerprint").agg(
        F.collect_set(F.struct("lead", "length")).alias("fits")
    )
    start = F.col("at") - F.col("lead")
    candidates = (
        lookup_join(
            prefiltered.filter("passes"), stage(alignments), ["fingerprint"], "key"
        )
        .select("*", F.inline("fits"))
        .filter((start >= 0) & (start + F.col("length") <= F.size("words")))
        .select(
            "key",
            "n_words",
            (F.col("origin") + start).alias("start"),
            (F.col("origin") + start + F.col("length")).alias("stop"),
            _passage_hash(start),
        )
    )
    passage_items = windows.select("passage", "item_id").distinct()
    digests = ", ".join(f"bit_xor(xxhash64({seed}, item_id))" for seed in (1, 2))
    passages = stage(
        passage_items.groupBy("passage").agg(F.expr(f"struct({digests}) AS owners"))
    )
    return _SearchResult(
        prefiltered.filter("opens_text").select("key", "n_words"),
        lookup_join(candidates, passages, ["passage"], "key").drop("passage"),
        passage_items.join(passages, "passage").select("owners", "item_id").distinct(),
    )


def _passage_hash(start: Column) -> Column:
    words = F.concat_ws(" ", F.slice("words", start + 1, F.col("length")))
    return F.unhex(F.sha2(words, 256)).alias("passage")


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return each item's distinct windows, with the fingerprint and its word offset (``lead``).

    Items shorter than a window need denser fingerprints, so their winnowing ``span`` is the largest
    power of two within their length. Documents are only winnowed for spans that some item uses.
    """
    items = benchmark.select(
        F.col("item_id").alias("key"), F.col("text").cast("string")
    )
    spans = [
        window_words,
        *(1 << power for power in reversed(range(window_words.bit_length()))),
    ]
    span, packed_hashes = (
        F.coalesce(
            *(F.when(F.col("length") >= span, build_expr(span)) for span in spans)
        )
        for build_expr in (F.lit, _winnow)
    )
    return (
        _split_into_segments(items, window_words)
        .withColumn("length", F.least("n_words", F.lit(window_words)))
        .select("*", F.posexplode_outer(packed_hashes).alias("start", "mark"))
        .filter("start + length <= size(words)")
        .withColumns(_unpack_fingerprint(F.col("mark")))
        .select(
            F.col("key").alias("item_id"),
            _passage_hash(F.col("start")),
            "length",
            span.alias("span"),
            (F.col("at") - F.col("start")).alias("lead"),
            "fingerprint",
        )
        .distinct()
    )


def _fingerprint_documents(
    docs: DataFrame, spans: list[int], window_words: int
) -> DataFrame:
    """Split documents into segments and return one row per k-gram selected by winnowing.

    Every document has exactly one row where ``opens_text`` is true, even if it has no words.
    """
    return (
        _split_into_segments(select_texts(docs).select(row_key(), "text"), window_words)
        .withColumn("marks", F.array_distinct(F.concat(*map(_winnow, spans))))
        .select("*", F.posexplode_outer("marks").alias("number", "mark"))
        .withColumns(_unpack_fingerprint(F.col("mark")))
        .withColumn("opens_text", F.expr("origin = 0 AND coalesce(number, 0) = 0"))
        .drop("marks", "number", "mark")
    )


def _winnow(span: int) -> Column:
    """Return the minimum packed hash in the ``span`` words from each position in ``words``."""
    # The k-gram size: small enough to give several k-grams per span, large enough to be selective.
    k = min(span, max(4, (span + 1) // 2))
    word_hashes = F.transform("words", lambda word: F.xxhash64(word))
    kgram_hashes = _sliding_reduce(
        word_hashes,
        k,
        lambda left, right, shift: left.bitwiseXOR(F.shiftleft(right, shift)),
    )
    packed_hashes = F.transform(
        kgram_hashes,
        lambda hashed, pos: hashed.bitwiseAND(~_POSITION_MASK).bitwiseOR(pos),
    )
    return _sliding_reduce(
        packed_hashes, span - k + 1, lambda left, right, _: F.least(left, right)
    )


def _sliding_reduce(
    values: Column, width: int, merge: Callable, current_width: int = 1
) -> Column:
    """Reduce each sliding window of ``width`` values, up to doubling ``current_width`` per pass."""
    if current_width == width:
        return values
    step = min(current_width, width - current_width)

    def merge_shifted(partials: Column) -> Column:
        shifted = F.slice(partials, step + 1, _POSITION_MASK)
        return F.zip_with(
            partials, shifted, lambda left, right: merge(left, right, current_width)
        )

    return _sliding_reduce(
        _let(values, merge_shifted), width, merge, current_width + step
    )


def _unpack_fingerprint(packed_hash: Column) -> dict[str, Column]:
    position = packed_hash.bitwiseAND(_POSITION_MASK).cast("int")
    return {"fingerprint": F.shiftright(packed_hash, _POSITION_BITS), "at": position}


def _apply_bloom_filter(fingerprints: DataFrame, windows: DataFrame) -> DataFrame:
    """Add ``passes``, which is false for nearly all fingerprints absent from the benchmark.

    The Bloom filter is stored as rows of 64 bits and has a fixed maximum size. A very large
    benchmark only sends more false positives to the join.
    """
    fingerprint = F.col("fingerprint")
    one = F.lit(1).cast("long")
    bucket = fingerprint.bitwiseAND(_BLOOM_FILTER_ROWS - 1)
    bit_positions = (
        F.shiftright(fingerprint, shift).bitwiseAND(63).cast("int")
        for shift in (20, 26, 32)
    )
    mask = reduce(
        Column.bitwiseOR,
        (F.call_function("shiftleft", one, pos) for pos in bit_positions),
    )
    bloom_filter = windows.groupBy(bucket.alias("screen_row")).agg(
        F.bit_or(mask).alias("screen_bits")
    )
    might_contain = F.coalesce(
        F.col("screen_bits").bitwiseAND(mask) == mask, F.lit(False)
    )
    joined = fingerprints.join(
        F.broadcast(bloom_filter), bucket == F.col("screen_row"), "left"
    )
    return joined.select(*fingerprints.columns, might_contain.alias("passes"))


def _split_into_segments(texts: DataFrame, window_words: int) -> DataFrame:
    """Split each text into segments of ``words``, each starting at word offset ``origin``.

    Segments overlap so that every window is fully contained in one of them.
    """
    normalized = F.translate(
        "text",
        string.ascii_uppercase + _SEPARATORS,
        string.ascii_lowercase + " " * len(_SEPARATORS),
    )

    def build_segments(words: Column) -> Column:
        return F.transform(
            F.sequence(
                F.lit(0), F.greatest(F.size(words) - 1, F.lit(0)), F.lit(_SEGMENT_WORDS)
            ),
            lambda offset: F.struct(
                F.size(words).alias("n_words"),
                offset.alias("origin"),
                F.slice(words, offset + 1, _SEGMENT_WORDS + window_words - 1).alias(
                    "words"
                ),
            ),
        )

    # Use outer generators: for an inner one, Spark adds a filter that evaluates its input again.
    words = F.array_remove(F.split(F.coalesce(normalized, F.lit("")), " "), "")
    return texts.select("key", F.inline_outer(_let(words, build_segments)))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return F.transform(F.array(value), body)[0]
