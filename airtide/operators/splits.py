"""Split rows 80/20 into ``train`` and ``test`` sets."""

from fractions import Fraction
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAIN_FRACTION = Fraction(4, 5)

# Hash bits resolved by each pass of the exact random split; a pass collects 2**bits counts.
_PASS_BITS = (12, 13, 13, 13, 13)


def chronological_split_label(position: Column, length: Column) -> Column:
    """Label the earliest 80% of a series (rounded down) ``train`` and the rest ``test``."""
    return _split_label(
        position * TRAIN_FRACTION.denominator <= length * TRAIN_FRACTION.numerator
    )


def random_split(df: DataFrame, id_column: str, seed: int = 42) -> DataFrame:
    """Add ``split``: ``test`` for exactly ``ceil(n / 5)`` rows chosen at random, else ``train``.

    The test rows are those with the lowest hash of their unique bigint id, so the split depends
    on neither row order nor partitioning. The 64-bit hash maps distinct ids to distinct values.
    Histograms of its leading bits locate the threshold; the rows are never sorted or shuffled.
    """
    id_hash = F.xxhash64(F.lit(seed), id_column)
    candidates, rows_needed, shift = df, None, 64
    for bits in _PASS_BITS:
        shift -= bits
        prefix = F.shiftright(id_hash, shift)
        histogram = sorted(candidates.groupBy(prefix).count().collect())
        if rows_needed is None:
            rows_needed = ceil(
                sum(bucket_size for _, bucket_size in histogram) * (1 - TRAIN_FRACTION)
            )
        threshold = bucket_size = 0
        for threshold, bucket_size in histogram:
            if bucket_size >= rows_needed:
                break
            rows_needed -= bucket_size
        if bucket_size == rows_needed:
            break
        candidates = df.filter(prefix == threshold)
    return df.withColumn("split", _split_label(prefix > threshold))


def time_split(df: DataFrame, rank_error: float = 0.0001) -> DataFrame:
    """Add a global ``cutoff`` and ``split``: ``train`` at or before the cutoff, ``test`` after.

    The cutoff estimates the 0.8 quantile of ``datetime`` to within ``rank_error``.
    """
    quantile = F.percentile_approx(
        "datetime", float(TRAIN_FRACTION), ceil(1 / rank_error)
    )
    cutoff = F.lit(df.agg(quantile.cast("string")).first()[0]).cast("timestamp_ntz")
    return df.withColumns(
        {"cutoff": cutoff, "split": _split_label(F.col("datetime") <= cutoff)}
    )


def _split_label(is_train: Column) -> Column:
    return F.when(is_train, "train").otherwise("test")
