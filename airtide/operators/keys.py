"""Per-key row selection and joins on skewed keys."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airtide.session import stage

# Number of salt buckets per join key. Adaptive query execution further splits any partitions
# that are still skewed.
SALTS = 16

MAX_BROADCAST_ROWS = 500_000


def top_n_per_key(
    rows: DataFrame,
    key: Sequence[str],
    order_by: Sequence[Column],
    count: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``count`` rows per key by ``order_by``, numbered from 1 in ``rank_column``.

    Each task shuffles only its own top ``count`` rows per key, so a hot key never overloads one
    task. Spark does this up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000).
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    return rows.withColumn(rank_column, row_number).filter(F.col(rank_column) <= count)


def first_row_per_key(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Deduplicate on ``key``, keeping the first row according to ``order_by``."""
    return top_n_per_key(rows, key, order_by, 1, "_place").drop("_place")


def get_latest_rows(
    rows: DataFrame, count: int, group_columns: Sequence[str] = ("location_id",)
) -> DataFrame:
    """Return the latest ``count`` rows per group by datetime; ``recency`` 1 is the newest."""
    return top_n_per_key(rows, group_columns, [F.desc("datetime")], count, "recency")


def with_row_index(rows: DataFrame, order_by: str, name: str) -> DataFrame:
    """Add a zero-based row index ordered by a unique column, using range partition offsets."""
    partitioned = stage(
        rows.repartitionByRange(order_by).withColumn("_range", F.spark_partition_id())
    )
    sizes = dict(partitioned.groupBy("_range").count().collect())
    preceding_sizes = (
        sizes.get(partition_id, 0) for partition_id in range(max(sizes, default=0))
    )
    offsets = F.lit(list(accumulate(preceding_sizes, initial=0)))
    local_index = (
        F.row_number().over(Window.partitionBy("_range").orderBy(order_by)) - 1
    )
    return partitioned.withColumn(
        name, F.get(offsets, F.col("_range")) + local_index
    ).drop("_range")


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` with one row per key, salting the join key to reduce skew.

    ``salt_by`` names a column of ``rows`` that varies within a key. ``how`` must be an inner join
    or any kind of left join.
    """
    salted_rows = rows.withColumn("_salt", F.expr(f"pmod(hash(`{salt_by}`), {SALTS})"))
    salted_lookup = lookup.withColumn(
        "_salt", F.expr(f"explode(sequence(0, {SALTS - 1}))")
    )
    return salted_rows.join(salted_lookup, [*on, "_salt"], how).drop("_salt")


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` that are expensive to shuffle to a narrow ``lookup`` table.

    Counts the lookup first. A small one is broadcast to avoid shuffling ``rows``; otherwise this
    falls back to :func:`salted_join`.
    """
    if lookup.count() <= MAX_BROADCAST_ROWS:
        return rows.join(F.broadcast(lookup), [*on], how)
    return salted_join(rows, lookup.hint("merge"), on, salt_by, how)
