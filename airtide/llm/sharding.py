"""Dealing rows into shards by jump consistent hashing (Lamping and Veach, 2014).

A row's shard follows from its key and the shard count alone, with no table to keep. Going from n to
n + 1 shards moves one row in n + 1, and only into the new shard. All of it is built-in expressions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airtide.llm.documents import temp_column_name

# Slots are numbered in about this many cells, so no task holds a whole shard. With at most as many
# shards, this also bounds the table of cell offsets that is broadcast.
CELLS = 1 << 16

# The multiplier of the method's 64-bit linear congruential generator.
_MULTIPLIER = 2862933555777941757
_LOW_32_MASK = 0xFFFFFFFF
# A key jumps about ln(shards) times; the chance of more jumps than this is below 1e-25.
_MAX_JUMPS = 64


def jump_hash(key: Column, shards: int) -> Column:
    """The shard, from 0 to ``shards`` - 1, of a 64-bit ``key``."""
    if not 0 < shards <= CELLS:
        raise ValueError(f"shards must be from 1 to {CELLS}")

    def state(high: Column, low: Column, shard: Column, target: Column) -> Column:
        fields = {"high": high, "low": low, "shard": shard, "target": target}
        return F.struct(
            *(value.cast("long").alias(name) for name, value in fields.items())
        )

    def jump(at: Column, _: Column) -> Column:
        high, low = _lcg_step(at.high, at.low)
        target = F.floor(
            (at.target + 1) * (float(1 << 31) / (F.shiftright(high, 1) + 1))
        )
        return F.when(
            at.target < shards, state(high, low, at.target, target)
        ).otherwise(at)

    start = state(
        F.shiftrightunsigned(key, 32), key.bitwiseAND(_LOW_32_MASK), F.lit(0), F.lit(0)
    )
    jumps = F.array_repeat(F.lit(0), min(shards, _MAX_JUMPS))
    return F.aggregate(jumps, start, jump, lambda at: at.shard.cast("int"))


def shard_for_key(key: Column | str, shards: int) -> Column:
    """The shard of a key of any type. Equal keys share a shard, and so do all null keys."""
    return jump_hash(F.xxhash64(key), shards)


def assign_shards(
    rows: DataFrame,
    shards: int,
    key: str = "doc_id",
    order_by: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """``rows`` with their ``shard`` and their ``slot`` in it, which counts from 0 without gaps.

    Slots follow a hash of the first ``order_by`` column, which should tell rows apart; a shard is
    thus shuffled reproducibly, and a ``key`` that a third of the rows share is still numbered by
    many tasks. The other ``order_by`` columns break ties. Repeated rows get neighbouring slots,
    nulls are values like any other, and columns named ``shard`` or ``slot`` are replaced. Other
    columns pass unchanged, however long, and no rows give none.
    """
    shard = temp_column_name()
    cell = temp_column_name()
    offset = temp_column_name()
    place = F.xxhash64(F.lit("slot"), order_by[0])
    dealt = rows.withColumns(
        {shard: shard_for_key(key, shards), cell: F.pmod(place, CELLS // shards)}
    )
    cells_so_far = Window.partitionBy(shard).orderBy(cell)
    offsets = (
        dealt.groupBy(shard, cell)
        .count()
        .select(
            shard,
            cell,
            (F.sum("count").over(cells_so_far) - F.col("count")).alias(offset),
        )
    )
    rank = F.row_number().over(
        Window.partitionBy(shard, cell).orderBy(place, *order_by)
    )
    return (
        dealt.join(F.broadcast(offsets), [shard, cell], "left")
        .withColumns({"shard": F.col(shard), "slot": F.col(offset) + rank - 1})
        .drop(shard, cell, offset)
    )


def find_moved_rows(
    rows: DataFrame, shards: int, grown_shards: int, key: str = "doc_id"
) -> DataFrame:
    """The rows that change shard when shards are appended, with ``shard`` and ``grown_shard``."""
    placed = {
        "shard": shard_for_key(key, shards),
        "grown_shard": shard_for_key(key, grown_shards),
    }
    return rows.withColumns(placed).filter("shard != grown_shard")


def write_shards(assigned: DataFrame, path: str, rows_per_run: int = 100_000) -> None:
    """Write the rows of :func:`assign_shards` as Parquet, with a new folder for each shard.

    A file holds whole runs of ``rows_per_run`` slots in order, and many tasks share a shard.
    """
    runs = assigned.repartition("shard", F.floor(F.col("slot") / rows_per_run))
    runs.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def _lcg_step(high: Column, low: Column) -> tuple[Column, Column]:
    """``value * multiplier + 1`` modulo 2^64, on 32-bit halves because SQL integers do not wrap."""
    # Borrowing one from the high half makes the low half small enough for every product to fit.
    times_high = (_MULTIPLIER >> 32) + 1
    times_low = (_MULTIPLIER & _LOW_32_MASK) - (1 << 32)
    product = low * times_low + 1
    crossed = (high * times_low).bitwiseAND(_LOW_32_MASK) + (
        low * times_high
    ).bitwiseAND(_LOW_32_MASK)
    carried = F.shiftright(product, 32) + crossed
    return carried.bitwiseAND(_LOW_32_MASK), product.bitwiseAND(_LOW_32_MASK)
