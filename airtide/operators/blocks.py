"""Split each location's time series into blocks small enough for a single task to sort.

A block covers three days of one location and is split further at quantiles if it would exceed about
``spark.airtide.blockRows`` rows. Block boundaries affect only partitioning, never results.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airtide.functions.clock import epoch_hour
from airtide.operators.keys import salted_join
from airtide.session import input_bytes, stage

BLOCK = ("location_id", "_block")

BLOCK_ROWS_SETTING = "spark.airtide.blockRows"
DEFAULT_BLOCK_ROWS = 100_000

# Long enough that, for an hourly series, the overlap rows are few relative to the block's own rows.
PERIOD_HOURS = 72

# An input that Spark would read as a single split is too small to be worth sampling.
SMALL_INPUT_BYTES = 128 << 20
MAX_BROADCAST_CUTS = 2_000_000

_PROBES_PER_BLOCK = 100


def with_block_id(rows: DataFrame, tie_breaker: str | None = None) -> DataFrame:
    """Add ``_block``, a block ID that is non-decreasing within each location.

    Rows are ordered by ``datetime``, then by the optional ``tie_breaker`` column.
    """
    periods = rows.withColumn("_block", F.floor(epoch_hour("datetime") / PERIOD_HOURS))
    if input_bytes(rows) <= SMALL_INPUT_BYTES:
        return periods
    order_columns = ["datetime", tie_breaker] if tie_breaker else ["datetime"]
    boundaries = stage(_compute_block_boundaries(periods, order_columns))
    max_boundaries, total_boundaries = boundaries.agg(
        F.max(F.size("_cuts")), F.sum(F.size("_cuts"))
    ).first()
    if not total_boundaries:
        return periods
    if total_boundaries <= MAX_BROADCAST_CUTS:
        joined = periods.join(F.broadcast(boundaries), [*BLOCK], "left")
    else:
        joined = salted_join(periods, boundaries, BLOCK, order_columns[-1], "left")
    # Binary search, one bit at a time, for the number of boundaries at or before each row.
    joined = joined.withColumn("_part", F.lit(0))
    for bit in reversed(range(max_boundaries.bit_length())):
        at_or_after = F.get("_cuts", F.col("_part") + (1 << bit) - 1) <= F.struct(
            *order_columns
        )
        joined = joined.withColumn(
            "_part", F.col("_part") + F.when(at_or_after, 1 << bit).otherwise(0)
        )
    block_id = F.col("_block") * (max_boundaries + 1) + F.col("_part")
    return joined.select(*rows.columns, block_id.alias("_block"))


def _compute_block_boundaries(
    periods: DataFrame, order_columns: list[str]
) -> DataFrame:
    """Return ``_cuts`` per oversized period: the sorted start keys of all blocks but the first.

    Like a range partitioner, this estimates boundaries from a sample. Rows are sampled by key hash,
    so the filter is pushed down to the scan and is deterministic across retries.
    """
    block_rows = int(
        periods.sparkSession.conf.get(BLOCK_ROWS_SETTING, str(DEFAULT_BLOCK_ROWS))
    )
    rows_per_sample = max(1, block_rows // _PROBES_PER_BLOCK)
    sample_index = (
        F.row_number().over(Window.partitionBy(*BLOCK).orderBy(*order_columns)) - 1
    )
    return (
        periods.filter(
            F.pmod(F.xxhash64("location_id", *order_columns), rows_per_sample) == 0
        )
        .withColumn("_earlier", sample_index)
        .filter(f"_earlier > 0 AND _earlier % {block_rows // rows_per_sample} = 0")
        .groupBy(*BLOCK)
        .agg(F.sort_array(F.collect_list(F.struct(*order_columns))).alias("_cuts"))
    )
