"""Hourly time series with one row per ``location_id`` and ``hour_no``.

Readings are first reduced to hours with partial aggregation. That caps every location at 8,784 rows
a year regardless of skew, so these windows can safely partition by location alone.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtide.functions.clock import epoch_hour, hour_start
from airtide.functions.numbers import all_present, null_count

_HOURLY_WINDOW = "PARTITION BY location_id ORDER BY hour_no"


def hourly_means(readings: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``reading_count`` and each column's mean for every location and hour with readings."""
    return readings.groupBy("location_id", epoch_hour("datetime").alias("hour_no")).agg(
        F.expr("count(*) AS reading_count"),
        *(F.expr(f"avg(`{c}`) AS `{c}`") for c in columns),
    )


def hourly_aqi(readings: DataFrame) -> DataFrame:
    """Compute the hourly mean ``aqi``, dropping hours where it is null."""
    return (
        hourly_means(readings, ["aqi"]).filter("aqi IS NOT NULL").drop("reading_count")
    )


def with_next_hour(hourly_df: DataFrame) -> DataFrame:
    """Add ``next_hour_no``, the location's next hour that has a row."""
    return hourly_df.selectExpr(
        "*", f"lead(hour_no) OVER ({_HOURLY_WINDOW}) AS next_hour_no"
    )


def add_missing_hours(hourly_df: DataFrame) -> DataFrame:
    """Add a row of nulls for every missing hour between a location's first and last hour."""
    return _explode_hour_gaps(with_next_hour(hourly_df))


def interpolate(hourly_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fill nulls by linear interpolation over time between the nearest non-null values.

    Leading nulls stay null; trailing nulls are forward-filled.
    """
    neighbour_exprs, fill_exprs = [], {}
    for i, name in enumerate(columns):
        non_null_hour = f"IF(`{name}` IS NULL, NULL, double(hour_no))"
        # Find the nearest non-null value `_y` and its hour `_x`, before (a) and after (b) the row.
        for suffix, direction in ((f"a{i}", "ASC"), (f"b{i}", "DESC")):
            over_clause = (
                f"OVER ({_HOURLY_WINDOW} {direction} ROWS UNBOUNDED PRECEDING)"
            )
            neighbour_exprs.append(f"last(`{name}`, true) {over_clause} AS _y{suffix}")
            neighbour_exprs.append(
                f"last({non_null_hour}, true) {over_clause} AS _x{suffix}"
            )
        interpolation_sql = (
            f"_ya{i} + (_yb{i} - _ya{i}) / (_xb{i} - _xa{i}) * (hour_no - _xa{i})"
        )
        fill_exprs[name] = (
            f"coalesce(`{name}`, {interpolation_sql}, _ya{i}) AS `{name}`"
        )
    with_neighbours = hourly_df.selectExpr("*", *neighbour_exprs)
    return with_neighbours.selectExpr(
        *(fill_exprs.get(name, f"`{name}`") for name in hourly_df.columns)
    )


def resample(readings: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return :func:`hourly_means` keyed by ``hour_start``, with null means for missing hours."""
    grid = add_missing_hours(hourly_means(readings, columns))
    return with_hour_start(grid).fillna({"reading_count": 0})


def resample_and_interpolate(readings: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Resample as in :func:`resample` and interpolate; ``filled_measures`` counts fills per row.

    Interpolation only needs the gaps and their adjacent hours, so other rows skip the wide windows.
    """
    over_clause = f"OVER ({_HOURLY_WINDOW} RANGE BETWEEN 1 PRECEDING AND 1 FOLLOWING)"
    means = hourly_means(readings, columns).withColumn("_whole", all_present(columns))
    hourly_df = with_next_hour(means).withColumn(
        "_settled", F.expr(f"count_if(_whole) {over_clause} = 3")
    )
    grid = _explode_hour_gaps(hourly_df.filter("NOT _settled")).withColumn(
        "_holes", null_count(columns)
    )
    filled = interpolate(grid, columns).withColumn(
        "_holes", F.col("_holes") - null_count(columns)
    )
    combined = filled.unionByName(
        hourly_df.filter("_settled"), allowMissingColumns=True
    )
    return with_hour_start(combined).select(
        "location_id",
        "hour_start",
        F.expr("coalesce(_holes, 0) AS filled_measures"),
        *columns,
    )


def interpolate_hourly_aqi(readings: DataFrame) -> DataFrame:
    """Return a gap-free hourly ``aqi`` per location, flagging filled hours as ``interpolated``."""
    grid = add_missing_hours(hourly_aqi(readings))
    return interpolate(grid.withColumn("interpolated", F.col("aqi").isNull()), ["aqi"])


def with_rolling_mean(
    hourly_df: DataFrame, column: str, window_size: int, output_column: str
) -> DataFrame:
    """Add a trailing rolling mean, which is null unless all ``window_size`` values are present."""
    over_clause = f"OVER ({_HOURLY_WINDOW} ROWS {window_size - 1} PRECEDING)"
    mean_sql = f"IF(count(`{column}`) {over_clause} = {window_size}, avg(`{column}`) {over_clause}, NULL)"
    return hourly_df.withColumn(output_column, F.expr(mean_sql))


def with_hour_start(hourly_df: DataFrame) -> DataFrame:
    """Replace ``hour_no`` with the timestamp ``hour_start``."""
    converted = hourly_df.withColumn("hour_no", hour_start("hour_no"))
    return converted.withColumnRenamed("hour_no", "hour_start")


def _explode_hour_gaps(hourly_df: DataFrame) -> DataFrame:
    """Expand :func:`with_next_hour` output with a row of nulls per missing hour after each row."""
    value_columns = [
        c
        for c in hourly_df.columns
        if c not in ("location_id", "hour_no", "next_hour_no")
    ]
    hour_range_sql = "sequence(hour_no, coalesce(next_hour_no - 1, hour_no))"
    return (
        hourly_df.selectExpr("*", f"explode({hour_range_sql}) AS _hour")
        .selectExpr(
            "location_id",
            "_hour",
            *(f"IF(_hour = hour_no, `{c}`, NULL) AS `{c}`" for c in value_columns),
        )
        .withColumnRenamed("_hour", "hour_no")
    )
