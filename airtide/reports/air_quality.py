"""Reports on observed air quality. ``readings_df`` always holds current readings with AQI."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airtide.functions.categories import DEFAULT_PALETTE, UPPER_BOUNDS, category, color
from airtide.functions.clock import (
    hour_start,
    format_to_minute,
    month_start,
    week_features,
)
from airtide.functions.numbers import one_decimal_text, round_mean
from airtide.functions.scale import POLLUTANT_NAMES, Scale, pollutant_name
from airtide.operators.aqi import with_aqi
from airtide.operators.hourly import (
    interpolate_hourly_aqi,
    hourly_aqi,
    hourly_means,
    add_missing_hours,
    with_hour_start,
    with_rolling_mean,
)
from airtide.operators.keys import top_n_per_key
from airtide.schema import KEY, POLLUTANTS

ROLLING_WINDOWS = range(3, 73)
DEFAULT_ROLLING_WINDOW = 24


def find_understated_readings(readings_df: DataFrame, scale: Scale) -> DataFrame:
    """Find readings whose AQI would be higher if the breakpoint bands covered all concentrations."""
    return (
        with_aqi(
            readings_df.withColumnRenamed("aqi", "_stated"), scale, close_gaps=True
        )
        .withColumns({"closed_aqi": F.col("aqi"), "aqi": F.col("_stated")})
        .filter("closed_aqi > coalesce(aqi, double('-Infinity'))")
        .select(
            *KEY,
            "aqi",
            category(F.col("aqi")).alias("category"),
            "closed_aqi",
            pollutant_name(F.col("pollutant_rank")).alias("closed_pollutant"),
            category(F.col("closed_aqi")).alias("closed_category"),
        )
    )


def get_latest_serving_aqi(serving_df: DataFrame) -> DataFrame:
    """Return ``last_update`` and ``aqi`` from each location's latest serving row."""
    return serving_df.groupBy("location_id").agg(
        F.max("datetime").alias("last_update"), F.max_by("aqi", "datetime").alias("aqi")
    )


def build_current_cards(
    serving_df: DataFrame,
    locations_df: DataFrame,
    palette: Mapping[str, str] = DEFAULT_PALETTE,
) -> DataFrame:
    """Build a display card for every location, including those with no data."""
    return (
        locations_df.join(get_latest_serving_aqi(serving_df), "location_id", "left")
        .withColumn("category", category(F.col("aqi")))
        .select(
            "location_id",
            "location_name",
            "aqi",
            one_decimal_text(F.col("aqi")).alias("aqi_text"),
            "category",
            color(F.col("category"), palette).alias("color"),
            format_to_minute(F.col("last_update")).alias("last_update"),
        )
    )


def compute_hourly_trend(
    serving_df: DataFrame, window_hours: int = DEFAULT_ROLLING_WINDOW
) -> DataFrame:
    """Compute the interpolated hourly AQI and its rolling mean, ``aqi_roll``."""
    if window_hours not in ROLLING_WINDOWS:
        raise ValueError(
            f"the rolling window must be 3 to 72 hours, not {window_hours}"
        )
    rolling_df = with_rolling_mean(
        interpolate_hourly_aqi(serving_df), "aqi", window_hours, "aqi_roll"
    )
    return with_hour_start(rolling_df)


def summarize_daily_aqi(readings_df: DataFrame) -> DataFrame:
    """Compute the mean AQI, its category, the peak and the dominant pollutant per location and day."""
    dominant_counts_sql = ", ".join(
        f"count_if(pollutant_rank = {r})" for r in range(len(POLLUTANT_NAMES))
    )
    daily_df = readings_df.groupBy(
        "location_id", F.to_date("datetime").alias("reading_date")
    ).agg(
        F.count("*").alias("reading_count"),
        F.count("aqi").alias("aqi_count"),
        F.avg("aqi").alias("mean_aqi"),
        category(round_mean(F.avg("aqi"))).alias("category"),
        F.max("aqi").alias("max_aqi"),
        F.expr(
            "min_by(datetime, IF(aqi IS NULL, NULL, struct(-aqi, datetime))) AS peak_time"
        ),
        F.expr(f"array({dominant_counts_sql}) AS leads"),
    )
    dominant_rank = F.expr(
        "IF(aqi_count > 0, int(array_position(leads, array_max(leads))) - 1, NULL)"
    )
    return daily_df.withColumn("main_pollutant", pollutant_name(dominant_rank)).drop(
        "leads"
    )


def count_category_hours(readings_df: DataFrame) -> DataFrame:
    """Count hours per location, month and category. Hours without an AQI count as no data."""
    counts_df = (
        add_missing_hours(hourly_means(readings_df, ["aqi"]))
        .withColumn("aqi", round_mean(F.col("aqi")))
        .groupBy(
            "location_id",
            month_start(hour_start("hour_no")).alias("month_start"),
            category(F.col("aqi")).alias("category"),
        )
        .agg(F.count("*").alias("hour_count"))
    )
    month_hours = F.sum("hour_count").over(
        Window.partitionBy("location_id", "month_start")
    )
    return counts_df.withColumn("hour_share", F.col("hour_count") / month_hours)


def find_episodes(
    readings_df: DataFrame,
    threshold: float = UPPER_BOUNDS["Unhealthy for Sensitive Groups"],
) -> DataFrame:
    """Find runs of consecutive hours with mean AQI above ``threshold``, with duration and peak."""
    hourly_df = hourly_aqi(readings_df).withColumn("aqi", round_mean(F.col("aqi")))
    # Gaps and islands: hour_no minus the row number is constant across consecutive hours.
    row_number = F.row_number().over(
        Window.partitionBy("location_id").orderBy("hour_no")
    )
    return (
        hourly_df.filter(F.col("aqi") > threshold)
        .withColumn("run", F.col("hour_no") - row_number)
        .groupBy("location_id", "run")
        .agg(
            hour_start(F.min("hour_no")).alias("first_hour"),
            hour_start(F.max("hour_no")).alias("last_hour"),
            F.count("*").alias("hour_count"),
            F.max("aqi").alias("peak_aqi"),
            hour_start(F.expr("min_by(hour_no, struct(-aqi, hour_no))")).alias(
                "peak_hour"
            ),
            F.avg("aqi").alias("mean_aqi"),
        )
        .drop("run")
    )


def rank_worst_locations(
    readings_df: DataFrame, locations_df: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` locations with the highest mean AQI for each day."""
    daily_df = (
        readings_df.groupBy(F.to_date("datetime").alias("reading_date"), "location_id")
        .agg(
            round_mean(F.avg("aqi")).alias("mean_aqi"),
            F.count("aqi").alias("aqi_count"),
        )
        .filter("aqi_count > 0")
    )
    order_by = [F.desc("mean_aqi"), F.asc("location_id")]
    return (
        top_n_per_key(daily_df, ["reading_date"], order_by, top_n, "day_rank")
        .join(locations_df, "location_id", "left")
        .select(
            "reading_date",
            "day_rank",
            "location_id",
            "location_name",
            "mean_aqi",
            "aqi_count",
        )
    )


def compute_weekly_profile(readings_df: DataFrame) -> DataFrame:
    """Compute each location's mean and exact median AQI by weekday and hour.

    The median is computed from a histogram. AQI has one decimal place, so each histogram has at
    most a few thousand bins regardless of the number of readings.
    """
    group_cols = ["location_id", "dow", "hour", "is_weekend"]
    histogram_df = (
        readings_df.filter("aqi IS NOT NULL")
        .withColumns({"hour": F.hour("datetime"), **week_features("datetime")})
        .groupBy(*group_cols, "aqi")
        .agg(F.count("*").alias("n"))
    )
    window_prefix = f"PARTITION BY {', '.join(group_cols)} ORDER BY aqi ROWS BETWEEN UNBOUNDED PRECEDING AND"
    lower_median_sql = "min(aqi) FILTER (WHERE 2 * up_to >= total)"
    upper_median_sql = "min(aqi) FILTER (WHERE 2 * up_to > total)"
    return (
        histogram_df.selectExpr(
            "*",
            f"sum(n) OVER ({window_prefix} CURRENT ROW) AS up_to",
            f"sum(n) OVER ({window_prefix} UNBOUNDED FOLLOWING) AS total",
        )
        .groupBy(*group_cols)
        .agg(
            F.expr("sum(n) AS aqi_count"),
            F.expr("sum(aqi * n) / sum(n) AS mean_aqi"),
            F.expr(f"({lower_median_sql} + {upper_median_sql}) / 2 AS median_aqi"),
        )
    )


def estimate_monthly_quantiles(
    readings_df: DataFrame, rank_error: float = 0.0002
) -> DataFrame:
    """Estimate the monthly p50, p95 and p99 of the AQI and each pollutant."""
    summaries_sql = ", ".join(
        f"struct('{name}' AS measure_name, count({name}) AS value_count,"
        f" percentile_approx({name}, array(0.5, 0.95, 0.99), {int(1 / rank_error)}) AS estimates)"
        for name in ("aqi", *POLLUTANTS)
    )
    return (
        readings_df.groupBy(month_start("datetime").alias("month_start"))
        .agg(F.expr(f"array({summaries_sql}) AS summaries"))
        .selectExpr("month_start", "inline_outer(summaries)")
        .filter("value_count > 0")
        .selectExpr(
            "* EXCEPT (estimates)",
            "estimates[0] AS p50",
            "estimates[1] AS p95",
            "estimates[2] AS p99",
        )
    )
