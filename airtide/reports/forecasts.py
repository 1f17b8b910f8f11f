"""Reports on issued forecasts and their accuracy against observations.

``log_df`` is the raw forecast log, ``readings_df`` holds current readings with AQI, and
``serving_df`` holds the serving rows selected from those readings.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airtide.functions import metrics
from airtide.functions.categories import DEFAULT_PALETTE, category, color
from airtide.functions.clock import epoch_hour, month_start
from airtide.functions.numbers import finite_or_null, one_decimal_text, round_mean
from airtide.models.forecast import DEFAULT_HORIZON, forecast
from airtide.models.forest import Forest
from airtide.operators.frames import get_daily_seeds, select_serving_rows
from airtide.operators.hourly import interpolate_hourly_aqi, hourly_aqi, with_hour_start
from airtide.operators.keys import lookup_join, get_latest_rows
from airtide.schema import KEY

DAY_LABELS = ("Today", "Tomorrow", "Day After Tomorrow")
CHART_ROWS = 200


def clean_forecast_points(log_df: DataFrame) -> DataFrame:
    """Deduplicate by ``point_id`` and replace non-finite predictions with null."""
    return log_df.dropDuplicates(["point_id"]).withColumn(
        "pred_aqi", finite_or_null("pred_aqi")
    )


def get_latest_forecast(log_df: DataFrame) -> DataFrame:
    """Return the points of each location's most recently issued forecast."""
    latest_df = log_df.groupBy("location_id").agg(F.max("issued_at").alias("issued_at"))
    return clean_forecast_points(
        lookup_join(log_df, latest_df, latest_df.columns, "point_id", "left_semi")
    )


def daily_view(points_df: DataFrame, today: str) -> DataFrame:
    """Filter to points dated 0 to 2 days after the ``today`` column and add display labels."""
    day_offset = F.datediff("datetime", today)
    return points_df.filter(day_offset.between(0, len(DAY_LABELS) - 1)).withColumns(
        {
            "forecast_date": F.to_date("datetime"),
            "day_label": F.get(F.lit(list(DAY_LABELS)), day_offset),
            "aqi_text": one_decimal_text(F.col("pred_aqi")),
            "category": category(F.col("pred_aqi")),
        }
    )


def build_latest_daily_view(log_df: DataFrame) -> DataFrame:
    """Build the :func:`daily_view` of each location's latest forecast as of its issue date."""
    return daily_view(get_latest_forecast(log_df), today="issued_at").select(
        "point_id",
        *KEY,
        "forecast_date",
        "day_label",
        "pred_aqi",
        "aqi_text",
        "category"
    )


def compute_daily_averages(
    log_df: DataFrame, palette: Mapping[str, str] = DEFAULT_PALETTE
) -> DataFrame:
    """Average each issued forecast by calendar day and add that day's category and colour."""
    return (
        clean_forecast_points(log_df)
        .groupBy(
            "location_id",
            "issued_at",
            F.to_date("datetime").alias("forecast_date"),
            F.datediff("datetime", "issued_at").alias("day_offset"),
        )
        .agg(
            F.count("pred_aqi").alias("forecast_hours"),
            F.avg("pred_aqi").alias("avg_pred_aqi"),
        )
        .withColumn("category", category(round_mean(F.col("avg_pred_aqi"))))
        .withColumn("color", color(F.col("category"), palette))
    )


def compare_forecast_to_trend(log_df: DataFrame, serving_df: DataFrame) -> DataFrame:
    """Compare the latest forecast with the interpolated hourly AQI, where available."""
    return _join_actuals(
        get_latest_forecast(log_df), interpolate_hourly_aqi(serving_df), "left"
    ).selectExpr(
        "point_id",
        "location_id",
        "step",
        "datetime",
        "pred_aqi",
        "actual_aqi",
        "pred_aqi - actual_aqi AS forecast_error",
    )


def build_chart_series(
    log_df: DataFrame, serving_df: DataFrame, num_readings: int = CHART_ROWS
) -> DataFrame:
    """Union each location's recent observations and latest forecast, labelled by ``series``."""
    actual_df = get_latest_rows(serving_df, num_readings).selectExpr(
        "'actual' AS series", "reading_id AS source_id", *KEY, "aqi"
    )
    predicted_df = get_latest_forecast(log_df).selectExpr(
        "'forecast' AS series", "point_id AS source_id", *KEY, "pred_aqi AS aqi"
    )
    return actual_df.unionByName(predicted_df)


def match_points_to_actuals(points_df: DataFrame, readings_df: DataFrame) -> DataFrame:
    """Inner join non-null predictions to the observed hourly AQI, added as ``actual_aqi``."""
    actuals_df = hourly_aqi(readings_df).withColumn("aqi", round_mean(F.col("aqi")))
    return _join_actuals(points_df.filter("pred_aqi IS NOT NULL"), actuals_df)


def compute_metrics_by_model(
    matched_df: DataFrame, versions_df: DataFrame
) -> DataFrame:
    """Compute metrics per model from the output of :func:`match_points_to_actuals`."""
    return (
        matched_df.groupBy("model_id")
        .agg(
            F.count("*").alias("pair_count"), *metrics.scores("actual_aqi", "pred_aqi")
        )
        .join(
            versions_df.select("model_id", "model_name", "model_version"),
            "model_id",
            "left",
        )
        .selectExpr(
            "model_id",
            "model_name",
            "model_version",
            "pair_count",
            "mae",
            "rmse",
            "r2",
            "100 * r2 AS r2_accuracy",
            "accuracy",
        )
    )


def compute_errors_by_step(matched_df: DataFrame) -> DataFrame:
    """Compute error and bias per issue month and step from :func:`match_points_to_actuals` output."""
    actual = F.col("actual_aqi")
    predicted = F.col("pred_aqi")
    return matched_df.groupBy(
        month_start("issued_at").alias("issue_month"), "step"
    ).agg(
        F.count("*").alias("pair_count"),
        F.avg(predicted - actual).alias("bias"),
        metrics.mae(actual, predicted).alias("mae"),
        metrics.rmse(actual, predicted).alias("rmse"),
        F.max(F.abs(predicted - actual)).alias("max_abs_error"),
    )


def compute_errors_by_day(matched_df: DataFrame) -> DataFrame:
    """Compute error per location and forecast date from :func:`match_points_to_actuals` output."""
    actual = F.col("actual_aqi")
    predicted = F.col("pred_aqi")
    return matched_df.groupBy(
        "location_id", F.to_date("datetime").alias("forecast_date")
    ).agg(
        F.count("*").alias("pair_count"),
        metrics.mae(actual, predicted).alias("mae"),
        metrics.rmse(actual, predicted).alias("rmse"),
    )


def compute_category_confusion(matched_df: DataFrame) -> DataFrame:
    """Compute the confusion matrix of predicted and observed categories per lead day."""
    counts_df = matched_df.groupBy(
        F.expr("int(ceil(step / 24)) AS lead_day"),
        category(F.col("actual_aqi")).alias("actual_category"),
        category(F.col("pred_aqi")).alias("predicted_category"),
    ).agg(F.count("*").alias("pair_count"))
    actual_total = F.sum("pair_count").over(
        Window.partitionBy("lead_day", "actual_category")
    )
    return counts_df.withColumn("share_of_actual", F.col("pair_count") / actual_total)


def backtest(
    readings_df: DataFrame, forest: Forest | None, horizon_hours: int = DEFAULT_HORIZON
) -> DataFrame:
    """Forecast from the end of every past day at each location and compute the error per step.

    ``persistence_mae`` is the error of the naive baseline, which repeats the last observed value.
    """
    seeds_df = get_daily_seeds(select_serving_rows(readings_df))
    matched_df = _join_actuals(
        forecast(seeds_df, forest, horizon_hours), hourly_aqi(readings_df)
    )
    actual = F.col("actual_aqi")
    predicted = F.col("pred_aqi")
    return matched_df.groupBy("step").agg(
        F.count("*").alias("pair_count"),
        metrics.mae(actual, predicted).alias("mae"),
        metrics.rmse(actual, predicted).alias("rmse"),
        metrics.mae(actual, F.col("aqi_lag_1")).alias("persistence_mae"),
    )


def _join_actuals(
    points_df: DataFrame, hourly_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join points to actuals on location and hour, spreading skewed locations across partitions.

    The join key uses ``hour_start`` instead of ``hour_no``, the grouping key of ``hourly_df``. This
    forces a shuffle on both sides, which adaptive query execution needs to split a skewed hour.
    """
    actuals_df = with_hour_start(
        hourly_df.selectExpr("location_id", "hour_no", "aqi AS actual_aqi")
    )
    keyed_points_df = with_hour_start(
        points_df.withColumn("hour_no", epoch_hour("datetime"))
    )
    return keyed_points_df.join(
        actuals_df.hint("merge"), ["location_id", "hour_start"], how
    )
