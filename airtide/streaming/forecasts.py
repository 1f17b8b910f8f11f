"""Forecasts and their errors, updated incrementally as readings arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtide.functions.categories import category
from airtide.functions.numbers import finite_or_null
from airtide.functions.scale import Scale
from airtide.models.forecast import DEFAULT_HORIZON, forecast
from airtide.models.forest import Forest
from airtide.operators.aqi import with_aqi
from airtide.operators.frames import get_latest_seeds, select_serving_rows
from airtide.operators.keys import lookup_join, get_latest_rows, salted_join
from airtide.operators.readings import current_readings
from airtide.reports.forecasts import compute_errors_by_day, match_points_to_actuals
from airtide.schema import KEY, LAG_COUNT, double_fields
from airtide.session import run_concurrently, stage
from airtide.sources.table import Table, partition_by_day, partition_by_hash
from airtide.streaming.readings import READING_KEYS_SCHEMA, STORED_READINGS_SCHEMA
from airtide.streaming.runner import StreamJob

FORECASTS_SCHEMA = {
    "location_id": "bigint",
    "step": "int",
    "origin": "timestamp_ntz",
    "datetime": "timestamp_ntz",
    "pred_aqi": "double",
    "category": "string",
}
DAILY_ERRORS_SCHEMA = {
    "location_id": "bigint",
    "forecast_date": "date",
    "pair_count": "bigint",
    **double_fields(["mae", "rmse"]),
}
_AQI_READINGS_SCHEMA = {
    **STORED_READINGS_SCHEMA,
    "aqi": "double",
    "complete": "boolean",
}
_LOOKBACK_SCHEMA = {**_AQI_READINGS_SCHEMA, "serves": "boolean"}
_POINTS_SCHEMA = {
    "point_id": "bigint",
    "location_id": "bigint",
    "datetime": "timestamp_ntz",
    "pred_aqi": "double",
}

# After a late reading, search this many of the latest daily partitions for a seed first.
RECENT_DAYS = 7


def build_forecast_job(
    inserts: DataFrame,
    scale: Scale,
    forest: Forest | None,
    folder: str,
    horizon_hours: int = DEFAULT_HORIZON,
) -> StreamJob:
    """Build a job that replaces the forecast of every location with readings in a batch.

    A table stores each location's *lookback*: its last 24 readings and last 24 serving rows.
    Newer readings extend it incrementally. Only a late or revised reading triggers a rebuild from
    the stored readings, using recent days if they contain a full seed and all history otherwise.
    """
    spark, key = inserts.sparkSession, ["location_id"]
    readings_table = Table(spark, f"{folder}/readings", _AQI_READINGS_SCHEMA)
    partition_expr = partition_by_hash("location_id")
    lookback_table = Table(
        spark, f"{folder}/tails", _LOOKBACK_SCHEMA, (*KEY, "serves"), partition_expr
    )
    forecasts_table = Table(
        spark,
        f"{folder}/forecasts",
        FORECASTS_SCHEMA,
        ("location_id", "step"),
        partition_expr,
    )

    def rebuild_lookback(late_keys: DataFrame) -> DataFrame:
        def get_lookback(readings: DataFrame, locations: DataFrame) -> DataFrame:
            return _get_lookback_rows(
                lookup_join(readings, locations, key, "datetime", "left_semi")
            )

        recent_df = stage(
            get_lookback(
                readings_table.read(sorted(readings_table.slices())[-RECENT_DAYS:]),
                late_keys,
            )
        )
        complete_keys = (
            recent_df.filter("serves")
            .groupBy(*key)
            .count()
            .filter(F.col("count") == LAG_COUNT)
        )
        incomplete_keys = stage(late_keys.join(complete_keys, key, "left_anti"))
        complete_df = recent_df.join(complete_keys, key, "left_semi")
        return (
            complete_df
            if incomplete_keys.isEmpty()
            else complete_df.unionByName(
                get_lookback(readings_table.read(), incomplete_keys)
            )
        )

    def merge_batch(batch: DataFrame) -> None:
        incoming_df = stage(
            current_readings(batch, scale).select(*_AQI_READINGS_SCHEMA)
        )
        readings_table.upsert(incoming_df, [F.desc("reading_id")])
        earliest_times = incoming_df.groupBy(*key).agg(F.min("datetime").alias("first"))
        affected_keys = earliest_times.select(*key)
        existing_df = lookback_table.read_near(affected_keys).join(earliest_times, key)
        late_keys = stage(
            existing_df.filter("datetime >= first").select(*key).distinct()
        )
        existing_df = existing_df.drop("first").join(late_keys, key, "left_anti")
        in_order_df = lookup_join(incoming_df, late_keys, key, "datetime", "left_anti")
        lookback_df = _get_lookback_rows(
            existing_df.filter("NOT serves").unionByName(in_order_df, True),
            existing_df.filter("serves"),
        )
        lookback_df = stage(
            lookback_df
            if late_keys.isEmpty()
            else lookback_df.unionByName(rebuild_lookback(late_keys))
        )
        points = forecast(
            get_latest_seeds(lookback_df.filter("serves")), forest, horizon_hours
        )
        forecasts_table.replace(
            affected_keys, points.withColumn("category", category(F.col("pred_aqi")))
        )
        lookback_table.replace(affected_keys, lookback_df)

    return StreamJob(inserts, merge_batch, forecasts_table, folder)


def _get_lookback_rows(
    readings: DataFrame, previous_serving_df: DataFrame | None = None
) -> DataFrame:
    """Return each location's latest readings and latest serving rows, flagged by ``serves``."""
    serving_df = select_serving_rows(readings).select(*_AQI_READINGS_SCHEMA)
    if previous_serving_df is not None:
        serving_df = serving_df.union(previous_serving_df.select(*_AQI_READINGS_SCHEMA))
    combined_df = serving_df.withColumn("serves", F.lit(True)).union(
        readings.select(*_AQI_READINGS_SCHEMA, F.lit(False))
    )
    return get_latest_rows(combined_df, LAG_COUNT, ["location_id", "serves"]).select(
        *_LOOKBACK_SCHEMA
    )


def build_forecast_error_job(
    forecast_log: DataFrame, inserts: DataFrame, scale: Scale, folder: str
) -> StreamJob:
    """Build a job that maintains forecast errors per location and day.

    Forecasts and actuals may arrive in either order.
    """
    spark = inserts.sparkSession
    points_table = Table(spark, f"{folder}/points", _POINTS_SCHEMA, ("point_id",))
    actuals_table = Table(
        spark, f"{folder}/actuals", {**READING_KEYS_SCHEMA, "aqi": "double"}
    )
    key = ["location_id", "forecast_date"]
    errors_table = Table(
        spark,
        f"{folder}/errors",
        DAILY_ERRORS_SCHEMA,
        key,
        partition_by_day("forecast_date"),
    )

    def merge_batch(batch: DataFrame) -> None:
        new_points = batch.filter("is_forecast").dropDuplicates(["point_id"])
        new_actuals = with_aqi(batch.filter("NOT is_forecast"), scale)
        run_concurrently(
            spark,
            lambda: points_table.insert_absent(new_points),
            lambda: actuals_table.upsert(new_actuals, [F.desc("reading_id")]),
        )
        date = F.to_date("datetime").alias("forecast_date")
        affected_keys = batch.select("location_id", date).distinct()
        stored_points, stored_actuals = (
            salted_join(
                table.read_near(batch).select("*", date),
                affected_keys,
                key,
                id_col,
                "left_semi",
            )
            for table, id_col in (
                (points_table, "point_id"),
                (actuals_table, "reading_id"),
            )
        )
        errors_table.replace(
            affected_keys,
            compute_errors_by_day(
                match_points_to_actuals(stored_points, stored_actuals)
            ),
        )

    forecasts_df = forecast_log.withColumns(
        {"pred_aqi": finite_or_null("pred_aqi"), "is_forecast": F.lit(True)}
    )
    actuals_df = inserts.filter("datetime IS NOT NULL").withColumn(
        "is_forecast", F.lit(False)
    )
    combined_df = forecasts_df.unionByName(actuals_df, allowMissingColumns=True)
    return StreamJob(combined_df, merge_batch, errors_table, folder)
