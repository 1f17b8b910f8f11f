"""Tables updated incrementally from the stream of inserted readings."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtide.functions.categories import DEFAULT_PALETTE, color
from airtide.functions.clock import epoch_hour
from airtide.functions.scale import Scale
from airtide.operators.aqi import with_aqi, with_aqi_labels
from airtide.operators.hourly import hourly_means, with_hour_start
from airtide.operators.keys import first_row_per_key
from airtide.operators.readings import first_inserts, clean_inserts
from airtide.schema import KEY_TYPES, MEASURES, double_fields
from airtide.sources.table import Table, partition_by_day, partition_by_hash
from airtide.streaming.runner import StreamJob

READING_KEYS_SCHEMA = {**KEY_TYPES, "reading_id": "bigint"}
STORED_READINGS_SCHEMA = {**READING_KEYS_SCHEMA, **double_fields(MEASURES)}
HOURLY_MEANS_SCHEMA = {
    "location_id": "bigint",
    "hour_start": "timestamp_ntz",
    "reading_count": "bigint",
    **double_fields(MEASURES),
}
LATEST_AQI_SCHEMA = {
    **READING_KEYS_SCHEMA,
    "aqi": "double",
    "dominant_pollutant": "string",
    "category": "string",
    "color": "string",
}


def append_new_readings(inserts: DataFrame, folder: str) -> StreamJob:
    """Append the first reading seen for each location and time, never updating existing rows."""
    history_table = Table(
        inserts.sparkSession, f"{folder}/history", STORED_READINGS_SCHEMA
    )

    def merge_batch(batch: DataFrame) -> None:
        history_table.insert_absent(first_inserts(batch))

    return StreamJob(inserts, merge_batch, history_table, folder)


def build_hourly_means_job(inserts: DataFrame, folder: str) -> StreamJob:
    """Build a job that maintains hourly means, recomputing them for late and revised readings."""
    spark = inserts.sparkSession
    readings_table = Table(spark, f"{folder}/readings", STORED_READINGS_SCHEMA)
    key = ("location_id", "hour_start")
    means_table = Table(
        spark,
        f"{folder}/means",
        HOURLY_MEANS_SCHEMA,
        key,
        partition_by_day("hour_start"),
    )

    def merge_batch(batch: DataFrame) -> None:
        incoming_df = clean_inserts(batch)
        readings_table.upsert(incoming_df, [F.desc("reading_id")])
        hour = epoch_hour("datetime").alias("hour_no")
        affected_keys = incoming_df.select("location_id", hour).distinct()
        means_df = hourly_means(readings_table.read_near(incoming_df), MEASURES).join(
            affected_keys, affected_keys.columns, "left_semi"
        )
        means_table.replace(with_hour_start(affected_keys), with_hour_start(means_df))

    return StreamJob(inserts, merge_batch, means_table, folder)


def build_latest_aqi_job(
    inserts: DataFrame,
    scale: Scale,
    folder: str,
    palette: Mapping[str, str] = DEFAULT_PALETTE,
) -> StreamJob:
    """Build a job that tracks each location's latest AQI, dominant pollutant, category and color."""
    key = ["location_id"]
    aqi_table = Table(
        inserts.sparkSession,
        f"{folder}/board",
        LATEST_AQI_SCHEMA,
        key,
        partition_by_hash("location_id"),
    )

    def merge_batch(batch: DataFrame) -> None:
        latest_first = [F.desc("datetime"), F.desc("reading_id")]
        latest_df = first_row_per_key(
            batch.filter("datetime IS NOT NULL"), key, latest_first
        )
        labeled_df = with_aqi_labels(with_aqi(latest_df, scale))
        aqi_table.upsert(
            labeled_df.withColumn("color", color(F.col("category"), palette)),
            latest_first,
        )

    return StreamJob(inserts, merge_batch, aqi_table, folder)
