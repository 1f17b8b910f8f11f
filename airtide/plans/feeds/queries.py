"""Queries that parse, validate and backfill from provider responses."""

from pyspark.sql import DataFrame, SparkSession
from airtide.reports import ingest_health
from airtide.session import new_work_folder
from airtide.sources import feeds
from airtide.sources.inputs import InputTables


def weather_feed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Explode valid weather responses into typed hourly rows."""
    return feeds.explode_responses(
        InputTables(spark, folder).read("weather_responses"), feeds.WEATHER_PROVIDER
    )


def air_feed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Explode valid air-quality responses into typed hourly rows."""
    return feeds.explode_responses(
        InputTables(spark, folder).read("air_responses"), feeds.AIR_PROVIDER
    )


def feed_join_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the hours matched, dropped or duplicated by the weather/air join for each fetch."""
    return ingest_health.audit_feed_join(*InputTables(spark, folder).responses())
