"""Queries that profile, resample and repair the readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtide.operators import hourly, imputation
from airtide.operators.aqi import with_aqi, with_aqi_labels
from airtide.operators.keys import get_latest_rows
from airtide.reports import ingest_health
from airtide.schema import KEY, MEASURES
from airtide.session import new_work_folder
from airtide.sources.day_archive import DATE_COLUMN, DayArchive
from airtide.sources.inputs import InputTables

PREVIEW_ROWS = 200


def readings_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute missing-value counts and summary statistics for each measure in the raw inserts."""
    return ingest_health.profile_measures(InputTables(spark, folder).read("readings"))


def recent_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest 200 current readings for each location."""
    latest_df = get_latest_rows(
        InputTables(spark, folder).current_readings(), PREVIEW_ROWS
    )
    return latest_df.select(*KEY, "recency", "reading_id", *MEASURES)


def archive_day_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all readings by date, then look up each location's latest forecast issue date."""
    inputs = InputTables(spark, folder)
    archive = DayArchive(spark, new_work_folder(spark, "archive"))
    archive.write(inputs.current_readings())
    latest_issue_date = F.to_date(F.max("issued_at")).alias(DATE_COLUMN)
    matched_df = archive.look_up(
        inputs.read("forecast_log").groupBy("location_id").agg(latest_issue_date)
    )
    return with_aqi_labels(with_aqi(matched_df, inputs.scale)).drop("pollutant_rank")


def series_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find ranges of missing hours in each location's time series."""
    return ingest_health.missing_hours(InputTables(spark, folder).read("readings"))


def ingest_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Report last update, maximum delay, and duplicate, revised and null-key counts per location."""
    inputs = InputTables(spark, folder)
    return ingest_health.compute_freshness(
        inputs.read("readings"), inputs.read("locations")
    )


def approx_daily_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the distinct locations and location-hours in the inserts for each day."""
    return ingest_health.estimate_daily_coverage(
        InputTables(spark, folder).read("readings")
    )


def resample_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Resample each measure to hourly means, including hours with no readings."""
    return hourly.resample(InputTables(spark, folder).current_readings(), MEASURES)


def interpolate_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Resample each measure to hourly means and fill gaps by linear interpolation."""
    return hourly.resample_and_interpolate(
        InputTables(spark, folder).current_readings(), MEASURES
    )


def impute_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Impute current readings using the mean for pollutants and forward fill for other measures."""
    return imputation.impute_readings(InputTables(spark, folder).current_readings())
