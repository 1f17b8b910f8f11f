"""Queries that compute and summarize the Air Quality Index (AQI) of the readings."""

from pyspark.sql import DataFrame, SparkSession

from airtide.operators.aqi import compute_sub_indices, with_aqi_labels
from airtide.operators.breakpoints import build_band_table
from airtide.operators.frames import select_serving_rows
from airtide.reports import air_quality
from airtide.schema import KEY
from airtide.sources.inputs import InputTables


def aqi_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the AQI, dominant pollutant and health category of every current reading."""
    labelled = with_aqi_labels(InputTables(spark, folder).indexed_readings())
    return labelled.select(*KEY, "aqi", "dominant_pollutant", "category")


def aqi_subindices(spark: SparkSession, folder: str) -> DataFrame:
    """Return the concentration, band and sub-index per current reading and pollutant."""
    inputs = InputTables(spark, folder)
    return compute_sub_indices(inputs.current_readings(), inputs.scale)


def aqi_subindices_by_join(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the sub-indices with a range join, which supports breakpoint tables of any size."""
    inputs = InputTables(spark, folder)
    return compute_sub_indices(
        inputs.current_readings(), build_band_table(inputs.breakpoints())
    )


def aqi_understated_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Find readings whose AQI is understated because a pollutant fell outside the bands."""
    inputs = InputTables(spark, folder)
    return air_quality.find_understated_readings(
        inputs.indexed_readings(), inputs.scale
    )


def current_aqi(spark: SparkSession, folder: str) -> DataFrame:
    """Build each location's display card: AQI, category, colour and last update time."""
    inputs = InputTables(spark, folder)
    serving_df = select_serving_rows(inputs.indexed_readings())
    return air_quality.build_current_cards(
        serving_df, inputs.read("locations"), inputs.palette
    )


def aqi_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return each location's interpolated hourly AQI with a 24-hour rolling mean."""
    return air_quality.compute_hourly_trend(
        select_serving_rows(InputTables(spark, folder).indexed_readings())
    )


def daily_aqi_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean AQI, category, peak and dominant pollutant per location and day."""
    return air_quality.summarize_daily_aqi(
        InputTables(spark, folder).indexed_readings()
    )


def monthly_category_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Count the hours in each health category per location and month."""
    return air_quality.count_category_hours(
        InputTables(spark, folder).indexed_readings()
    )


def unhealthy_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Find contiguous periods with air quality rated Unhealthy or worse."""
    return air_quality.find_episodes(InputTables(spark, folder).indexed_readings())


def worst_locations_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten locations with the highest mean AQI for each day."""
    inputs = InputTables(spark, folder)
    return air_quality.rank_worst_locations(
        inputs.indexed_readings(), inputs.read("locations")
    )


def aqi_weekly_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return each location's typical AQI by day of week and hour."""
    return air_quality.compute_weekly_profile(
        InputTables(spark, folder).indexed_readings()
    )


def approx_pollutant_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the monthly median and upper percentiles of the AQI and each pollutant."""
    return air_quality.estimate_monthly_quantiles(
        InputTables(spark, folder).indexed_readings()
    )
