"""Feature engineering queries and training data diagnostics."""

from pyspark.sql import DataFrame, SparkSession
from airtide.operators import frames
from airtide.reports import modelling
from airtide.session import new_work_folder
from airtide.sources.inputs import InputTables


def aqi_training_frame(spark: SparkSession, folder: str) -> DataFrame:
    """Return complete readings with calendar features, 24 lags and a chronological 80/20 split."""
    return frames.build_training_frame(InputTables(spark, folder).indexed_readings())


def aqi_serving_frame(spark: SparkSession, folder: str) -> DataFrame:
    """Build the serving features, whose lags include values from incomplete readings."""
    return frames.build_serving_frame(InputTables(spark, folder).indexed_readings())


def aqi_clock_lags(spark: SparkSession, folder: str) -> DataFrame:
    """Return the hourly AQI with lags exactly one hour apart."""
    return frames.build_hourly_lag_frame(InputTables(spark, folder).indexed_readings())


def filled_feature_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Build a feature row for every reading, filling each null from the preceding feature column."""
    return frames.build_imputed_frame(InputTables(spark, folder).indexed_readings())


def forecast_seed_state(spark: SparkSession, folder: str) -> DataFrame:
    """Return the initial feature row for each location's forecast."""
    return frames.get_latest_seeds(
        frames.select_serving_rows(InputTables(spark, folder).indexed_readings())
    )


def training_row_losses(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows dropped by each training data cleaning step, per location."""
    inputs = InputTables(spark, folder)
    return modelling.count_dropped_rows(
        inputs.read("readings"), inputs.indexed_readings()
    )


def feature_aqi_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the correlation between each forecaster feature and the AQI."""
    return modelling.compute_feature_correlations(aqi_training_frame(spark, folder))


def approx_time_split(spark: SparkSession, folder: str) -> DataFrame:
    """Count each location's train and test rows under a global 80/20 time cutoff."""
    return modelling.count_time_split_rows(
        InputTables(spark, folder).indexed_readings()
    )
