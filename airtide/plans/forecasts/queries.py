"""Queries that generate and publish forecasts and evaluate issued forecasts."""

from pyspark.sql import DataFrame, SparkSession
from airtide.models.registry import find_stored_forest
from airtide.operators.frames import get_latest_seeds, select_serving_rows
from airtide.reports import forecasts
from airtide.session import new_work_folder
from airtide.sources.inputs import InputTables


def forecast_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest the serving forest from every past day and return its error per forecast step."""
    inputs = InputTables(spark, folder)
    return forecasts.backtest(
        inputs.indexed_readings(), find_stored_forest(*inputs.models())
    )


def forecast_daily_average(spark: SparkSession, folder: str) -> DataFrame:
    """Average each issued forecast by calendar day and add its category and colour."""
    inputs = InputTables(spark, folder)
    return forecasts.compute_daily_averages(inputs.read("forecast_log"), inputs.palette)


def forecast_vs_actual(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each location's latest forecast with the observed hourly AQI."""
    inputs = InputTables(spark, folder)
    serving_df = select_serving_rows(inputs.indexed_readings())
    return forecasts.compare_forecast_to_trend(inputs.read("forecast_log"), serving_df)


def history_and_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Return each location's last 200 observed AQI values and its latest forecast."""
    inputs = InputTables(spark, folder)
    serving_df = select_serving_rows(inputs.indexed_readings())
    return forecasts.build_chart_series(inputs.read("forecast_log"), serving_df)


def forecast_metrics_by_model(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate each model version on the forecasts it issued."""
    inputs = InputTables(spark, folder)
    return forecasts.compute_metrics_by_model(
        _load_scored_points(inputs), inputs.read("model_versions")
    )


def forecast_error_by_step(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the error and bias of issued forecasts by month and forecast step."""
    return forecasts.compute_errors_by_step(
        _load_scored_points(InputTables(spark, folder))
    )


def forecast_category_confusion(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the confusion matrix of predicted and observed categories per lead day."""
    return forecasts.compute_category_confusion(
        _load_scored_points(InputTables(spark, folder))
    )


def _load_scored_points(inputs: InputTables) -> DataFrame:
    points_df = forecasts.clean_forecast_points(inputs.read("forecast_log"))
    return forecasts.match_points_to_actuals(points_df, inputs.indexed_readings())
