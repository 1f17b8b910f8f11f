"""Queries that run a streaming job over all available input and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from airtide.models.registry import find_stored_forest
from airtide.session import new_work_folder
from airtide.sources.inputs import InputTables
from airtide.streaming import closing, forecasts, readings, repeats
from airtide.streaming.replay import StreamReplay


def stream_append_new_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Append streamed readings to a history table, deduplicated by location and timestamp."""
    inputs, work_folder = _places(spark, folder)
    return readings.append_new_readings(
        inputs.stream("readings"), work_folder
    ).catch_up()


def stream_hourly_means(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain hourly means, updating them as late and revised readings arrive."""
    inputs, work_folder = _places(spark, folder)
    return readings.build_hourly_means_job(
        inputs.stream("readings"), work_folder
    ).catch_up()


def stream_current_aqi(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain a table with the AQI of each location's latest reading."""
    inputs, work_folder = _places(spark, folder)
    job = readings.build_latest_aqi_job(
        inputs.stream("readings"), inputs.scale, work_folder, inputs.palette
    )
    return job.catch_up()


def stream_forecast_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh a location's 72-hour forecast whenever its readings change."""
    inputs, work_folder = _places(spark, folder)
    forest = find_stored_forest(*inputs.models())
    job = forecasts.build_forecast_job(
        inputs.stream("readings"), inputs.scale, forest, work_folder
    )
    return job.catch_up()


def stream_forecast_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Update the error of issued forecasts per location and day as readings arrive."""
    inputs, work_folder = _places(spark, folder)
    streams = inputs.stream("forecast_log"), inputs.stream("readings")
    return forecasts.build_forecast_error_job(
        *streams, inputs.scale, work_folder
    ).catch_up()


def stream_closed_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Return each location's hourly AQI as published at window close, and its late readings."""
    return _replay_closed_hours(spark, folder).result()


def stream_open_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Read the provisional AQI of open hourly windows from the state store."""
    return _replay_closed_hours(spark, folder).open_hours()


def stream_hour_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Return closed hourly windows changed by late readings, alongside their published values."""
    return _replay_closed_hours(spark, folder).corrections(
        InputTables(spark, folder).read("readings")
    )


def stream_first_inserts(spark: SparkSession, folder: str) -> DataFrame:
    """Keep the first insert per location and timestamp, using the state store to drop duplicates."""
    inputs, work_folder = _places(spark, folder)
    replay = StreamReplay([inputs.read("readings")], by="inserted_at")
    job = repeats.append_first_inserts(*replay.streams, work_folder)
    replay.feed(job)
    return job.result()


def _replay_closed_hours(spark: SparkSession, folder: str) -> closing.ClosedHoursJob:
    inputs, work_folder = _places(spark, folder)
    replay = StreamReplay([inputs.read("readings")], by="inserted_at")
    job = closing.closed_hours(*replay.streams, inputs.scale, work_folder)
    replay.feed(job)
    return job


def _places(spark: SparkSession, folder: str) -> tuple[InputTables, str]:
    return InputTables(spark, folder), new_work_folder(spark, "stream")
