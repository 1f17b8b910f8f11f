"""Tests that streams match batch results regardless of batching, arrival order and restarts."""

import random
from dataclasses import replace
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from airtide.functions.scale import epa_scale
from airtide.models.registry import find_stored_forest
from airtide.operators.readings import clean_inserts
from airtide.schema import KEY, POLLUTANTS
from airtide.sources import files
from airtide.sources.inputs import InputTables
from airtide.sources.table import Table
from airtide.streaming import forecasts, readings
from tests import tables
from tests.compare import assert_same_rows, run_reference_query

RESPONSE_TABLES = ["weather_responses", "air_responses"]
NUM_ARRIVAL_BATCHES = 3


class LandingZone:
    """A landing directory that receives input table files incrementally."""

    def __init__(self, spark, folder):
        self.folder = folder / "landed"
        self.numbers = count()
        self.work, self.inputs = str(folder / "work"), InputTables(
            spark, str(self.folder)
        )
        for table_name in [*RESPONSE_TABLES, "readings", "forecast_log"]:
            (self.folder / f"{table_name}.parquet").mkdir(parents=True)

    def land(self, table_name, records):
        path = self.folder / f"{table_name}.parquet" / f"{next(self.numbers)}.parquet"
        pq.write_table(tables.arrow(table_name, records), path)


@pytest.fixture
def landing(spark, tmp_path):
    return LandingZone(spark, tmp_path)


@pytest.fixture
def in_waves(landing, monkeypatch):
    """Run a job over randomized batches of the `awkward` tables, with one mid-batch failure."""

    def run_in_batches(job, *table_names):
        records_by_table = {
            table_name: tables.awkward()[table_name] for table_name in table_names
        }
        for table_name, records in records_by_table.items():
            random.Random(table_name).shuffle(records)
        for batch_index in range(NUM_ARRIVAL_BATCHES):
            for table_name, records in records_by_table.items():
                landing.land(table_name, records[batch_index::NUM_ARRIVAL_BATCHES])
            if batch_index == 1:
                stop_after_first_write(job, monkeypatch)
            result_df = job.catch_up()
        return result_df

    return run_in_batches


def stop_after_first_write(job, monkeypatch):
    original_publish = files.publish_text

    def publish_then_fail(*args):
        original_publish(*args)
        raise RuntimeError("stopped by the test")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped by"
    ):
        patch.setattr(files, "publish_text", publish_then_fail)
        job.catch_up()


def test_history_is_deduplicated_by_key_and_replay_is_idempotent(
    landing, in_waves, awkward
):
    job = readings.append_new_readings(landing.inputs.stream("readings"), landing.work)
    history_df = in_waves(job, "readings")
    assert_same_rows(
        history_df.select(*KEY),
        run_reference_query("current_readings", awkward).select(KEY),
    )
    source_df = clean_inserts(landing.inputs.read("readings")).select(
        *history_df.columns
    )
    assert history_df.exceptAll(source_df).isEmpty()
    files_before = job.output.files()
    replace(job, folder=f"{landing.work}/from_the_start").catch_up()
    assert job.output.files() == files_before


def test_deduplication_keeps_lowest_id_from_first_batch(landing):
    job = readings.append_new_readings(landing.inputs.stream("readings"), landing.work)
    for reading_ids in ([9, 8], [1]):
        landing.land(
            "readings", [tables.make_reading(i, 1, tables.START) for i in reading_ids]
        )
        assert [row.reading_id for row in job.catch_up().collect()] == [8]


def test_hourly_means_reflect_late_and_revised_rows(landing, in_waves, awkward):
    job = readings.build_hourly_means_job(
        landing.inputs.stream("readings"), landing.work
    )
    assert_same_rows(
        in_waves(job, "readings"), run_reference_query("stream_hourly_means", awkward)
    )


def test_latest_aqi_job_returns_most_recent_reading(spark, landing, in_waves, awkward):
    palette = InputTables(spark, awkward).palette
    job = readings.build_latest_aqi_job(
        landing.inputs.stream("readings"), epa_scale(), landing.work, palette
    )
    assert_same_rows(
        in_waves(job, "readings"), run_reference_query("stream_current_aqi", awkward)
    )


def test_forecast_errors_are_independent_of_stream_arrival_order(
    landing, in_waves, awkward
):
    streams = map(landing.inputs.stream, ["forecast_log", "readings"])
    job = forecasts.build_forecast_error_job(*streams, epa_scale(), landing.work)
    errors_df = in_waves(job, "forecast_log", "readings")
    assert_same_rows(errors_df, run_reference_query("stream_forecast_errors", awkward))


@pytest.fixture
def forecast_job(spark, landing, awkward):
    forest = find_stored_forest(*InputTables(spark, awkward).models())
    inserts_df = landing.inputs.stream("readings")
    return forecasts.build_forecast_job(inserts_df, epa_scale(), forest, landing.work)


def assert_same_forecast(stream_result, batch_result):
    assert_same_rows(
        stream_result.drop("origin", "category"), batch_result.drop("model_id")
    )


def test_revised_reading_can_retract_forecast(landing, forecast_job):
    landing.land(
        "readings",
        [tables.make_reading(i, 1, t) for i, t in enumerate(tables.hours(25))],
    )
    assert forecast_job.catch_up().count() == 72
    landing.land(
        "readings",
        [tables.make_reading(99, 1, tables.START, **dict.fromkeys(POLLUTANTS))],
    )
    assert forecast_job.catch_up().isEmpty()
