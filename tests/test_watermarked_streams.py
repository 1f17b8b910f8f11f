"""Tests for watermarked streams. Each run restarts the query from its checkpoint."""

from datetime import timedelta
from pathlib import Path

import pytest

from airtide.cli import main
from airtide.functions.scale import epa_scale
from airtide.schema import AIR, WEATHER
from airtide.streaming import closing, repeats
from airtide.streaming.replay import StreamReplay
from airtide.streaming.runner import ParquetSinkJob
from tests.tables import (
    HOUR,
    START,
    body,
    make_input_df,
    hours,
    make_reading,
    make_response,
)
from tests.test_streaming import LandingZone

ONE_MICROSECOND = timedelta(microseconds=1)


@pytest.fixture(autouse=True)
def few_state_stores(setting):
    setting("spark.sql.shuffle.partitions", 2)


@pytest.fixture
def landing(spark, tmp_path):
    return LandingZone(spark, tmp_path)


def land_responses(landing, weather_offsets, air_offsets):
    """Land single-hour responses, given mappings from fetch ID to fetch time offset from START."""
    for feed, measures, offsets in (
        ("weather", WEATHER, weather_offsets),
        ("air", AIR, air_offsets),
    ):
        payload = body(measures, [START])
        rows = [
            make_response(i, payload, fetched_at=START + offset)
            for i, offset in offsets.items()
        ]
        landing.land(f"{feed}_responses", rows)


def collect_statuses(df):
    return sorted((row.fetch_id, row.status) for row in df.collect())


def insert(reading_id, event_offset, insert_offset, pm10=27.0, location_id=1):
    row = make_reading(reading_id, location_id, START + event_offset, pm10=pm10)
    return row | {"inserted_at": START + insert_offset}


def undo_last_commit(job_dir):
    """Delete the last checkpoint commit to simulate a crash between a batch's write and commit."""
    last_commit = max(
        Path(job_dir, "checkpoint/commits").glob("[0-9]*"),
        key=lambda path: int(path.name),
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink()


def test_hourly_window_is_emitted_once_and_late_rows_are_only_counted(landing):
    def collect_closed_hours(df):
        return sorted(
            df["location_id", "reading_count", "mean_aqi", "late_rows"].collect()
        )

    inserts_df = landing.inputs.stream("readings")
    job = closing.closed_hours(inserts_df, epa_scale(), landing.work, delay=2 * HOUR)
    on_time_row = insert(1, 0 * HOUR, HOUR)
    late_row = insert(9, 0 * HOUR, 3 * HOUR, 500.0)
    future_dated_row = insert(8, 99 * HOUR, HOUR)
    landing.land(
        "readings",
        [
            on_time_row,
            future_dated_row,
            insert(2, 3 * HOUR - ONE_MICROSECOND, 3 * HOUR - ONE_MICROSECOND),
        ],
    )
    assert collect_closed_hours(job.catch_up()) == []

    revised_rows = [
        insert(i, HOUR / 2, 3 * HOUR - ONE_MICROSECOND, pm10)
        for i, pm10 in ((4, 54.0), (3, 1.0))
    ]
    other_location_late_row = insert(10, 0 * HOUR, 3 * HOUR, location_id=2)
    landing.land(
        "readings",
        [
            on_time_row,
            *revised_rows,
            late_row,
            other_location_late_row,
            insert(5, 3 * HOUR, 3 * HOUR),
        ],
    )
    assert job.run() == (0, 2)
    assert collect_closed_hours(job.result()) == [(1, 2, 37.5, 1), (2, 0, None, 1)]

    undo_last_commit(job.published.folder)
    delayed_delivery_row = insert(6, HOUR / 4, HOUR)
    landing.land(
        "readings", [late_row, insert(11, 0 * HOUR, 4 * HOUR), delayed_delivery_row]
    )
    assert job.run() == (1, 2)
    assert collect_closed_hours(job.result()) == [(1, 2, 37.5, 2), (2, 0, None, 1)]
    assert [row.hour_start for row in job.published.result().collect()] == [START]


def test_duplicates_never_reach_sink_and_state_stays_bounded(landing):
    deduplicated_df = repeats.deduplicate_inserts(
        landing.inputs.stream("readings"), 5 * HOUR
    )
    job = ParquetSinkJob(deduplicated_df, landing.work)
    state_row_counts = []
    inserts = [make_reading(i, 1, ts) for i, ts in enumerate(hours(300))]
    for num_rows in (100, 200, 300):
        landing.land("readings", inserts[:num_rows] * 2)
        state_row_counts.append(job.run().held_rows)
    assert sorted(row.reading_id for row in job.result().collect()) == [*range(300)]
    assert len(set(state_row_counts)) == 1 and state_row_counts[0] <= 11


def test_replay_delivers_each_row_once_in_event_time_order(spark, tmp_path):
    event_times = [START + i * i % 50 * HOUR for i in range(200)]
    replay = StreamReplay(
        [
            make_input_df(
                spark, "readings", [make_reading(0, 1, ts) for ts in event_times]
            )
        ],
        "datetime",
        4,
    )
    job = ParquetSinkJob(*replay.streams, str(tmp_path))
    row_counts = []
    for _ in replay.waves():
        delivered_times = sorted(row.datetime for row in job.catch_up().collect())
        assert delivered_times == [
            ts for ts in sorted(event_times) if ts <= delivered_times[-1]
        ]
        row_counts.append(len(delivered_times))
    assert len(set(row_counts)) == 4 and row_counts[-1] == len(event_times)
