"""Tests that compare the block-wise and hourly operators with pandas run on each full series."""

import random
from datetime import timedelta

import pandas as pd
import pytest
from pyspark.sql import functions as F

from airtide.operators import blocks, hourly, series
from airtide.operators.imputation import forward_fill_across_columns
from airtide.schema import KEY, double_fields, from_records
from tests.tables import START

SCHEMA = {"location_id": "bigint", "datetime": "timestamp_ntz", "value": "double"}


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(1)
    records = [
        {
            "location_id": location_id,
            "datetime": START + timedelta(minutes=minute),
            "value": None if rng.random() < null_rate else rng.random(),
        }
        for location_id, num_rows, span_minutes, null_rate in [
            (1, 300, 3_000, 0.05),
            (2, 60, 200_000, 0.1),
            (3, 40, 9_000, 0.9),
            (4, 1, 1, 0.0),
        ]
        for minute in rng.sample(range(span_minutes), num_rows)
    ]
    return from_records(spark, records, SCHEMA)


@pytest.fixture(
    params=[(1, 1_000), (72, 1_000), (72, 4), (1_000_000, 1_000), (1_000_000, 1)]
)
def any_blocks(request, setting, monkeypatch):
    period_hours, block_rows = request.param
    monkeypatch.setattr(blocks, "PERIOD_HOURS", period_hours)
    monkeypatch.setattr(blocks, "SMALL_INPUT_BYTES", 0)
    setting(blocks.BLOCK_ROWS_SETTING, block_rows)


def to_sorted_pandas(df, sort_cols=KEY):
    return df.toArrow().to_pandas().sort_values([*sort_cols], ignore_index=True)


def test_lags_and_positions_match_pandas(rows, any_blocks):
    expected = to_sorted_pandas(rows)
    values = expected.groupby("location_id")["value"]
    expected["position"] = values.cumcount() + 1
    expected["series_length"] = values.transform("size")
    for k in range(1, 6):
        expected[f"value_lag_{k}"] = values.shift(k)
    pd.testing.assert_frame_equal(
        to_sorted_pandas(series.with_lags(rows, "value", 5)), expected
    )


def test_non_null_run_length_filter_matches_pandas(rows, any_blocks):
    expected = to_sorted_pandas(rows)
    values = expected.groupby("location_id")["value"]
    expected["value_lag_1"] = values.shift(1)
    has_full_window = values.transform(lambda v: v.rolling(8).count()) == 8
    expected = expected[has_full_window & (expected["value"] > 0.5)].reset_index(
        drop=True
    )
    actual = series.filter_by_run_length(
        rows, "value", 8, eligible=F.col("value") > 0.5
    )
    pd.testing.assert_frame_equal(to_sorted_pandas(actual), expected)


def test_forward_fill_matches_pandas(rows, any_blocks):
    expected = to_sorted_pandas(rows)
    expected["value"] = expected.groupby("location_id")["value"].ffill()
    pd.testing.assert_frame_equal(
        to_sorted_pandas(series.forward_fill(rows, ["value"])), expected
    )


def test_resampling_interpolation_and_rolling_mean_match_pandas(rows):
    values = (
        to_sorted_pandas(rows).set_index("datetime").groupby("location_id")["value"]
    )
    means = values.resample("h").mean()
    means_by_location = means.groupby("location_id")
    grid_df = hourly.add_missing_hours(hourly.hourly_means(rows, ["value"]))
    rolling_df = hourly.with_rolling_mean(grid_df, "value", 3, "rolled")
    actual = hourly.with_hour_start(hourly.interpolate(rolling_df, ["value"]))
    expected = pd.DataFrame(
        {
            "value": means_by_location.transform(lambda v: v.interpolate()),
            "rolled": means_by_location.transform(lambda v: v.rolling(3).mean()),
        }
    ).reset_index(names=["location_id", "hour_start"])
    actual = to_sorted_pandas(
        actual.drop("reading_count"), ["location_id", "hour_start"]
    )
    pd.testing.assert_frame_equal(actual, expected)


def test_forward_fill_across_columns_fills_left_to_right(spark):
    df = from_records(spark, [{"b": 1.0, "d": 3.0}], double_fields("abcde"))
    assert tuple(df.withColumns(forward_fill_across_columns("abcde")).first()) == (
        0,
        1,
        1,
        3,
        3,
    )
