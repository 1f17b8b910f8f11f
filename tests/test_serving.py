from collections import defaultdict
from dataclasses import replace
from pathlib import Path
from statistics import fmean

import pandas as pd
import pyarrow as pa
import pytest
from airtide.models import forest
from airtide.models.registry import (
    find_stored_forest,
)
from airtide.operators.frames import get_latest_seeds, select_serving_rows
from airtide.plans.forecasts import queries
from airtide.reports import air_quality
from airtide.sources.inputs import InputTables
from tests import brute_force, tables
from tests.compare import assert_same_rows, run_reference_query

# Highest model ID of the latest forecaster version that has trees in the `awkward` fixture.
SERVED_HOURS = 3


def get_latest_predictions(
    input_dir, horizon_hours=72, advance_calendar=False, model_id=SERVED_HOURS
):
    """Return predictions from the latest seeds, keyed by (location_id, timestamp)."""
    trees = brute_force.load_trees(input_dir, model_id)
    return {
        (seed["location_id"], timestamp): prediction
        for seed in run_reference_query("forecast_seed_state", input_dir).to_pylist()
        for timestamp, prediction in brute_force.forecast(
            trees, seed, horizon_hours, advance_calendar
        )
    }


def index_by_location_time(rows, value_col="pred_aqi"):
    return {(row.location_id, row.datetime): row[value_col] for row in rows}


def test_served_forest_is_latest_version_with_trees(spark, awkward):
    models = InputTables(spark, awkward).models()
    assert find_stored_forest(*models).model_id == SERVED_HOURS
    assert find_stored_forest(*models, version=1).model_id == 1
    assert find_stored_forest(*models, version=3) is None


def test_daily_backtest_matches_brute_force(spark, awkward):
    trees = brute_force.load_trees(awkward, SERVED_HOURS)
    seeds = run_reference_query("seeds", awkward).sort_by("datetime").to_pylist()
    origins = {(seed["location_id"], seed["datetime"].date()): seed for seed in seeds}
    hourly_rows = run_reference_query("hourly_aqi", awkward).to_pylist()
    actuals = {
        (row["location_id"], row["hour_start"]): row["exact_aqi"] for row in hourly_rows
    }
    errors_by_step = defaultdict(list)
    for seed in origins.values():
        seed.update({f"aqi_lag_{k}": lag for k, lag in enumerate(seed["lags"], 1)})
        for step, (timestamp, prediction) in enumerate(
            brute_force.forecast(trees, seed), 1
        ):
            hour = timestamp.replace(minute=0, second=0, microsecond=0)
            if (actual := actuals.get((seed["location_id"], hour))) is not None:
                errors_by_step[step].append(
                    (prediction - actual, seed["aqi_lag_1"] - actual)
                )
    expected = [
        {
            "step": step,
            "pair_count": len(pairs),
            "mae": fmean(abs(error) for error, _ in pairs),
            "rmse": fmean(error**2 for error, _ in pairs) ** 0.5,
            "persistence_mae": fmean(
                abs(persistence_error) for _, persistence_error in pairs
            ),
        }
        for step, pairs in errors_by_step.items()
    ]
    result = queries.forecast_backtest(spark, awkward).toArrow()
    assert_same_rows(result, pa.Table.from_pylist(expected, result.schema))


def test_rolling_window_size_is_configurable_within_bounds(spark, awkward):
    serving_df = select_serving_rows(
        InputTables(spark, awkward).indexed_readings()
    ).where("location_id = 5")
    assert (
        air_quality.compute_hourly_trend(serving_df, 3)
        .where("aqi_roll IS NULL")
        .count()
        == 2
    )
    for window_hours in (2, 73):
        with pytest.raises(ValueError, match="3 to 72"):
            air_quality.compute_hourly_trend(serving_df, window_hours)
