"""Tests for the query plan properties needed to scale to much larger, more skewed tables."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from airtide.functions.clock import hour_start
from airtide.operators import blocks, keys, series
from airtide.operators.columns import without_whole_stage_codegen
from airtide.plans.catalog import discover_queries
from airtide.reports.forecasts import match_points_to_actuals
from tests.compare import assert_same_rows, run_reference_query

QUERIES = discover_queries()
ROW_LEVEL_QUERIES = [
    "weather_feed_rows",
    "csv_table_reconcile",
    "readings_with_fallback",
    "interpolate_hourly",
    "impute_readings",
    "aqi_trend",
    "aqi_weekly_profile",
    "aqi_training_frame",
    "forecast_seed_state",
    "forecast_vs_actual",
    "forecast_backtest",
]


def capture_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def largest_partition_fraction(df):
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("name", ROW_LEVEL_QUERIES)
def test_plan_has_no_single_partition_cross_join_or_row_wise_udf(
    spark, tiny, capsys, name
):
    plan = capture_plan(QUERIES[name](spark, tiny), capsys)
    assert not re.search(
        "SinglePartition|CartesianProduct|NestedLoop|BatchEvalPython", plan
    )


def test_aqi_query_prunes_columns_at_scan_and_before_shuffle(spark, tiny, capsys):
    plan = capture_plan(QUERIES["aqi_readings"](spark, tiny), capsys)
    assert (
        "temperature_2m" not in plan and "PushedFilters: [IsNotNull(datetime)]" in plan
    )
    (shuffle_input,) = re.findall(r"\) Exchange\nInput .*", plan)
    assert "aqi" in shuffle_input and "pm10" not in shuffle_input
    assert re.search(r"row_number\(\), 1, Partial", plan)


@pytest.mark.parametrize("name", ["aqi_training_frame", "aqi_trend", "impute_readings"])
def test_series_queries_scan_and_deduplicate_readings_once(
    spark, small, setting, capsys, name
):
    # Use small partitions so that AQE would coalesce the two branches differently.
    setting("spark.sql.adaptive.coalescePartitions.minPartitionSize", "40k")
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "80k")
    result_df = QUERIES[name](spark, small)
    assert_same_rows(result_df, run_reference_query(name, small))
    final_plan = capture_plan(result_df, capsys).split("== Initial Plan ==")[0]
    assert (
        final_plan.count("Scan parquet") == 1
        and final_plan.count("WindowGroupLimit") == 2
    )


@pytest.fixture
def one_location(spark, setting):
    setting("spark.sql.adaptive.enabled", False)
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    return spark.range(8_000).select(
        F.expr("id DIV 8000 AS location_id"),
        hour_start(F.col("id").cast("int")).alias("datetime"),
        F.col("id").alias("value"),
    )


@pytest.fixture
def small_blocks(setting, monkeypatch):
    monkeypatch.setattr(blocks, "SMALL_INPUT_BYTES", 0)
    setting(blocks.BLOCK_ROWS_SETTING, 200)


def test_lags_for_single_location_are_spread_across_partitions(one_location):
    lagged_df = series.with_lags(one_location, "value", 24).filter(
        "value_lag_24 = value - 24"
    )
    assert (
        lagged_df.count() == 8_000 - 24 and largest_partition_fraction(lagged_df) < 0.3
    )


def test_lags_for_sub_minute_burst_are_spread_across_partitions(
    one_location, small_blocks
):
    timestamp = hour_start(F.lit(5)) + F.expr("value * INTERVAL 0.001 SECOND")
    burst_df = series.with_lags(
        one_location.withColumn("datetime", timestamp), "value", 24
    )
    lagged_df = burst_df.filter("value_lag_24 = value - 24 AND position = value + 1")
    assert (
        lagged_df.count() == 8_000 - 24 and largest_partition_fraction(lagged_df) < 0.3
    )


@pytest.mark.parametrize("broadcast_cuts", [blocks.MAX_BROADCAST_CUTS, 0])
def test_burst_in_sparse_series_is_split_by_row_count(
    one_location, small_blocks, monkeypatch, broadcast_cuts
):
    monkeypatch.setattr(blocks, "MAX_BROADCAST_CUTS", broadcast_cuts)
    offset = F.expr(
        "IF(value < 400, value * 600.5, 100000 + value / 1000) * INTERVAL 1 SECOND"
    )
    blocked_df = blocks.with_block_id(
        one_location.withColumn("datetime", hour_start(F.lit(0)) + offset)
    )
    block_ids = [row["_block"] for row in blocked_df.orderBy("datetime").collect()]
    assert len(block_ids) == 8_000 and block_ids == sorted(block_ids)
    assert max(Counter(block_ids).values()) < 1.5 * 200


def test_wrapped_expression_is_excluded_from_whole_stage_codegen(spark, capsys):
    spark.range(5).select(without_whole_stage_codegen(F.col("id") + 1)).explain()
    assert re.search(r"^Project", capsys.readouterr().out, re.MULTILINE)


def test_forward_fill_of_tied_timestamps_is_spread_across_partitions(
    one_location, small_blocks
):
    hour = F.expr("CASE WHEN value < 50 THEN 4 WHEN value < 7950 THEN 5 ELSE 6 END")
    sparse_df = one_location.withColumns(
        {
            "datetime": hour_start(hour),
            "known": F.expr("IF(value % 700 = 0, value, NULL)"),
        }
    )
    filled_df = series.forward_fill(sparse_df, ["known"], tie_breaker="value")
    correct_df = filled_df.filter("known = value - value % 700")
    assert correct_df.count() == 8_000 and largest_partition_fraction(correct_df) < 0.3


def test_scoring_forecasts_for_single_hour_uses_skew_join(spark, setting, capsys):
    setting("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    timestamp = hour_start(F.lit(5)).alias("datetime")
    base_df = spark.range(0, 80_000, 1, 8).select(
        F.expr("id DIV 80000 AS location_id"), timestamp, "id"
    )
    readings_df = base_df.withColumn("aqi", F.col("id") / 1_000)
    scored_df = match_points_to_actuals(
        readings_df.withColumnRenamed("aqi", "pred_aqi"), readings_df
    )
    assert len(scored_df.toArrow()) == 80_000 and "skew=true" in capture_plan(
        scored_df, capsys
    )


def test_salted_join_spreads_hot_key_across_partitions(one_location):
    counts_df = one_location.groupBy("location_id").count()
    joined_df = keys.salted_join(one_location, counts_df, ["location_id"], "value")
    assert largest_partition_fraction(joined_df) < 0.4


@pytest.mark.parametrize("bound, is_broadcast", [(1, True), (0, False)])
def test_lookup_is_broadcast_only_within_row_limit(
    one_location, monkeypatch, capsys, bound, is_broadcast
):
    monkeypatch.setattr(keys, "MAX_BROADCAST_ROWS", bound)
    counts_df = one_location.groupBy("location_id").count()
    joined_df = keys.lookup_join(one_location, counts_df, ["location_id"], "value")
    assert ("BroadcastExchange" in capture_plan(joined_df, capsys)) == is_broadcast
    assert joined_df.filter("count = 8000").count() == 8_000
