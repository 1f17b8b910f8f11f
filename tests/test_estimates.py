"""Tests that compare the approximate reports with exact results."""

import pytest
from pyspark.sql import functions as F

from airtide.functions.clock import hour_start
from airtide.plans.air_quality.queries import approx_pollutant_quantiles
from airtide.plans.features.queries import approx_time_split
from airtide.plans.readings.queries import approx_daily_coverage
from airtide.reports.ingest_health import estimate_daily_coverage
from airtide.schema import POLLUTANTS
from tests.compare import assert_same_rows, run_reference_query, run_sql


@pytest.fixture(params=["awkward", "small"])
def folder(request):
    return request.getfixturevalue(request.param)


def assert_is_quantile(estimate, values, probability):
    assert (values < estimate).sum() <= (probability + 0.001) * len(values) + 1
    assert (values <= estimate).sum() >= (probability - 0.001) * len(values) - 1


def test_approx_quantiles_are_within_rank_tolerance(spark, folder):
    readings = run_reference_query("indexed_readings", folder).to_pandas()
    readings["month_start"] = (
        readings["datetime"].dt.to_period("M").dt.start_time.dt.date
    )
    unpivoted = readings.melt("month_start", ["aqi", *POLLUTANTS]).dropna()
    groups = dict(iter(unpivoted.groupby(["month_start", "variable"])["value"]))
    rows = approx_pollutant_quantiles(spark, folder).collect()
    assert len(rows) == len(groups)
    for row in rows:
        group_values = groups[row.month_start, row.measure_name]
        assert row.value_count == len(group_values)
        for estimate, probability in ((row.p50, 0.5), (row.p95, 0.95), (row.p99, 0.99)):
            assert_is_quantile(estimate, group_values, probability)


def test_time_split_counts_are_exact_for_approx_cutoff(spark, folder):
    training_pdf = run_reference_query("aqi_training_frame", folder).to_pandas()
    rows = approx_time_split(spark, folder).collect()
    (cutoff,) = {row.cutoff for row in rows}
    assert_is_quantile(cutoff, training_pdf["datetime"], 0.8)
    assert sorted(rows) == [
        (
            location_id,
            cutoff,
            len(times),
            (times <= cutoff).sum(),
            (times > cutoff).sum(),
        )
        for location_id, times in training_pdf.groupby("location_id")["datetime"]
    ]


def test_coverage_counts_are_exact_at_low_cardinality(spark, folder):
    exact_sql = """
        SELECT datetime::DATE AS reading_date, count(*) AS row_count,
               count(DISTINCT location_id) AS approx_locations,
               count(DISTINCT (location_id, hour(datetime))) AS approx_location_hours
        FROM readings WHERE datetime IS NOT NULL GROUP BY ALL"""
    assert_same_rows(approx_daily_coverage(spark, folder), run_sql(exact_sql, folder))


def test_large_coverage_counts_are_within_tolerance_and_ignore_duplicates(spark):
    inserts_df = spark.range(300_000).select(
        F.expr("id DIV 3 AS location_id"),
        hour_start(F.expr("int(id % 3)")).alias("datetime"),
    )
    baseline = estimate_daily_coverage(inserts_df).first()
    assert baseline[2:] == pytest.approx((100_000, 300_000), rel=0.05)
    assert (
        estimate_daily_coverage(inserts_df.union(inserts_df).repartition(3)).first()[2:]
        == baseline[2:]
    )
