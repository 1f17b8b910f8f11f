"""Data quality reports on the records received, accepted and dropped during ingestion."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtide.functions.clock import hour_start
from airtide.functions.numbers import finite_or_null
from airtide.operators.columns import summarize_columns, with_column_no_pushdown
from airtide.operators.hourly import hourly_means, with_next_hour
from airtide.operators.keys import salted_join
from airtide.schema import KEY, MEASURES
from airtide.sources.feeds import (
    AIR_PROVIDER,
    WEATHER_PROVIDER,
    Provider,
    parse_responses,
)
from airtide.sources.history import classify_lines, is_lost, with_measure_texts

# Distinct counts are exact up to 2**14 and have a standard error of 0.8% above that.
_SKETCH_BITS = 14


def audit_feed_join(weather_df: DataFrame, air_df: DataFrame) -> DataFrame:
    """Count the hours matched, dropped or duplicated by the weather/air inner join for each fetch."""

    def parse_feed(responses_df: DataFrame, provider: Provider) -> DataFrame:
        return parse_responses(
            responses_df.dropDuplicates(["fetch_id"]), provider
        ).selectExpr(
            "fetch_id",
            "location_id",
            "IF(reason IS NULL, 'usable', 'unusable') AS state",
            "IF(reason IS NULL, times, NULL) AS times",
        )

    def count_occurrences(times_col: str) -> str:
        return f"bigint(size({times_col}) - size(array_remove({times_col}, t)))"

    fetches_df = (
        parse_feed(weather_df, WEATHER_PROVIDER)
        .alias("w")
        .join(parse_feed(air_df, AIR_PROVIDER).alias("a"), "fetch_id", "full")
        .selectExpr(
            "fetch_id",
            "coalesce(w.location_id, a.location_id) AS location_id",
            "coalesce(w.state, 'absent') AS weather_state",
            "coalesce(a.state, 'absent') AS air_state",
            "coalesce(w.times, array()) AS weather",
            "coalesce(a.times, array()) AS air",
        )
        .withColumn("shared", F.array_intersect("weather", "air"))
    )
    has_duplicates = (
        "weather_rows + air_rows > weather_only + air_only + 2 * shared_hours"
    )
    match_count_sql = f"{count_occurrences('weather')} * {count_occurrences('air')}"
    joined_rows_sql = f"aggregate(shared, 0L, (total, t) -> total + {match_count_sql})"
    return fetches_df.selectExpr(
        "* EXCEPT (weather, air, shared)",
        "bigint(size(weather)) AS weather_rows",
        "bigint(size(air)) AS air_rows",
        "bigint(size(shared)) AS shared_hours",
        "size(array_distinct(weather)) - shared_hours AS weather_only",
        "size(array_distinct(air)) - shared_hours AS air_only",
        f"IF({has_duplicates}, {joined_rows_sql}, shared_hours) AS joined_rows",
    )


def audit_csv_history(lines_df: DataFrame) -> DataFrame:
    """Count missing columns, lines by status and values coerced to null per CSV history file."""
    classified_df = with_measure_texts(classify_lines(lines_df)).select(
        "file_id",
        "location_id",
        "status",
        "is_short",
        F.expr("IF(status = 'accepted', datetime, NULL) AS datetime"),
        F.expr("size(positions) - size(array_remove(positions, -1)) AS absent"),
        F.size(F.filter("texts", is_lost)).alias("lost"),
    )
    return classified_df.groupBy("file_id").agg(
        F.expr("max(IF(status = 'header', location_id, NULL)) AS location_id"),
        F.expr("max(absent) AS absent_measures"),
        F.expr("count_if(status = 'skipped') AS skipped_lines"),
        F.expr("count_if(status = 'surplus_fields') AS surplus_lines"),
        F.expr("count_if(status = 'bad_time') AS bad_time_lines"),
        F.expr("count_if(status = 'accepted') AS accepted_lines"),
        F.expr("count_if(status = 'accepted' AND is_short) AS short_lines"),
        F.expr("count(datetime) - count(DISTINCT datetime) AS repeated_times"),
        F.expr("sum(IF(status = 'accepted', lost, 0)) AS coerced_values"),
    )


def find_mismatched_keys(csv_df: DataFrame, table_df: DataFrame) -> DataFrame:
    """Find keys where the CSV history and feature table differ, for locations with CSV history."""
    csv_locations_df = csv_df.select("location_id").distinct()
    stored_df = salted_join(
        table_df, csv_locations_df, ["location_id"], "datetime", "left_semi"
    )
    joined_df = csv_df.alias("csv").join(stored_df.alias("stored"), [*KEY], "full")
    mismatches_sql = ", ".join(
        f"IF(csv.{m} <=> stored.{m}, NULL, '{m}')" for m in MEASURES
    )
    is_matched = "line_id IS NOT NULL AND reading_id IS NOT NULL"
    differences = F.expr(
        f"IF({is_matched}, array_compact(array({mismatches_sql})), NULL)"
    )
    return (
        with_column_no_pushdown(joined_df, "differences", differences)
        .filter("differences IS NULL OR size(differences) > 0")
        .selectExpr(
            *KEY,
            """CASE WHEN reading_id IS NULL THEN 'csv_only'
                    WHEN line_id IS NULL THEN 'table_only'
                    ELSE 'differs' END AS status""",
            "array_size(differences) AS differing_measures",
            "get(differences, 0) AS first_difference",
            "line_id",
            "reading_id",
        )
    )


def profile_measures(inserts_df: DataFrame) -> DataFrame:
    """Compute missing-value counts and summary statistics for each measure in the raw inserts."""
    finite_value = finite_or_null("value")
    stats_df = summarize_columns(
        inserts_df,
        MEASURES,
        "measure_name",
        F.expr("count(*) AS total_rows"),
        F.expr("count_if(value IS NULL) AS null_rows"),
        F.expr("count_if(isnan(value)) AS nan_rows"),
        F.expr("count_if(abs(value) = double('Infinity')) AS infinite_rows"),
        F.count(finite_value).alias("finite_rows"),
        F.min(finite_value).alias("min_value"),
        F.max(finite_value).alias("max_value"),
        F.avg(finite_value).alias("mean_value"),
        F.stddev_pop(finite_value).alias("std_value"),
    )
    # NaN sorts last, so the minimum absolute value is finite if any value is finite.
    per_location_df = inserts_df.groupBy("location_id").agg(
        *(F.expr(f"min(abs({m})) AS {m}") for m in MEASURES)
    )
    empty_counts_df = summarize_columns(
        per_location_df,
        MEASURES,
        "measure_name",
        F.count_if(finite_value.isNull()).alias("empty_locations"),
    )
    profile_df = stats_df.join(empty_counts_df, "measure_name")
    return profile_df.fillna(
        0, [name for name, dtype in profile_df.dtypes if dtype == "bigint"]
    )


def missing_hours(inserts_df: DataFrame) -> DataFrame:
    """Find ranges of missing hours between each location's first and last reading."""
    observed_hours_df = hourly_means(inserts_df.filter("datetime IS NOT NULL"), [])
    hour = F.col("hour_no")
    next_hour = F.col("next_hour_no")
    return (
        with_next_hour(observed_hours_df)
        .filter(next_hour > hour + 1)
        .select(
            "location_id",
            hour_start(hour + 1).alias("gap_start"),
            hour_start(next_hour - 1).alias("gap_end"),
            (next_hour - hour - 1).cast("bigint").alias("missing_hours"),
        )
    )


def compute_freshness(inserts_df: DataFrame, locations_df: DataFrame) -> DataFrame:
    """Report last update, maximum delay, and duplicate, revised and null-key counts per location."""
    per_insert_df = inserts_df.groupBy(*KEY, "reading_id", "inserted_at").count()
    per_key_df = per_insert_df.groupBy(*KEY).agg(
        F.expr("sum(count) AS delivered"),
        F.expr("count(*) AS inserts"),
        F.expr("max(inserted_at) AS last_insert"),
        F.expr("count_if(inserted_at - datetime > INTERVAL 1 HOUR) AS late"),
    )
    per_location_df = per_key_df.groupBy("location_id").agg(
        F.expr("sum(delivered) AS delivered_rows"),
        F.expr("sum(delivered - inserts) AS repeated_rows"),
        F.expr("sum(IF(datetime IS NULL, inserts, 0)) AS keyless_rows"),
        F.expr("count(datetime) AS stored_keys"),
        F.expr("count_if(datetime IS NOT NULL AND inserts > 1) AS revised_keys"),
        F.expr("min(datetime) AS first_reading"),
        F.expr("max(datetime) AS last_reading"),
        F.expr("max(last_insert) AS last_insert"),
        F.expr("sum(late) AS late_rows"),
        F.floor(F.expr("CAST(max(last_insert - datetime) AS decimal(19, 6))"))
        .cast("bigint")
        .alias("max_delay_seconds"),
    )
    count_cols = [
        name for name in per_location_df.columns if name.endswith(("_rows", "_keys"))
    ]
    all_locations_df = locations_df.select("location_id").join(
        per_location_df, "location_id", "full"
    )
    return all_locations_df.fillna(0, count_cols)


def estimate_daily_coverage(inserts_df: DataFrame) -> DataFrame:
    """Count inserts and estimate distinct locations and location-hours for each day.

    Each task shuffles only small per-day theta sketches.
    """
    dated_df = inserts_df.filter("datetime IS NOT NULL").selectExpr(
        "to_date(datetime) AS reading_date",
        "location_id",
        "xxhash64(location_id, hour(datetime)) AS location_hour",
    )
    approx_locations, approx_location_hours = (
        F.theta_sketch_estimate(F.theta_sketch_agg(name, _SKETCH_BITS))
        for name in ("location_id", "location_hour")
    )
    return dated_df.groupBy("reading_date").agg(
        F.count("*").alias("row_count"),
        approx_locations.alias("approx_locations"),
        approx_location_hours.alias("approx_location_hours"),
    )
