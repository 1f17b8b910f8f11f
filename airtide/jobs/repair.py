"""Fill gaps in the feature table from data that has already landed.

A poll contains a full day but only one hour is stored, so a later poll often covers the hour
missed by a failed one. Values are never interpolated and existing rows are never updated.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtide.functions.clock import add_hours
from airtide.operators.columns import with_column_no_pushdown
from airtide.operators.keys import first_row_per_key
from airtide.reports.ingest_health import missing_hours
from airtide.schema import KEY, MEASURES, align_to_schema
from airtide.session import stage
from airtide.sources.exports import export_csv
from airtide.sources.feeds import explode_shared_hours, join_valid_responses
from airtide.sources.store import FEATURE_ROWS, Store

# Explode gaps in chunks of this many hours to bound the array size per row.
_HOURS_PER_CHUNK = 10_000


def repair_gaps(
    store: Store,
    weather_df: DataFrame,
    air_df: DataFrame,
    csv_df: DataFrame,
    fetch_list_path: str,
) -> DataFrame:
    """Fill missing hours in the feature table where possible and return a report on all of them.

    A candidate must match the start of the hour exactly and have at least one non-null measure.
    Prefer the highest ``fetch_id`` fetched at or after that time, then fall back to the CSV row.
    The report's ``source`` is ``response``, ``csv`` or ``none``. Dates with remaining gaps are
    exported as the next fetch list. A rerun inserts nothing and reports only the unfilled hours.
    """
    table = store.features
    missing_df = stage(_explode_gap_hours(missing_hours(table.read())))
    hourly_df = explode_shared_hours(
        join_valid_responses(weather_df, air_df), "fetched_at"
    )
    observed_df = hourly_df.filter("datetime <= fetched_at")
    combined_df = align_to_schema(observed_df, FEATURE_ROWS).unionByName(
        align_to_schema(csv_df, FEATURE_ROWS)
    )
    matched_df = combined_df.join(missing_df, [*KEY], "left_semi")
    has_measure = F.coalesce(*MEASURES).isNotNull()
    candidates_df = with_column_no_pushdown(
        matched_df, "has_measure", has_measure
    ).filter("has_measure")
    priority_order = [F.desc_nulls_last("fetch_id"), F.desc("line_id")]
    table.insert_absent(stage(first_row_per_key(candidates_df, KEY, priority_order)))
    repaired_df = table.read_near(missing_df).withColumn("found", F.lit(True))
    report_df = stage(
        missing_df.join(repaired_df, [*KEY], "left").selectExpr(
            *KEY,
            "IF(found, IF(fetch_id IS NULL, 'csv', 'response'), 'none') AS source",
            "coalesce(fetch_id, line_id) AS source_id",
            *MEASURES,
        )
    )
    unfilled_df = report_df.filter("source = 'none'").withColumn(
        "date", F.to_date("datetime")
    )
    fetch_list_df = unfilled_df.groupBy("location_id", "date").agg(
        F.count("*").alias("missing_hours")
    )
    export_csv(fetch_list_df, fetch_list_path)
    return report_df


def _explode_gap_hours(gaps_df: DataFrame) -> DataFrame:
    max_offset = "int(missing_hours) - 1"
    return (
        gaps_df.selectExpr(
            "*", f"explode(sequence(0, {max_offset}, {_HOURS_PER_CHUNK})) AS run"
        )
        .selectExpr(
            "*",
            f"explode(sequence(run, least(run + {_HOURS_PER_CHUNK - 1}, {max_offset}))) AS step",
        )
        .select("location_id", add_hours(F.col("gap_start"), "step").alias("datetime"))
    )
