"""Queries that load the feature table and the CSV history into a new store on each run."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from airtide.jobs import repair
from airtide.reports import ingest_health
from airtide.schema import KEY, MEASURES
from airtide.session import new_work_folder, run_concurrently
from airtide.sources.inputs import InputTables


def readings_with_fallback(spark: SparkSession, folder: str) -> DataFrame:
    """Return each location's current readings, falling back to its CSV history if it has none."""
    return (
        InputTables(spark, folder)
        .readings_or_history()
        .select(*KEY, "source", *MEASURES)
    )


def history_csv_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count missing columns, skipped and rejected lines, and values coerced to null per CSV file."""
    return ingest_health.audit_csv_history(
        InputTables(spark, folder).read("history_lines")
    )


def csv_table_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the CSV history with the feature table and return the mismatched keys."""
    inputs = InputTables(spark, folder)
    return ingest_health.find_mismatched_keys(
        inputs.history_rows(), inputs.current_readings()
    )
