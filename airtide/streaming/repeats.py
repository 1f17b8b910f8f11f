"""Streaming deduplication in the state store, which avoids table lookups for redelivered rows."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtide.functions.clock import to_event_time
from airtide.operators.keys import first_row_per_key
from airtide.operators.readings import clean_inserts
from airtide.schema import KEY
from airtide.session import stage
from airtide.sources.table import Table
from airtide.streaming.readings import STORED_READINGS_SCHEMA
from airtide.streaming.runner import StreamJob

DEFAULT_DISORDER = timedelta(hours=12)


class FirstInsertsJob(StreamJob):
    """The job returned by :func:`append_first_inserts`."""

    def recover(self, inserts: DataFrame) -> DataFrame:
        """Backfill and return first inserts dropped by the watermark, given all landed ``inserts``.

        They replace any revisions stored in the meantime. The job must not be running.
        """
        self.run()
        stored_keys = self.result().select(*KEY, "reading_id")
        missing_df = stage(
            _get_earliest_inserts(inserts).join(
                stored_keys, stored_keys.columns, "left_anti"
            )
        )
        self.output.replace(missing_df.select(*KEY), missing_df)
        return missing_df


def deduplicate_inserts(
    inserts: DataFrame, delay: timedelta = DEFAULT_DISORDER
) -> DataFrame:
    """Deduplicate a stream of inserts by ``reading_id``, across batches and restarts.

    An ID stays in state until the stream's ``inserted_at`` has advanced by ``delay``. Duplicates
    that arrive after that are behind the watermark and are dropped as late, as are equally late
    first deliveries. The run's metrics count both. Measurement time has no effect on lateness.
    """
    return (
        inserts.withColumn("_at", to_event_time(F.col("inserted_at")))
        .withWatermark("_at", f"{delay.total_seconds()} seconds")
        .dropDuplicatesWithinWatermark(["reading_id"])
        .drop("_at")
    )


def append_first_inserts(
    inserts: DataFrame, folder: str, delay: timedelta = DEFAULT_DISORDER
) -> FirstInsertsJob:
    """Append the first insert for each location and time, preserving the data as first reported.

    :func:`deduplicate_inserts` drops duplicates, and the anti-join on stored keys drops revisions.
    """
    history_table = Table(
        inserts.sparkSession, f"{folder}/history", STORED_READINGS_SCHEMA
    )

    def merge_batch(batch: DataFrame) -> None:
        # Materialize once, since every action on the batch would rerun the stateful deduplication.
        history_table.insert_absent(stage(_get_earliest_inserts(batch)))

    return FirstInsertsJob(
        deduplicate_inserts(inserts, delay), merge_batch, history_table, folder
    )


def _get_earliest_inserts(inserts: DataFrame) -> DataFrame:
    return first_row_per_key(
        clean_inserts(inserts), KEY, [F.asc("inserted_at"), F.asc("reading_id")]
    )
