"""A plain Parquet archive of readings, partitioned by date so that lookups skip other dates."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtide.operators.keys import lookup_join
from airtide.schema import (
    KEY,
    KEY_TYPES,
    MEASURES,
    to_ddl,
    double_fields,
    validate_schema,
)
from airtide.session import stage
from airtide.sources.exports import current_export, next_export

DATE_COLUMN = "reading_date"
ARCHIVE_SCHEMA = {
    **KEY_TYPES,
    DATE_COLUMN: "date",
    "reading_id": "bigint",
    **double_fields(MEASURES),
}


@dataclass(frozen=True)
class DayArchive:
    """An export partitioned by ``reading_date``, so any Parquet reader can prune partitions."""

    spark: SparkSession
    path: str

    def write(self, readings: DataFrame) -> None:
        """Replace the archive with these current readings. Readers see the old one until commit.

        Rebalancing writes one file for a small partition and several for a large one. Files are
        sorted by location, so their statistics also allow data skipping within a partition.
        """
        dated_df = readings.withColumn(DATE_COLUMN, F.to_date("datetime"))
        validate_schema(dated_df, ARCHIVE_SCHEMA)
        sorted_df = (
            dated_df.select(*ARCHIVE_SCHEMA)
            .hint("rebalance", DATE_COLUMN)
            .sortWithinPartitions(DATE_COLUMN, *KEY)
        )
        sorted_df.write.parquet(
            next_export(self.spark, self.path), partitionBy=DATE_COLUMN
        )

    def read(self) -> DataFrame:
        """Return all readings. Filtering on ``reading_date`` prunes partitions."""
        reader = self.spark.read.schema(to_ddl(ARCHIVE_SCHEMA))
        return reader.parquet(current_export(self.spark, self.path)).select(
            *ARCHIVE_SCHEMA
        )

    def on(self, day: date) -> DataFrame:
        """Return the readings of all locations for one date."""
        return self.read().filter(F.col(DATE_COLUMN) == day)

    def look_up(self, lookup_df: DataFrame) -> DataFrame:
        """Return the readings for each distinct (``location_id``, ``reading_date``) lookup key.

        The distinct dates are broadcast, since the calendar bounds their number, and Spark uses
        them for dynamic partition pruning. The number of locations is unbounded.
        """
        keys = lookup_df.select(
            F.col("location_id").cast("bigint"), F.col(DATE_COLUMN).cast("date")
        )
        keys = stage(keys.distinct())
        min_day, max_day = keys.agg(
            F.min(F.unix_date(DATE_COLUMN)), F.max(F.unix_date(DATE_COLUMN))
        ).first()
        # Dynamic partition pruning applies only if the other side of the join has a filter.
        bounds = (
            F.date_from_unix_date(F.lit(day).cast("int")) for day in (min_day, max_day)
        )
        dates = (
            keys.select(DATE_COLUMN)
            .filter(F.col(DATE_COLUMN).between(*bounds))
            .distinct()
        )
        pruned_df = self.read().join(F.broadcast(dates), DATE_COLUMN, "left_semi")
        return lookup_join(
            pruned_df, keys, keys.columns, "datetime", "left_semi"
        ).select(*ARCHIVE_SCHEMA)
