"""Final hourly AQI, published once when each hourly window closes.

An hour's *deadline* is a fixed delay after its end. Readings inserted before it are *on time* and
the rest are *late*. The hour closes when any location has an on-time reading measured at or after
the deadline. This matches Spark's watermark on the on-time readings, which never fall behind it
when processed in insertion order. Lateness is therefore a property of the row, and results do not
depend on batch boundaries or restarts.

The output log is append-only. Provisional values for open hours are read from the state store,
and corrections from late readings are reported separately.
"""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from airtide.functions.categories import category
from airtide.functions.clock import to_event_time, epoch_hour, hour_start, to_wall_clock
from airtide.functions.numbers import round_mean
from airtide.functions.scale import Scale
from airtide.operators.aqi import with_aqi
from airtide.operators.readings import current_readings
from airtide.schema import KEY, KEY_TYPES, create_empty_df
from airtide.session import run_concurrently
from airtide.sources.inputs import READINGS_SCHEMA
from airtide.sources.table import Table, partition_by_day
from airtide.streaming.runner import Job, ParquetSinkJob, StreamJob

DEFAULT_WATERMARK_DELAY = timedelta(hours=12)

_HOUR_KEY = ["location_id", "hour_start"]
_SUMMARY_COLUMNS = ("reading_count", "mean_aqi", "max_aqi", "category")
_VALID_EVENT_TIME_SQL = "datetime <= inserted_at"
# Stateful operator ID and state schema of the first aggregation in `_aggregate_hourly_stream`.
_READINGS_OPERATOR_ID = 1
_READINGS_STATE_SCHEMA = {**KEY_TYPES, "aqi": "double", "reading_id": "bigint"}
# Tolerance for floating-point differences between means caused by summation order.
_SUMMATION_TOLERANCE = 1e-9


@dataclass(frozen=True)
class ClosedHoursJob(Job):
    """The job returned by :func:`closed_hours`.

    ``published`` writes the log of closed hours and ``late`` stores late readings separately. The
    maximum ``hour_no`` in ``clock`` is the first hour that is still open.
    """

    published: ParquetSinkJob
    late: StreamJob
    clock: Table
    scale: Scale

    def writers(self) -> list[DataStreamWriter]:
        return [*self.published.writers(), *self.late.writers()]

    def result(self) -> DataFrame:
        """Return closed hours with their ``late_rows`` count, including hours with only late rows."""
        late_df = _group_by_hour(self._closed(self.late.result())).agg(
            F.count("*").alias("late_rows")
        )
        return (
            self.published.result()
            .join(late_df, _HOUR_KEY, "full")
            .fillna(0, ["reading_count", "late_rows"])
            .withColumn("category", _mean_aqi_category())
        )

    def open_hours(self) -> DataFrame:
        """Return provisional aggregates for open hours, based on the readings received so far."""
        if (state_df := self.published.state(operatorId=_READINGS_OPERATOR_ID)) is None:
            readings = create_empty_df(self.clock.spark, _READINGS_STATE_SCHEMA)
        else:
            readings = state_df.select(
                *(f"key.{name}" for name in KEY), "value.*"
            ).toDF(*_READINGS_STATE_SCHEMA)
        return _summarize_hours(_group_by_hour(readings))

    def corrections(self, inserts: DataFrame) -> DataFrame:
        """Return the closed hours whose aggregates change when recomputed from all ``inserts``.

        This includes late inserts and those dropped by the watermark. Each row has the corrected
        values and the ``published_`` ones, which are null if the hour is not in the log.
        """
        readings = current_readings(
            self._closed(inserts.filter(_VALID_EVENT_TIME_SQL)), self.scale
        )
        column_renames = {name: f"published_{name}" for name in _SUMMARY_COLUMNS}
        mismatch_sql = f"""NOT reading_count <=> published_reading_count
            OR NOT max_aqi <=> published_max_aqi
            OR abs(mean_aqi - published_mean_aqi) > {_SUMMATION_TOLERANCE}"""
        return (
            _summarize_hours(_group_by_hour(readings))
            .join(
                self.published.result().withColumnsRenamed(column_renames),
                _HOUR_KEY,
                "left",
            )
            .filter(mismatch_sql)
        )

    def _closed(self, readings: DataFrame) -> DataFrame:
        first_open_hour = self.clock.read().agg(F.max("hour_no")).first()[0]
        return readings.filter(epoch_hour("datetime") < F.lit(first_open_hour))


def closed_hours(
    inserts: DataFrame,
    scale: Scale,
    folder: str,
    delay: timedelta = DEFAULT_WATERMARK_DELAY,
) -> ClosedHoursJob:
    """Append ``mean_aqi``, ``max_aqi`` and ``category`` per location as each hour closes.

    On-time inserts are deduplicated by location and time, keeping the highest ``reading_id``.
    Inserts whose event time is null or after their insertion time are ignored. An on-time insert
    delivered after its hour has closed is dropped and counted in the run's metrics.
    """
    spark = inserts.sparkSession
    valid_df = inserts.filter(_VALID_EVENT_TIME_SQL)
    is_on_time = F.col("inserted_at") < hour_start(epoch_hour("datetime") + 1) + F.lit(
        delay
    )
    late_table = Table(
        spark,
        f"{folder}/late/rows",
        READINGS_SCHEMA,
        ("reading_id",),
        partition_by_day("inserted_at"),
    )
    watermark_table = Table(
        spark, f"{folder}/late/clock", {"hour_no": "int"}, ("hour_no",), "hour_no"
    )

    def merge_batch(batch: DataFrame) -> None:
        first_open_hour = epoch_hour(F.max("datetime") - F.lit(delay)).alias("hour_no")
        run_concurrently(
            spark,
            lambda: late_table.insert_absent(
                batch.filter(~is_on_time).dropDuplicates(["reading_id"])
            ),
            lambda: watermark_table.insert_absent(
                batch.filter(is_on_time).agg(first_open_hour).dropna()
            ),
        )

    return ClosedHoursJob(
        ParquetSinkJob(
            _aggregate_hourly_stream(valid_df.filter(is_on_time), scale, delay),
            f"{folder}/hours",
        ),
        StreamJob(valid_df, merge_batch, late_table, f"{folder}/late"),
        watermark_table,
        scale,
    )


def _aggregate_hourly_stream(
    on_time_df: DataFrame, scale: Scale, delay: timedelta
) -> DataFrame:
    """Compute hourly AQI with two chained streaming aggregations.

    The first keeps one AQI value per reading in the open hours. It is keyed by location and time,
    which avoids skew from busy locations, and duplicates do not change its state.
    """
    readings = (
        with_aqi(on_time_df, scale)
        .select(*KEY, "reading_id", "aqi", to_event_time(F.col("datetime")).alias("at"))
        .withWatermark("at", f"{delay.total_seconds()} seconds")
        .groupBy(F.window("at", "1 hour"), *KEY)
        .agg(F.max_by("aqi", "reading_id").alias("aqi"))
    )
    return _summarize_hours(readings.groupBy("window", "location_id")).select(
        "location_id",
        to_wall_clock(F.col("window.start")).alias("hour_start"),
        *_SUMMARY_COLUMNS,
    )


def _group_by_hour(readings: DataFrame) -> GroupedData:
    return readings.groupBy(
        "location_id", hour_start(epoch_hour("datetime")).alias("hour_start")
    )


def _summarize_hours(hourly_groups: GroupedData) -> DataFrame:
    return hourly_groups.agg(
        F.count("*").alias("reading_count"),
        F.avg("aqi").alias("mean_aqi"),
        F.max("aqi").alias("max_aqi"),
    ).withColumn("category", _mean_aqi_category())


def _mean_aqi_category() -> Column:
    return category(round_mean(F.col("mean_aqi")))
