"""Wall-clock arithmetic on ``timestamp_ntz`` columns.

``date_trunc``, ``date_format`` and ``timestampdiff`` first convert to the session time zone,
which shifts timestamps in a daylight-saving gap. These helpers are independent of that time zone.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Supported timestamp formats: yyyy-MM-ddTHH:mm in feeds, yyyy-MM-dd HH:mm:ss in CSV files.
FEED_TIME_PATTERN = r"\d{4}-\d\d-\d\dT\d\d:\d\d"
CSV_TIME_PATTERN = r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d"

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def parse_time(text: Column, *patterns: str) -> Column:
    """Parse ``text`` as a timestamp; return null if it is invalid or matches no regex pattern."""
    return F.when(
        text.rlike(rf"\A(?:{'|'.join(patterns)})\z"), text.try_cast("timestamp_ntz")
    )


def time_literal(timestamp: datetime) -> Column:
    """Convert a Python datetime to a ``timestamp_ntz`` literal."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def format_to_minute(timestamp: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm``."""
    return F.substring(timestamp.cast("string"), 1, len("yyyy-MM-dd HH:mm"))


def format_to_second(timestamp: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``."""
    return F.substring(timestamp.cast("string"), 1, len("yyyy-MM-dd HH:mm:ss"))


def epoch_hour(timestamp: Column | str) -> Column:
    """Convert a timestamp to hours since the Unix epoch, rounded down."""
    return F.unix_date(F.to_date(timestamp)) * 24 + F.hour(timestamp)


def hour_start(hours_since_epoch: Column | str) -> Column:
    """Return the start timestamp of an epoch hour."""
    return add_hours(F.expr(_EPOCH), hours_since_epoch)


def add_hours(timestamp: Column, hours: Column | str) -> Column:
    """Add a whole number of hours to a timestamp."""
    return timestamp + F.make_dt_interval(F.lit(0), hours)


def to_event_time(timestamp: Column) -> Column:
    """Interpret a ``timestamp_ntz`` as a UTC ``timestamp``, the type that watermarks require."""
    return F.timestamp_seconds((timestamp - F.expr(_EPOCH)).cast("decimal(18, 6)"))


def to_wall_clock(event_time: Column) -> Column:
    """Convert an event time back to ``timestamp_ntz``; the inverse of :func:`to_event_time`."""
    return F.expr(_EPOCH) + F.unix_micros(event_time) * F.expr("INTERVAL 1 MICROSECOND")


def month_start(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's month."""
    return F.trunc(F.to_date(timestamp), "month")


def calendar_features(timestamp: Column | str) -> dict[str, Column]:
    """Extract ``hour`` (0-23), ``day`` of the month and ``month`` (1-12)."""
    return {
        "hour": F.hour(timestamp),
        "day": F.dayofmonth(timestamp),
        "month": F.month(timestamp),
    }


def week_features(timestamp: Column | str) -> dict[str, Column]:
    """Extract ``dow`` (Monday is 0) and ``is_weekend`` (1 on Saturday and Sunday, else 0)."""
    return {
        "dow": F.weekday(timestamp),
        "is_weekend": (F.weekday(timestamp) >= 5).cast("int"),
    }
