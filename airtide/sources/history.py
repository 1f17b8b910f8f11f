"""Parse raw CSV history files, whose headers vary and whose lines may be malformed.

The input has one row per line: ``line_id`` (increasing within a file), ``file_id``,
``location_id`` and ``line_text``. A file's first line is its header; columns are matched by name,
using the first occurrence of a duplicate name. Fields are comma-separated. They are never quoted in
the legacy lines table, but may be in the standard CSV files that :func:`parse_records` handles.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airtide.functions.clock import CSV_TIME_PATTERN, FEED_TIME_PATTERN, parse_time
from airtide.functions.numbers import finite_or_null_columns, parse_number
from airtide.operators.columns import with_column_no_pushdown
from airtide.operators.keys import first_row_per_key, salted_join
from airtide.schema import KEY, MEASURES
from airtide.sources import csv_records

REJECTION_REASONS = ("open_quote", "surplus_fields", "bad_time", "no_location")


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder with :func:`~airtide.sources.csv_records.read_records` and add ``location_id``.

    The ID comes from a ``location_id=<id>`` partition folder in the path, or is null without one.
    """
    location_id = F.regexp_extract("path", r"/location_id=(-?\d+)/", 1).try_cast(
        "bigint"
    )
    return csv_records.read_records(spark, folder).withColumn(
        "location_id", location_id
    )


def classify_lines(lines: DataFrame) -> DataFrame:
    """Classify each unquoted line by validating it against its file's header.

    Adds ``status`` (``header``, ``skipped``, one of :data:`REJECTION_REASONS` or ``accepted``),
    ``datetime``, ``is_short`` (fewer fields than the header) and ``positions``: the field index
    of each measure, or -1 if it is missing from the header.
    """
    return _validate_lines(lines, lambda text: F.split(text, ",")).selectExpr(
        *lines.columns,
        "datetime",
        "positions",
        "size(_fields) < _width AS is_short",
        "status",
    )


def parse_records(lines: DataFrame) -> DataFrame:
    """Parse the non-header records from :func:`read_lines` using each file's own header.

    Adds ``status`` (``accepted`` or the first match in :data:`REJECTION_REASONS`), and ``others``,
    which maps unknown column names to their raw text. ``datetime`` and the measures are null
    unless the record is accepted. A ``location_id`` column overrides the file's location.
    """
    extra_fields = "map_from_arrays(_other_names, transform(_other_positions, p -> get(_fields, p)))"
    location_id = "coalesce(try_cast(others['location_id'] AS bigint), location_id)"
    status = "IF(status = 'accepted' AND location_id IS NULL, 'no_location', status)"
    is_accepted = F.col("status") == "accepted"
    numbers = F.transform(
        "positions", lambda position: parse_number(F.get("_fields", position))
    )
    return (
        _validate_lines(lines, csv_records.fields)
        .filter("status NOT IN ('header', 'skipped')")
        .withColumn("others", F.expr(extra_fields))
        .withColumn("location_id", F.expr(location_id))
        .withColumn("status", F.expr(status))
        .withColumn("datetime", F.when(is_accepted, F.col("datetime")))
        .withColumn("numbers", F.when(is_accepted, numbers))
        .selectExpr(
            *lines.columns, "status", "others", "datetime", *_measure_select_exprs()
        )
        .withColumns(finite_or_null_columns(MEASURES))
    )


def with_measure_texts(classified_lines: DataFrame) -> DataFrame:
    """Add ``texts``: the raw field of each measure, or null where the field is missing."""
    split_lines = with_column_no_pushdown(
        classified_lines, "_fields", F.split("line_text", ",")
    )
    return split_lines.selectExpr(
        "* EXCEPT (_fields)", "transform(positions, p -> get(_fields, p)) AS texts"
    )


def is_lost(text: Column) -> Column:
    """Return whether a field is non-blank but does not parse as a finite number."""
    is_finite = F.coalesce(F.abs(parse_number(text)) < float("inf"), F.lit(False))
    return (F.trim(text) != "") & ~is_finite


def history_rows(lines: DataFrame) -> DataFrame:
    """Return the ``line_id`` and measures of the last accepted line per location and datetime."""
    accepted_lines = classify_lines(lines).filter("status = 'accepted'")
    last_lines = first_row_per_key(
        accepted_lines, KEY, [F.desc("line_id"), F.desc("file_id")]
    )
    return (
        with_measure_texts(last_lines)
        .withColumn("numbers", F.transform("texts", parse_number))
        .selectExpr(*KEY, "line_id", *_measure_select_exprs())
        .withColumns(finite_or_null_columns(MEASURES))
    )


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the raw lines that fail validation, with their rejection ``reason``."""
    rejected_lines = classify_lines(lines).filter(
        F.col("status").isin(*REJECTION_REASONS)
    )
    return rejected_lines.selectExpr(*lines.columns, "status AS reason")


def _validate_lines(
    lines: DataFrame, split_fields: Callable[[Column], Column]
) -> DataFrame:
    """Join lines to :func:`_parse_headers` and add ``_fields``, ``datetime`` and ``status``."""
    lines_with_headers = salted_join(
        lines, _parse_headers(lines, split_fields), ["file_id"], "line_id"
    )
    split_lines = with_column_no_pushdown(
        lines_with_headers, "_fields", split_fields(F.col("line_text"))
    )
    timestamp = parse_time(
        F.expr("trim(get(_fields, _time_position))"),
        CSV_TIME_PATTERN,
        FEED_TIME_PATTERN,
    )
    status = """CASE WHEN line_id = _header_id THEN 'header'
                     WHEN trim(line_text) = '' OR line_text = _header THEN 'skipped'
                     WHEN _fields IS NULL THEN 'open_quote'
                     WHEN size(_fields) > _width THEN 'surplus_fields'
                     WHEN datetime IS NULL THEN 'bad_time'
                     ELSE 'accepted' END"""
    return with_column_no_pushdown(split_lines, "datetime", timestamp).withColumn(
        "status", F.expr(status)
    )


def _parse_headers(
    lines: DataFrame, split_fields: Callable[[Column], Column]
) -> DataFrame:
    header_lines = first_row_per_key(lines, ["file_id"], [F.col("line_id")])
    measure_literals = ", ".join(f"'{name}'" for name in MEASURES)
    position_lambda = "name -> int(array_position(_names, name)) - 1"
    column_names = F.transform(
        split_fields(F.col("line_text")), lambda name: F.trim(name)
    )
    return header_lines.withColumn("_names", column_names).selectExpr(
        "file_id",
        "line_id AS _header_id",
        "line_text AS _header",
        "size(_names) AS _width",
        "int(array_position(_names, 'datetime')) - 1 AS _time_position",
        f"transform(array({measure_literals}), {position_lambda}) AS positions",
        f"array_except(_names, array('datetime', {measure_literals})) AS _other_names",
        f"transform(_other_names, {position_lambda}) AS _other_positions",
    )


def _measure_select_exprs() -> list[str]:
    return [f"get(numbers, {index}) AS {name}" for index, name in enumerate(MEASURES)]
