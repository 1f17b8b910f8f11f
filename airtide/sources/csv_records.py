"""Parse standard CSV files, whose quoted fields may contain commas, quotes and line breaks.

Spark's CSV reader uses one header for all files, and reads each multiline file in a single task.
This module reads files as lines, in any number of chunks (input splits). A chunk may start inside
or outside quotes, so record boundaries are computed for both start states. The small per-chunk
summaries of a file are then combined to resolve each chunk's actual start state.

As in pandas, a quote opens a field only at the field's start, and is escaped by doubling within it.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airtide.operators.keys import lookup_join
from airtide.session import stage

# A multiline record larger than this is treated as having an unclosed quote.
MAX_RECORD_BYTES = 16 << 20

_QUOTED = r'"((?:[^"]++|"")*+)'
_FIELD = rf'(?:{_QUOTED}"|(?!"))([^,]*+),'
_ENDS_INSIDE = rf"\A(?:{_FIELD})*+{_QUOTED}\z"

_PIECE = ["file_id", "first_byte"]
_LINES = "PARTITION BY file_id, first_byte ORDER BY line_id"
_PIECES = "PARTITION BY file_id ORDER BY first_byte"


def fields(text: Column) -> Column:
    """Split a record into fields and unquote them. Return null if a quote is unclosed."""
    quoted_parts, unquoted_parts = (
        F.regexp_extract_all(F.concat(text, F.lit(",")), F.lit(_FIELD), group)
        for group in (1, 2)
    )
    values = F.zip_with(
        quoted_parts,
        unquoted_parts,
        lambda quoted, rest: F.concat(F.replace(quoted, F.lit('""'), F.lit('"')), rest),
    )
    return F.when(~text.contains('"'), F.split(text, ",")).when(
        ~text.rlike(_ENDS_INSIDE), values
    )


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read every non-blank record of all files under a folder into ``line_text``.

    ``line_id`` increases within the file at ``path``. ``file_order`` sorts files by modification
    time, then by path, and a modified file gets a new ``file_id``. Lines end in LF or CRLF. Lines
    affected by an unclosed quote are returned as separate records.
    """
    lines = stage(_with_quote_states(_read_numbered_lines(spark, folder)))
    resolved_lines = lookup_join(
        lines, stage(_resolve_chunk_start_states(lines)), _PIECE, "line_id"
    ).selectExpr(
        *("file_id", "file_order", "line_id", "line_text"),
        "IF(starts_inside, from_inside, from_outside) AS is_open",
        "coalesce(IF(starts_inside, record_from_inside, record_from_outside), carried) AS record",
    )
    is_single_line = F.expr("record = line_id AND NOT is_open")
    multiline_records = _merge_multiline_records(resolved_lines.where(~is_single_line))
    return (
        resolved_lines.where(is_single_line)
        .select(*multiline_records.columns)
        .unionByName(multiline_records)
        .withColumn("line_text", F.regexp_replace("line_text", r"\r\z", ""))
        .withColumn("path", F.col("file_order.file_path"))
        .where("trim(line_text) != ''")
    )


def _read_numbered_lines(spark: SparkSession, folder: str) -> DataFrame:
    file_order = F.struct("_metadata.file_modification_time", "_metadata.file_path")
    lines = spark.read.text(folder, lineSep="\n", recursiveFileLookup=True).select(
        F.xxhash64(file_order, "_metadata.file_size").alias("file_id"),
        file_order.alias("file_order"),
        F.col("value").alias("line_text"),
        F.col("_metadata.file_block_start").alias("first_byte"),
        F.monotonically_increasing_id().alias("line_id"),
    )
    # A chunk has no more lines than bytes, so these IDs also increase across chunks.
    return lines.withColumn(
        "line_id", F.expr(f"first_byte + row_number() OVER ({_LINES})")
    )


def _with_quote_states(lines: DataFrame) -> DataFrame:
    """Add whether each line ends inside quotes and where its record starts, per chunk start state.

    The record start is null if the record began in an earlier chunk.
    """
    text = F.col("line_text")
    has_quote = F.col("line_text").contains('"')
    transitions = {
        "from_outside": has_quote & text.rlike(_ENDS_INSIDE),
        "from_inside": ~has_quote | F.concat(F.lit('"'), text).rlike(_ENDS_INSIDE),
    }
    lines = _compose_transitions(lines.withColumns(transitions), _LINES)
    for state, initial_value in (("from_outside", "false"), ("from_inside", "true")):
        is_continuation = f"lag({state}, 1, {initial_value}) OVER ({_LINES})"
        lines = lines.withColumn(
            f"record_{state}", F.expr(f"IF({is_continuation}, NULL, line_id)")
        )
    record_starts = {
        f"record_{state}": F.expr(f"max(record_{state}) OVER ({_LINES})")
        for state in transitions
    }
    return lines.withColumns(record_starts)


def _compose_transitions(transitions: DataFrame, window: str) -> DataFrame:
    """Compose per-row quote state transitions into cumulative transitions over ``window``.

    A transition preserves the state, toggles it or resets it to a fixed value. Only the last reset
    and the toggles after it affect the result.
    """
    toggle_parity = (
        f"count_if(from_outside AND NOT from_inside) OVER ({window}) % 2 = 1"
    )
    last_reset = (
        "last(IF(from_outside = from_inside, from_inside != swapped, NULL), true)"
    )
    return (
        transitions.withColumn("swapped", F.expr(toggle_parity))
        .withColumn("fixed", F.expr(f"{last_reset} OVER ({window})"))
        .withColumn("from_outside", F.expr("coalesce(fixed, false) != swapped"))
        .withColumn("from_inside", F.expr("coalesce(fixed, true) != swapped"))
        .drop("swapped", "fixed")
    )


def _resolve_chunk_start_states(lines: DataFrame) -> DataFrame:
    """Return whether each chunk ``starts_inside`` quotes, and the record ``carried`` into it."""
    state_columns = (
        "from_outside",
        "from_inside",
        "record_from_outside",
        "record_from_inside",
    )
    end_states = lines.groupBy(*_PIECE).agg(
        *(F.max_by(c, "line_id").alias(c) for c in state_columns)
    )
    last_record = "max(IF(starts_inside, record_from_inside, record_from_outside))"
    preceding_window = f"{_PIECES} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return (
        _compose_transitions(end_states, _PIECES)
        .withColumn(
            "starts_inside", F.expr(f"lag(from_outside, 1, false) OVER ({_PIECES})")
        )
        .selectExpr(
            *_PIECE,
            "starts_inside",
            f"{last_record} OVER ({preceding_window}) AS carried",
        )
    )


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge the lines of each multiline record whose quotes close within the size limit."""
    record_key = ["file_id", "record"]
    is_valid = f"bool_or(NOT is_open) AND sum(octet_length(line_text) + 1) <= {MAX_RECORD_BYTES}"
    record_validity = lines.groupBy(*record_key).agg(F.expr(is_valid).alias("is_sound"))
    sorted_texts = "sort_array(collect_list(struct(line_id, line_text))).line_text"
    return (
        lines.join(record_validity, record_key)
        .groupBy(
            "file_id",
            "file_order",
            F.expr("IF(is_sound, record, line_id) AS first_line"),
        )
        .agg(F.array_join(F.expr(sorted_texts), "\n").alias("line_text"))
        .withColumnRenamed("first_line", "line_id")
    )
