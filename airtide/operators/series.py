"""Skew-resistant window operations over each location's time series.

A window partitioned by location alone would send all of a high-volume location's rows to one task.
Instead, every series is split into blocks (see :mod:`airtide.operators.blocks`), and each operator
follows the same three steps:

1. aggregate every block to a fixed-size summary;
2. run a window over each location's summaries to build *overlap rows* (marked by ``_lead_in``),
   which carry the state of all preceding blocks;
3. run the main window per block, over its overlap rows followed by its own rows.

Steps 1 and 3 reuse the same shuffle, so the input is scanned and prepared only once.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtide.operators.blocks import BLOCK, with_block_id

_BLOCKS_WINDOW = "PARTITION BY location_id ORDER BY _block"
_PRECEDING_BLOCKS_WINDOW = (
    f"{_BLOCKS_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
)
_ALL_BLOCKS_WINDOW = (
    f"{_BLOCKS_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
)
_SERIES_POSITION_EXPRS = (
    f"coalesce(sum(_size) OVER ({_PRECEDING_BLOCKS_WINDOW}), 0) AS _before",
    f"sum(_size) OVER ({_ALL_BLOCKS_WINDOW}) AS _length",
)


def with_lags(
    df: DataFrame, column: str, num_lags: int, among: Column | None = None
) -> DataFrame:
    """Add row-based lag columns ``<column>_lag_1`` through ``<column>_lag_<num_lags>``.

    Also adds a one-based ``position`` and ``series_length``. Columns that a query does not read are
    pruned and cost nothing. If ``among`` is given, rows are filtered by it before lags are
    computed. Datetimes must be unique within a location.
    """
    partitioned = _repartition_by_block(df, among=among)
    desc_window = "PARTITION BY location_id, _block ORDER BY datetime DESC"
    tail_sql = (
        f"collect_list(struct(_age, `{column}`)) FILTER (WHERE _age <= {num_lags})"
    )
    ranked = partitioned.selectExpr("*", f"row_number() OVER ({desc_window}) AS _age")
    summaries = _aggregate_blocks(
        ranked, {"_size": "count(*)", "_tail": f"sort_array({tail_sql}).`{column}`"}
    )
    # No block is empty, so the last `num_lags` values lie within the last `num_lags` blocks.
    prev_tails_sql = f"collect_list(_tail) OVER ({_BLOCKS_WINDOW} ROWS BETWEEN {num_lags} PRECEDING AND 1 PRECEDING)"
    overlap_rows = (
        summaries.selectExpr(
            f"* EXCEPT (_age, _size, _tail, `{column}`)",
            *_SERIES_POSITION_EXPRS,
            f"slice(flatten(reverse({prev_tails_sql})), 1, {num_lags}) AS _earlier",
        )
        .repartition(*BLOCK)
        .selectExpr("*", f"explode(sequence(0, {num_lags - 1})) AS _lead_in")
        .selectExpr("* EXCEPT (_earlier)", f"get(_earlier, _lead_in) AS `{column}`")
    )
    window = _within_block_window()
    running_window = f"{window} ROWS UNBOUNDED PRECEDING"
    lagged = _prepend_overlap_rows(overlap_rows, partitioned).selectExpr(
        "*",
        f"first(_before) OVER ({running_window}) + row_number() OVER ({window}) - {num_lags} AS position",
        f"first(_length) OVER ({running_window}) AS series_length",
        *(
            f"lag(`{column}`, {k}) OVER ({window}) AS `{column}_lag_{k}`"
            for k in range(1, num_lags + 1)
        ),
    )
    return _drop_overlap_rows(lagged, "_before", "_length")


def with_position(df: DataFrame, tie_breaker: str) -> DataFrame:
    """Add a one-based ``position`` and ``series_length``, allowing duplicate datetimes."""
    partitioned = _repartition_by_block(df, tie_breaker)
    overlap_rows = (
        _aggregate_blocks(partitioned, {"_size": "count(*)"})
        .selectExpr("* EXCEPT (_size)", "0 AS _lead_in", *_SERIES_POSITION_EXPRS)
        .repartition(*BLOCK)
    )
    running_window = f"{_within_block_window(tie_breaker)} ROWS UNBOUNDED PRECEDING"
    numbered = _prepend_overlap_rows(overlap_rows, partitioned).selectExpr(
        "*",
        f"first(_before) OVER ({running_window}) + count(*) OVER ({running_window}) - 1 AS position",
        f"first(_length) OVER ({running_window}) AS series_length",
    )
    return _drop_overlap_rows(numbered, "_before", "_length")


def filter_by_run_length(
    df: DataFrame, column: str, min_length: int, eligible: Column
) -> DataFrame:
    """Keep ``eligible`` rows where ``column`` has been non-null for at least ``min_length`` rows.

    Adds ``<column>_lag_1``, the previous row's value. Datetimes must be unique within a
    location.
    """
    partitioned = _repartition_by_block(df)
    asc_window = "PARTITION BY location_id, _block ORDER BY datetime"
    summaries = _aggregate_blocks(
        partitioned.selectExpr("*", f"row_number() OVER ({asc_window}) AS _row"),
        {
            "_size": "count(*)",
            "_break": f"max(_row) FILTER (WHERE `{column}` IS NULL)",
            "_last": f"max_by(`{column}`, _row)",
        },
    )
    # `_break` is the row number of the latest null relative to the start of the block, so it is
    # zero or negative in an overlap row.
    overlap_rows = (
        summaries.selectExpr(
            "*", f"coalesce(sum(_size) OVER ({_PRECEDING_BLOCKS_WINDOW}), 0) AS _before"
        )
        .selectExpr(
            f"* EXCEPT (_row, _size, _break, _last, _before, `{column}`)",
            "0 AS _lead_in",
            f"coalesce(max(_before + _break) OVER ({_PRECEDING_BLOCKS_WINDOW}), 0) - _before AS _break",
            f"lag(_last) OVER ({_BLOCKS_WINDOW}) AS `{column}`",
        )
        .repartition(*BLOCK)
    )
    window = _within_block_window()
    null_position = f"coalesce(_break, IF(`{column}` IS NULL, _row, NULL))"
    run_lengths = (
        _prepend_overlap_rows(overlap_rows, partitioned)
        .selectExpr(
            "*",
            f"row_number() OVER ({window}) - 1 AS _row",
            f"lag(`{column}`) OVER ({window}) AS `{column}_lag_1`",
        )
        .selectExpr(
            "*",
            f"_row - max({null_position}) OVER ({window} ROWS UNBOUNDED PRECEDING) AS _run",
        )
    )
    return _drop_overlap_rows(
        run_lengths.filter(eligible & (F.col("_run") >= min_length)),
        "_row",
        "_break",
        "_run",
    )


def forward_fill(
    df: DataFrame, columns: Sequence[str], tie_breaker: str | None = None
) -> DataFrame:
    """Fill each null with the location's last non-null value, if any, regardless of its age.

    ``tie_breaker`` names the column that orders rows with the same datetime.
    """
    partitioned = _repartition_by_block(df, tie_breaker)
    sort_key = f"struct(datetime, `{tie_breaker}`)" if tie_breaker else "datetime"
    last_non_null = {
        c: f"max_by(`{c}`, IF(`{c}` IS NULL, NULL, {sort_key}))" for c in columns
    }
    overlap_rows = (
        _aggregate_blocks(partitioned, last_non_null)
        .withColumns(
            {
                c: F.expr(f"last(`{c}`, true) OVER ({_PRECEDING_BLOCKS_WINDOW})")
                for c in columns
            }
        )
        .withColumn("_lead_in", F.lit(0))
        .repartition(*BLOCK)
    )
    running_window = f"{_within_block_window(tie_breaker)} ROWS UNBOUNDED PRECEDING"
    filled = _prepend_overlap_rows(overlap_rows, partitioned).withColumns(
        {c: F.expr(f"last(`{c}`, true) OVER ({running_window})") for c in columns}
    )
    return _drop_overlap_rows(filled)


def _repartition_by_block(
    df: DataFrame, tie_breaker: str | None = None, among: Column | None = None
) -> DataFrame:
    blocks_df = with_block_id(df, tie_breaker)
    return (blocks_df if among is None else blocks_df.filter(among)).repartition(*BLOCK)


def _aggregate_blocks(df: DataFrame, aggregates: dict[str, str]) -> DataFrame:
    """Compute the named SQL ``aggregates`` per block, with an arbitrary value for other columns.

    Passing the other columns through makes Spark prune the same columns here as for the block's own
    rows, which allows it to reuse their shuffle exchange.
    """
    passthrough = {name: f"first(`{name}`)" for name in df.columns if name not in BLOCK}
    agg_exprs = (
        F.expr(sql).alias(name) for name, sql in (passthrough | aggregates).items()
    )
    return df.groupBy(*BLOCK).agg(*agg_exprs)


def _within_block_window(tie_breaker: str | None = None) -> str:
    """Return a block's window spec: overlap rows by descending ``_lead_in``, then its own rows."""
    sort_key = f"datetime, `{tie_breaker}`" if tie_breaker else "datetime"
    return f"PARTITION BY location_id, _block ORDER BY _lead_in DESC NULLS LAST, {sort_key}"


def _prepend_overlap_rows(overlap_rows: DataFrame, df: DataFrame) -> DataFrame:
    return df.unionByName(overlap_rows, allowMissingColumns=True)


def _drop_overlap_rows(df: DataFrame, *temp_columns: str) -> DataFrame:
    return df.filter("_lead_in IS NULL").drop("_lead_in", "_block", *temp_columns)
