"""Look up a concentration's band with a range join, for breakpoint tables of any size.

Each band is extended to the start of the next, so a single match identifies a value's band or gap.
A pollutant's range is binned into as many equal-width cells as it has bands, and each band is
assigned to every cell it overlaps. The range join then becomes an equi-join with few candidate
bands per value.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtide.functions.numbers import finite_or_null
from airtide.functions.scale import (
    MAX_BANDS,
    POLLUTANT_NAMES,
    PollutantGrid,
    BandTable,
    Scale,
    read_scale,
)
from airtide.operators.keys import MAX_BROADCAST_ROWS, SALTS
from airtide.schema import KEY
from airtide.session import stage

_INTERPOLATION_SQL = """(_band.i_hi - _band.i_lo) / (_band.c_hi - _band.c_lo) * (_at.value - _band.c_lo)
              + _band.i_lo"""
_IN_BAND_SQL = "_at.value <= _band.c_hi"


def build_scale(breakpoints: DataFrame) -> Scale:
    """Compile a small breakpoint table into a scale, or fall back to :func:`build_band_table`."""
    is_small = len(breakpoints.take(MAX_BANDS + 1)) <= MAX_BANDS
    return read_scale(breakpoints) if is_small else build_band_table(breakpoints)


def build_band_table(breakpoints: DataFrame) -> BandTable:
    """Build a lookup table of bands keyed by pollutant and grid cell. Bands must not overlap."""
    bands = breakpoints.filter(F.col("pollutant").isin(*POLLUTANT_NAMES))
    aggs = (
        F.min("measure_name"),
        F.min("divisor"),
        F.min("c_lo"),
        F.max("c_hi"),
        F.count("*"),
    )
    grids_by_name = {
        row[0]: PollutantGrid(*row)
        for row in bands.groupBy("pollutant").agg(*aggs).collect()
    }
    if missing := [name for name in POLLUTANT_NAMES if name not in grids_by_name]:
        raise ValueError(f"the breakpoint table has no bands for {missing[0]}")
    grids = [grids_by_name[name] for name in POLLUTANT_NAMES]
    start, end = F.col("c_lo"), F.col("reach")
    cell_ranges = (
        F.when(
            F.col("pollutant") == grid.name,
            F.sequence(grid.cell(start), grid.cell(end)),
        )
        for grid in grids
    )
    next_start_sql = (
        "lead(c_lo, 1, double('Infinity')) OVER (PARTITION BY pollutant ORDER BY c_lo)"
    )
    binned_bands = bands.withColumn("reach", F.expr(next_start_sql)).select(
        *("pollutant", "band_id", "c_lo", "c_hi", "i_lo", "i_hi", "reach"),
        F.explode(F.coalesce(*cell_ranges)).alias("cell"),
    )
    # Adjacent bands share one cell, so the row count is at most twice the number of bands.
    return BandTable(grids, stage(binned_bands), sum(2 * grid.cells for grid in grids))


def compute_sub_indices_by_join(readings: DataFrame, table: BandTable) -> DataFrame:
    """Implement :func:`~airtide.operators.aqi.compute_sub_indices` as an unpivot and one join."""
    values = [_concentration(grid).alias(grid.name) for grid in table.axes]
    pollutant = F.col("pollutant")
    value = F.col("value")
    cell = F.coalesce(
        *(F.when(pollutant == grid.name, grid.cell(value)) for grid in table.axes)
    )
    long_df = readings.unpivot([*KEY], values, "pollutant", "value")
    return _join_band(
        long_df.withColumn("_at", _band_lookup_key(pollutant, value, cell)), table
    ).selectExpr(
        *KEY,
        "pollutant",
        "_at.value AS concentration",
        f"""CASE WHEN _at.value IS NULL THEN 'missing' WHEN _band IS NULL THEN 'below'
                 WHEN {_IN_BAND_SQL} THEN 'in_band'
                 WHEN _band.reach < double('Infinity') THEN 'gap' ELSE 'above' END AS status""",
        f"IF({_IN_BAND_SQL}, _band.band_id, NULL) AS band_id",
        f"IF({_IN_BAND_SQL}, {_INTERPOLATION_SQL}, NULL) AS sub_index",
    )


def with_sub_indices(
    readings: DataFrame,
    table: BandTable,
    output_columns: Sequence[str],
    close_gaps: bool,
) -> DataFrame:
    """Add the pollutants' sub-indices as ``output_columns``, using one join per pollutant."""
    sub_index = F.expr(
        f"IF({_IN_BAND_SQL}, {_INTERPOLATION_SQL}, {'_band.i_hi' if close_gaps else 'NULL'})"
    )
    for grid, name in zip(table.axes, output_columns):
        value = _concentration(grid)
        lookup_key = _band_lookup_key(F.lit(grid.name), value, grid.cell(value))
        joined = _join_band(readings.withColumn("_at", lookup_key), table)
        readings = joined.withColumn(name, sub_index).drop("_at", "_band")
    return readings


def _concentration(grid: PollutantGrid) -> Column:
    return finite_or_null(grid.measure) / grid.divisor


def _band_lookup_key(pollutant: Column, value: Column, cell: Column) -> Column:
    return F.struct(
        pollutant.alias("pollutant"), value.alias("value"), cell.alias("cell")
    )


def _join_band(df: DataFrame, table: BandTable) -> DataFrame:
    """Left join the highest ``_band`` that starts at or below the value in lookup key ``_at``.

    Small tables are broadcast. Large ones are salted, since a very common value would cause skew.
    """
    bands = table.bands.select(F.struct("*").alias("_band"))
    join_condition = F.expr("""_at.pollutant = _band.pollutant AND _at.cell = _band.cell
                      AND _band.c_lo <= _at.value AND _at.value < _band.reach""")
    if table.size <= MAX_BROADCAST_ROWS:
        return df.join(F.broadcast(bands), join_condition, "left")
    salted_bands = bands.withColumn(
        "_salt", F.expr(f"explode(sequence(0, {SALTS - 1}))")
    ).hint("merge")
    salted_condition = join_condition & F.expr(
        f"pmod(hash(location_id, datetime), {SALTS}) = _salt"
    )
    return df.join(salted_bands, salted_condition, "left").drop("_salt")
