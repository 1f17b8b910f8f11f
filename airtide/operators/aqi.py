"""Per-row Air Quality Index computed with native expressions: no joins, shuffles or Python UDFs.

Bands are closed intervals with gaps between them. A concentration in a gap or above the top band
has no sub-index and is excluded from the maximum, unless ``close_gaps`` is set. Only scales too
large to compile into expressions fall back to a join, in :mod:`airtide.operators.breakpoints`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtide.functions.categories import category
from airtide.functions.scale import BandTable, Pollutant, Scale, pollutant_name
from airtide.operators.breakpoints import compute_sub_indices_by_join, with_sub_indices
from airtide.operators.columns import without_whole_stage_codegen
from airtide.schema import KEY


def with_aqi(df: DataFrame, scale: Scale, close_gaps: bool = False) -> DataFrame:
    """Add ``aqi``, the largest sub-index to one decimal, and its ``pollutant_rank`` in the scale.

    Both are null if the row has no sub-index. With ``close_gaps``, a concentration outside every
    band takes the upper index of the nearest band below it.
    """
    if isinstance(scale, BandTable):
        temp_cols = [f"_{axis.measure}_index" for axis in scale.axes]
        df = with_sub_indices(df, scale, temp_cols, close_gaps)
        sub_indices = temp_cols
    else:
        gap_fallback = (
            (lambda band: f"{band.i_hi!r}D") if close_gaps else (lambda band: "NULL")
        )
        temp_cols = []
        sub_indices = [F.expr(p.by_band(p.sub_index, gap_fallback)) for p in scale]
    max_sub_index = F.greatest(*sub_indices)
    dominant_rank = (F.array_position(F.array(*sub_indices), max_sub_index) - 1).cast(
        "int"
    )
    aqi_cols = {
        "aqi": without_whole_stage_codegen(F.bround(max_sub_index, 1)),
        "pollutant_rank": without_whole_stage_codegen(dominant_rank),
    }
    return df.withColumns(aqi_cols).drop(*temp_cols)


def with_aqi_labels(df: DataFrame) -> DataFrame:
    """Add ``dominant_pollutant`` and ``category`` to the result of :func:`with_aqi`."""
    return df.withColumns(
        {
            "dominant_pollutant": pollutant_name(F.col("pollutant_rank")),
            "category": category(F.col("aqi")),
        }
    )


def compute_sub_indices(readings: DataFrame, scale: Scale) -> DataFrame:
    """Return one row per reading and pollutant with its concentration, band and sub-index.

    ``status`` is ``in_band``, or the reason no band matched: ``missing``, ``below`` or ``above``
    all bands, or in a ``gap`` between two.
    """
    if isinstance(scale, BandTable):
        return compute_sub_indices_by_join(readings, scale)
    lookups = without_whole_stage_codegen(
        F.array(*(_look_up(pollutant) for pollutant in scale))
    )
    return readings.withColumn("_lookups", lookups).select(
        *KEY, F.inline_outer("_lookups")
    )


def _look_up(pollutant: Pollutant) -> Column:
    status = pollutant.by_band(
        inside=lambda band: "'in_band'",
        past=lambda band: "'above'" if band == pollutant.bands[-1] else "'gap'",
        below="'below'",
    )
    return F.expr(f"""struct(
        '{pollutant.name}' AS pollutant,
        {pollutant.concentration} AS concentration,
        coalesce({status}, 'missing') AS status,
        {pollutant.by_band(lambda band: f"{band.band_id}L")} AS band_id,
        {pollutant.by_band(pollutant.sub_index)} AS sub_index
    )""")
