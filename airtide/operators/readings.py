"""Clean and deduplicate the insert log into *current readings*: one row per location and time."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtide.functions.numbers import (
    all_finite,
    finite_or_null,
    finite_or_null_columns,
    parse_number,
)
from airtide.functions.scale import Scale
from airtide.operators.aqi import with_aqi
from airtide.operators.keys import first_row_per_key, salted_join
from airtide.schema import KEY, MEASURES


def clean_inserts(inserts: DataFrame) -> DataFrame:
    """Drop inserts without a datetime and convert measures to finite doubles or null."""
    valid_inserts = cast_measures(inserts).filter("datetime IS NOT NULL")
    return valid_inserts.withColumns(finite_or_null_columns(MEASURES))


def first_inserts(inserts: DataFrame) -> DataFrame:
    """Return the original insert (lowest ``reading_id``) for each location and datetime."""
    return first_row_per_key(clean_inserts(inserts), KEY, [F.asc("reading_id")])


def current_readings(inserts: DataFrame, scale: Scale | None = None) -> DataFrame:
    """Return the latest insert (highest ``reading_id``) for each location and datetime.

    Inserts without a datetime are dropped and non-finite measures become null. If ``scale`` is
    given, :func:`add_aqi_and_completeness` is applied before the shuffle, so a query that only
    needs the AQI shuffles one value per reading instead of twenty.
    """
    valid_inserts = inserts.filter(F.col("datetime").isNotNull())
    if scale is not None:
        valid_inserts = add_aqi_and_completeness(valid_inserts, scale)
    return first_row_per_key(valid_inserts, KEY, [F.desc("reading_id")]).withColumns(
        finite_or_null_columns(MEASURES)
    )


def add_aqi_and_completeness(readings: DataFrame, scale: Scale) -> DataFrame:
    """Add ``aqi``, ``pollutant_rank`` and ``complete``, which is true if no measure is missing.

    Measures absent from the source are added as null columns. An existing ``aqi`` column is kept
    rather than recomputed.
    """
    readings = cast_measures(readings)
    if "aqi" in readings.columns:
        readings = readings.withColumn("aqi", finite_or_null("aqi"))
    else:
        readings = with_aqi(readings, scale)
    return readings.withColumn("complete", all_finite(MEASURES))


def cast_measures(readings: DataFrame) -> DataFrame:
    """Cast all measures to double. Missing columns and non-numeric strings become null."""
    dtypes = dict(readings.dtypes)

    def cast_to_double(name: str) -> Column:
        value = F.col(name) if name in dtypes else F.lit(None)
        return (
            parse_number(value)
            if dtypes.get(name) == "string"
            else value.cast("double")
        )

    return readings.withColumns(
        {m: cast_to_double(m) for m in MEASURES if dtypes.get(m) != "double"}
    )


def allow_absent_measures(readings: DataFrame) -> DataFrame:
    """Recompute ``complete``, ignoring measures that the reading's location never reports.

    Adds ``absent_measures``, the number of such measures. Locations that never report PM10 or never
    report PM2.5 are dropped, since their AQI would not be meaningful.
    """
    bits = {name: 1 << i for i, name in enumerate(MEASURES)}
    present_mask = F.expr(
        " + ".join(f"IF({name} IS NULL, 0, {bit})" for name, bit in bits.items())
    )
    location_masks = readings.groupBy("location_id").agg(
        F.bit_or(present_mask).alias("_reported")
    )
    particulate_mask = bits["pm10"] | bits["pm2_5"]
    valid_locations = location_masks.filter(
        f"_reported & {particulate_mask} = {particulate_mask}"
    )
    return (
        salted_join(readings, valid_locations, ["location_id"], "datetime")
        .withColumn("complete", present_mask == F.col("_reported"))
        .withColumn("absent_measures", len(MEASURES) - F.bit_count("_reported"))
        .drop("_reported")
    )


def with_fallback(preferred: DataFrame, fallback: DataFrame) -> DataFrame:
    """Union ``preferred`` with the ``fallback`` rows for locations missing from ``preferred``."""
    preferred_locations = preferred.select("location_id").distinct()
    fallback_only = salted_join(
        fallback, preferred_locations, ["location_id"], "datetime", "left_anti"
    )
    return preferred.unionByName(fallback_only, allowMissingColumns=True)
