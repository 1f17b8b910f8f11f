"""Health categories of the Air Quality Index and their display colours."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Inclusive upper AQI bound of each health category; anything above the last is hazardous.
UPPER_BOUNDS = {
    "Good": 50,
    "Moderate": 100,
    "Unhealthy for Sensitive Groups": 150,
    "Unhealthy": 200,
    "Very Unhealthy": 300,
}
HAZARDOUS = "Hazardous"
NO_DATA = "No data"

# Card colours by category, with a fallback for categories missing from a palette.
DEFAULT_PALETTE = {
    "Good": "#2ECC71",
    "Moderate": "#F1C40F",
    "Unhealthy for Sensitive Groups": "#E67E22",
    "Unhealthy": "#E74C3C",
    "Very Unhealthy": "#8E44AD",
    "Hazardous": "#7E0023",
    "No data": "#95A5A6",
}
FALLBACK_COLOR = "#34495E"

# Emoji appended to each category's display label.
EMOJI = {
    "Good": "😊",
    "Moderate": "😐",
    "Unhealthy for Sensitive Groups": "😷",
    "Unhealthy": "😞",
    "Very Unhealthy": "☠️",
    "Hazardous": "💀",
}


def category(aqi: Column) -> Column:
    """Return the health category of an AQI value, or ``No data`` for null and NaN."""
    category_expr = F.when(aqi.isNull() | F.isnan(aqi), NO_DATA)
    for name, bound in UPPER_BOUNDS.items():
        category_expr = category_expr.when(aqi <= bound, name)
    return category_expr.otherwise(HAZARDOUS)


def decorated(name: Column) -> Column:
    """Return the category name followed by its emoji, if it has one."""
    return F.concat_ws(" ", name, _look_up(EMOJI, name))


def color(name: Column, palette: Mapping[str, str] = DEFAULT_PALETTE) -> Column:
    """Return the display colour of a category."""
    return F.coalesce(_look_up(palette, name), F.lit(FALLBACK_COLOR))


def read_palette(colors_df: DataFrame) -> dict[str, str]:
    """Read a palette from a ``(category, color)`` table with at most one row per known category."""
    known_df = colors_df.filter(F.col("category").isin(*DEFAULT_PALETTE))
    return {row.category: row.color for row in known_df.collect()}


def _look_up(mapping: Mapping[str, str], key: Column) -> Column:
    map_expr = F.create_map(
        *(F.lit(text) for entry in mapping.items() for text in entry)
    )
    return F.try_element_at(map_expr.cast("map<string,string>"), key)
