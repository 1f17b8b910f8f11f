"""Lenient number parsing and formatting.

Spark sorts NaN above every number and propagates it through averages, so non-finite values are
replaced with null before any computation.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain cast would also accept '3d', '0x1p3', 'inf' and 'NaN'.
_DECIMAL_PATTERN = r"\A *[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)? *\z"


def finite_or_null(col_name: str) -> Column:
    """Replace NaN and infinite values in the named column with null."""
    return F.expr(f"IF(abs(`{col_name}`) < double('Infinity'), `{col_name}`, NULL)")


def finite_or_null_columns(col_names: Iterable[str]) -> dict[str, Column]:
    """Build a ``withColumns`` mapping that applies :func:`finite_or_null` to each column."""
    return {name: finite_or_null(name) for name in col_names}


def all_finite(col_names: Iterable[str]) -> Column:
    """Check that none of the named columns is null, NaN or infinite."""
    # Zero times a finite number stays zero; any other factor makes the product NaN or null.
    return F.expr(" * ".join(["0D", *(f"`{name}`" for name in col_names)]) + " <=> 0D")


def all_present(col_names: Iterable[str]) -> Column:
    """Check that none of the named columns is null.

    Use this in filters instead of ``dropna``, which builds a single predicate whose optimisation
    time doubles with each derived column.
    """
    return F.expr(" AND ".join(f"`{name}` IS NOT NULL" for name in col_names))


def null_count(col_names: Iterable[str]) -> Column:
    """Count the nulls across the named columns in each row."""
    return F.expr(" + ".join(f"int(`{name}` IS NULL)" for name in col_names) or "0")


def parse_number(text: Column) -> Column:
    """Parse a decimal string as a double, ignoring surrounding spaces; return null if invalid."""
    return F.when(text.rlike(_DECIMAL_PATTERN), text.cast("double"))


def round_mean(mean: Column) -> Column:
    """Round a mean to six decimals so that summation order cannot affect threshold comparisons."""
    return F.round(mean, 6)


def one_decimal_text(value: Column) -> Column:
    """Format a value to one decimal place, rounding half to even; return ``N/A`` for null."""
    return F.when(value.isNull(), "N/A").otherwise(
        F.format_string("%.1f", F.bround(value, 1))
    )
