"""Impute missing values instead of dropping their rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtide.functions.numbers import null_count
from airtide.operators.series import forward_fill
from airtide.schema import KEY, MEASURES, POLLUTANTS


def compute_column_means(df: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Return each column's mean, omitting all-null columns. A constant column's mean is exact."""
    clamped_means = (
        f"least(greatest(avg(`{c}`), min(`{c}`)), max(`{c}`)) AS `{c}`" for c in columns
    )
    means = df.selectExpr(*clamped_means).first()
    return {name: mean for name, mean in means.asDict().items() if mean is not None}


def fill_nulls(df: DataFrame, fill_values: dict[str, float]) -> DataFrame:
    """Replace nulls in each column of ``fill_values`` with the corresponding value."""
    return df.withColumns(
        {c: F.coalesce(c, F.lit(value)) for c, value in fill_values.items()}
    )


def forward_fill_across_columns(
    columns: Sequence[str], otherwise: str = "0D"
) -> dict[str, Column]:
    """Return expressions that fill each column's nulls from the nearest non-null column to its left.

    ``otherwise`` is the SQL expression to fall back on if there is none.
    """
    coalesce_args, fill_exprs = [otherwise], {}
    for name in columns:
        coalesce_args.insert(0, f"`{name}`")
        fill_exprs[name] = F.expr(f"coalesce({', '.join(coalesce_args)})")
    return fill_exprs


def impute_readings(readings: DataFrame) -> DataFrame:
    """Impute pollutants with their mean over all locations and forward-fill the other measures.

    ``mean_filled`` and ``forward_filled`` count the values imputed by each method per row.
    """
    means = compute_column_means(readings, POLLUTANTS)
    other_measures = [name for name in MEASURES if name not in POLLUTANTS]
    with_null_counts = readings.select(
        *KEY,
        *MEASURES,
        null_count(means).alias("mean_filled"),
        null_count(other_measures).alias("_nulls"),
    )
    return fill_nulls(forward_fill(with_null_counts, other_measures), means).select(
        *KEY,
        "mean_filled",
        (F.col("_nulls") - null_count(other_measures)).alias("forward_filled"),
        *MEASURES,
    )
