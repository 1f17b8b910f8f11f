"""Helpers for wide DataFrames and expensive expressions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_column_no_pushdown(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column and prevent pushdown of later filters on it.

    Pushing a filter below a projection inlines the projected expression at every use. The filter
    cannot be pushed below a generator, so exploding a one-element array ensures one evaluation.
    """
    return df.withColumn(name, F.explode(F.array(expr)))


def without_whole_stage_codegen(expr: Column) -> Column:
    """Return an equivalent expression that excludes its projection from whole-stage codegen.

    Spark fuses a stage into one Java method, and the JVM does not JIT-compile methods over 8,000
    bytes, which makes a long expression several times slower. A projection that contains a lambda
    is not fused; it is compiled as many small methods instead.
    """
    return F.greatest(expr, F.expr("transform(array(NULL), nothing -> nothing)[0]"))


def summarize_columns(
    df: DataFrame, columns: Sequence[str], label_column: str, *aggregates: Column
) -> DataFrame:
    """Return one row per column, with its name in ``label_column`` and aggregates of its ``value``.

    All columns share one scan. An empty input still yields a row per column, with null aggregates.
    """
    columns_sql = ", ".join(f"`{name}`" for name in columns)
    summaries = (
        df.selectExpr("*", f"posexplode(array({columns_sql})) AS (_column, value)")
        .groupBy("_column")
        .agg(*aggregates)
    )
    labels = df.sparkSession.range(0, 1, 1, 1).select(
        F.posexplode(F.lit(list(columns))).alias("_column", label_column)
    )
    return labels.join(F.broadcast(summaries), "_column", "left").drop("_column")
