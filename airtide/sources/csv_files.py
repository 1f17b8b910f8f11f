"""Lossless writing and reading of CSV files with a header."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtide.schema import Schema, to_ddl


def write_csv(df: DataFrame, folder: str, partition_by: Sequence[str] = ()) -> None:
    """Write ``df`` to a new folder of CSV files so that every value round-trips unchanged.

    Timestamps are formatted as ``yyyy-MM-dd HH:mm:ss``, with fractional seconds only if nonzero.
    """
    timestamp_columns = [name for name, dtype in df.dtypes if dtype == "timestamp_ntz"]
    formatted_df = df.withColumns(
        {name: F.col(name).cast("string") for name in timestamp_columns}
    )
    formatted_df.write.partitionBy(*partition_by).csv(folder, header=True)


def read_csv(spark: SparkSession, paths: str | list[str], schema: Schema) -> DataFrame:
    """Read files written by :func:`write_csv`, failing on records that do not match the schema."""
    return spark.read.schema(to_ddl(schema)).csv(paths, header=True, mode="FAILFAST")
