"""Column names and types shared by every job.

A schema is an ordered mapping of column name to Spark SQL type. All timestamps are
``timestamp_ntz`` in the location's local time and are never converted between time zones.
"""

from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

Schema = Mapping[str, str]

# The hourly variables of the two providers, using the providers' field names.
WEATHER = (
    "temperature_2m",
    "relative_humidity_2m",
    "dew_point_2m",
    "apparent_temperature",
    "precipitation",
    "rain",
    "snowfall",
    "surface_pressure",
    "cloud_cover",
    "windspeed_10m",
    "winddirection_10m",
)
POLLUTANTS = (
    "pm10",
    "pm2_5",
    "carbon_monoxide",
    "nitrogen_dioxide",
    "sulphur_dioxide",
    "ozone",
)
AIR = (*POLLUTANTS, "aerosol_optical_depth", "dust", "uv_index")
MEASURES = (*WEATHER, *AIR)

KEY_TYPES = {"location_id": "bigint", "datetime": "timestamp_ntz"}
KEY = tuple(KEY_TYPES)

# Features of the AQI forecaster, in model order. Particulates are excluded because they nearly
# always determine the AQI of the same hour.
LAG_COUNT = 24
MODEL_MEASURES = tuple(name for name in MEASURES if name not in ("pm10", "pm2_5"))
CALENDAR = ("hour", "day", "month")
LAGS = tuple(f"aqi_lag_{k}" for k in range(1, LAG_COUNT + 1))
FEATURES = (*MODEL_MEASURES, *CALENDAR, *LAGS)

# Weather columns of the observations table, and the features of the PM2.5 models trained on it.
OBSERVED_WEATHER = ("temperature", "humidity", "pressure", "wind_speed")
PM25_FEATURES = (
    *OBSERVED_WEATHER,
    "weather_code",
    *(name for name in POLLUTANTS if name != "pm2_5"),
    *CALENDAR,
    "dow",
    "is_weekend",
)


class SchemaError(ValueError):
    """Raised when a DataFrame's columns or types do not match the target schema."""


def double_fields(names: Iterable[str]) -> dict[str, str]:
    """Return a schema with a double column for each name."""
    return dict.fromkeys(names, "double")


def to_ddl(schema: Schema) -> str:
    """Convert the schema to a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())


def align_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Select the schema's columns in order, adding any missing from ``df`` as nulls."""
    existing_columns = set(df.columns)
    return df.selectExpr(
        *(
            (
                f"`{name}`"
                if name in existing_columns
                else f"CAST(NULL AS {dtype}) AS `{name}`"
            )
            for name, dtype in schema.items()
        )
    )


def create_empty_df(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return align_to_schema(spark.range(1).select(), schema).limit(0)


def from_records(
    spark: SparkSession, records: Iterable[Mapping], schema: Schema
) -> DataFrame:
    """Create a DataFrame from a few records, such as a model's terms. Missing fields are null."""
    aligned_records = [
        {name: record.get(name) for name in schema} for record in records
    ]
    return spark.createDataFrame(pa.Table.from_pylist(aligned_records), to_ddl(schema))


def validate_schema(df: DataFrame, schema: Schema) -> None:
    """Raise :class:`SchemaError` if any schema column is missing or has the wrong type."""
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{name} is {actual_types.get(name, 'absent')}, expected {dtype}"
        for name, dtype in schema.items()
        if actual_types.get(name) != dtype
    ]
    if mismatches:
        raise SchemaError("; ".join(mismatches))
