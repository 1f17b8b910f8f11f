"""The service's input tables: ``<name>.parquet`` files or folders under one folder."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from airtide.functions.categories import DEFAULT_PALETTE, read_palette
from airtide.functions.scale import Scale, breakpoint_records, epa_scale
from airtide.operators.breakpoints import build_scale
from airtide.operators.readings import current_readings, cast_measures
from airtide.schema import (
    MEASURES,
    OBSERVED_WEATHER,
    POLLUTANTS,
    to_ddl,
    double_fields,
    from_records,
)
from airtide.sources import files
from airtide.sources.fallback import load_readings
from airtide.sources.history import history_rows

RESPONSES_SCHEMA = {
    "fetch_id": "bigint",
    "location_id": "bigint",
    "feed": "string",
    "start_date": "date",
    "end_date": "date",
    "fetched_at": "timestamp_ntz",
    "http_status": "int",
    "body": "string",
}
READINGS_SCHEMA = {
    "reading_id": "bigint",
    "location_id": "bigint",
    "datetime": "timestamp_ntz",
    **double_fields(MEASURES),
    "inserted_at": "timestamp_ntz",
}
HISTORY_LINES_SCHEMA = {
    "line_id": "bigint",
    "file_id": "bigint",
    "location_id": "bigint",
    "line_text": "string",
}
MODEL_VERSIONS_SCHEMA = {
    "model_id": "bigint",
    "model_name": "string",
    "model_version": "int",
    "model_kind": "string",
    "trained_at": "timestamp_ntz",
    **double_fields(["mae", "rmse", "r2", "accuracy"]),
    "description": "string",
    "input_example": "string",
}
TREE_NODES_SCHEMA = {
    "feature": "array<string>",
    "threshold": "array<double>",
    "low_child": "array<int>",
    "high_child": "array<int>",
    "node_value": "array<double>",
}
SCHEMAS = {
    "locations": {
        "location_id": "bigint",
        "location_name": "string",
        **double_fields(["latitude", "longitude"]),
        "backfill_start": "date",
        "backfill_end": "date",
    },
    "weather_responses": RESPONSES_SCHEMA,
    "air_responses": RESPONSES_SCHEMA,
    "readings": READINGS_SCHEMA,
    "history_lines": HISTORY_LINES_SCHEMA,
    "observations": {
        "observation_id": "bigint",
        "location_id": "bigint",
        "datetime": "timestamp_ntz",
        **double_fields(OBSERVED_WEATHER),
        "weather": "string",
        **double_fields(POLLUTANTS),
    },
    "forecast_log": {
        "point_id": "bigint",
        "location_id": "bigint",
        "model_id": "bigint",
        "issued_at": "timestamp_ntz",
        "step": "int",
        "datetime": "timestamp_ntz",
        "pred_aqi": "double",
    },
    "model_versions": MODEL_VERSIONS_SCHEMA,
    "model_trees": {"tree_id": "bigint", "model_id": "bigint", **TREE_NODES_SCHEMA},
    "aqi_breakpoints": {
        "band_id": "bigint",
        "pollutant": "string",
        "measure_name": "string",
        **double_fields(["divisor", "c_lo", "c_hi", "i_lo", "i_hi"]),
    },
    "category_colors": {"category": "string", "color": "string"},
}


@dataclass(frozen=True)
class InputTables:
    """The input tables in one folder, read with their declared schemas.

    ``files_per_batch`` limits the size of streaming micro-batches, so that a backlog is processed
    and committed incrementally.
    """

    spark: SparkSession
    folder: str
    files_per_batch: int = 1_000

    def path(self, name: str) -> str:
        """Return the path of a table."""
        return f"{self.folder}/{name}.parquet"

    def has(self, name: str) -> bool:
        """Return whether a table exists in the folder."""
        return files.exists(self.spark, self.path(name))

    def read(self, name: str) -> DataFrame:
        """Read a table as a batch DataFrame."""
        return self.spark.read.schema(to_ddl(SCHEMAS[name])).parquet(self.path(name))

    def stream(self, name: str) -> DataFrame:
        """Read a table as a file stream, including files that arrive later."""
        reader = self.spark.readStream.schema(to_ddl(SCHEMAS[name]))
        reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        # Use a glob so that the path can be either a single file or a folder.
        return reader.parquet(f"{self.folder}/{{{name}.parquet}}")

    def responses(self) -> tuple[DataFrame, DataFrame]:
        """Read the landed weather and air-quality responses."""
        return self.read("weather_responses"), self.read("air_responses")

    def response_streams(self) -> tuple[DataFrame, DataFrame]:
        """Read the :meth:`responses` as streams."""
        return self.stream("weather_responses"), self.stream("air_responses")

    def models(self) -> tuple[DataFrame, DataFrame]:
        """Read the registered model versions and the trees of the retained models."""
        return self.read("model_versions"), self.read("model_trees")

    def history_rows(self) -> DataFrame:
        """Return one row per location and timestamp from the CSV history."""
        return history_rows(self.read("history_lines"))

    def readings_or_history(self, scale: Scale | None = None) -> DataFrame:
        """Return current readings, with CSV fallback per location; see :func:`load_readings`."""

        # Schema inference reads the Parquet footers eagerly, so corruption is detected on load.
        def load_table() -> DataFrame:
            raw_readings = self.spark.read.parquet(self.path("readings"))
            return cast_measures(raw_readings).filter("datetime IS NOT NULL")

        def load_csv() -> DataFrame:
            lines = self.spark.read.parquet(self.path("history_lines"))
            return history_rows(lines).withColumnRenamed("line_id", "reading_id")

        return current_readings(load_readings(load_table, load_csv, scale)).drop(
            "reading_id"
        )

    def current_readings(self) -> DataFrame:
        """Return one cleaned reading per location and timestamp."""
        return current_readings(self.read("readings"))

    def indexed_readings(self) -> DataFrame:
        """Return the current readings with their Air Quality Index."""
        return current_readings(self.read("readings"), self.scale)

    def breakpoints(self) -> DataFrame:
        """Read ``aqi_breakpoints``, or return the built-in EPA bands if the table is missing."""
        name = "aqi_breakpoints"
        if self.has(name):
            return self.read(name)
        return from_records(self.spark, breakpoint_records(epa_scale()), SCHEMAS[name])

    @cached_property
    def scale(self) -> Scale:
        """The AQI scale built from :meth:`breakpoints`."""
        return build_scale(self.breakpoints())

    @cached_property
    def palette(self) -> dict[str, str]:
        """The display colours from ``category_colors``, or the defaults if the table is missing."""
        name = "category_colors"
        return read_palette(self.read(name)) if self.has(name) else DEFAULT_PALETTE
