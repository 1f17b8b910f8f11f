"""Model registry: look up the version to serve and register new versions."""

import json
import logging
import uuid
from dataclasses import dataclass
from datetime import datetime

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from airtide.functions.clock import time_literal
from airtide.models.forest import Forest
from airtide.operators.keys import first_row_per_key, lookup_join
from airtide.schema import FEATURES, align_to_schema, create_empty_df, from_records
from airtide.session import LARGE_ROW_PARQUET_OPTIONS
from airtide.sources.inputs import MODEL_VERSIONS_SCHEMA, TREE_NODES_SCHEMA
from airtide.sources.table import Table, partition_by_hash

log = logging.getLogger(__name__)

FORECASTER = "aqi_forest"
# Per-location forests are registered under this prefix followed by the location ID.
LOCATION_FOREST = "aqi_forest_location_"
PM25_BEST = "pm25_best"
RANDOM_FOREST = "Random Forest"
RIDGE_REGRESSION = "Ridge Regression"

# `artifact` is the saved model's directory in the registry, `forest_id` identifies its forest within
# that artifact, and `features` is a JSON list of its inputs. Models trained on observations also
# store the pollutant means used to impute the training data, as JSON, and the weather code artifact.
VERSIONS_SCHEMA = {
    **MODEL_VERSIONS_SCHEMA,
    "artifact": "string",
    "forest_id": "bigint",
    "features": "string",
    "fill_means": "string",
    "weather_codes": "string",
}
ENTRY_SCHEMA = {
    name: dtype
    for name, dtype in VERSIONS_SCHEMA.items()
    if name not in ("model_id", "model_version", "trained_at")
}
_COPY_SCHEMA = {
    "model_id": "bigint",
    "model_version": "int",
    "tree_id": "bigint",
    **TREE_NODES_SCHEMA,
}
# Parquet readers load a whole row group into memory, so row groups must not hold many large trees.
_MODEL_WRITE_OPTIONS = LARGE_ROW_PARQUET_OPTIONS | {"parquet.enable.dictionary": "true"}


class ModelNotFoundError(LookupError):
    """Raised when no stored model has the requested name and version."""


def filter_versions_with_trees(versions: DataFrame, trees: DataFrame) -> DataFrame:
    """Return the versions that have at least one row in ``trees``."""
    return versions.join(trees, "model_id", "left_semi")


def forest_from_version(version: Row, trees: DataFrame) -> Forest:
    """Build the forest for a row returned by :func:`filter_versions_with_trees`."""
    model_trees = trees.filter(F.col("model_id") == version.model_id)
    return Forest(model_trees, FEATURES, version.model_id, version.model_version)


def find_stored_forest(
    versions: DataFrame,
    trees: DataFrame,
    model_name: str = FORECASTER,
    version: int | None = None,
) -> Forest | None:
    """Look up a forest in plain version and tree tables, defaulting to the latest with trees."""
    version_row = _select_version(
        filter_versions_with_trees(versions, trees), model_name, version
    )
    return None if version_row is None else forest_from_version(version_row, trees)


def save_copy(forest: Forest, path: str) -> None:
    """Save a forest outside the registry, overwriting any existing copy at ``path``."""
    versioned_trees = forest.trees.withColumns(
        {
            "model_id": F.lit(forest.model_id).cast("bigint"),
            "model_version": F.lit(forest.model_version).cast("int"),
        }
    )
    _copy_table(forest.trees.sparkSession, path).overwrite(versioned_trees)


def _copy_table(spark: SparkSession, path: str) -> Table:
    return Table(
        spark,
        path,
        _COPY_SCHEMA,
        ("tree_id",),
        partition_by_hash("tree_id"),
        large_rows=True,
    )


def _select_version(
    versions: DataFrame, model_name: str, version: int | None
) -> Row | None:
    candidates = versions.filter(F.col("model_name") == model_name)
    if version is not None:
        candidates = candidates.filter(F.col("model_version") == version)
    return candidates.orderBy(F.desc("model_version"), F.desc("model_id")).first()
