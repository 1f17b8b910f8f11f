"""Queries that train models into a new registry or use registered models."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from airtide.models.registry import PM25_BEST, find_stored_forest
from airtide.operators import frames, series
from airtide.reports import explanations, modelling
from airtide.schema import KEY, KEY_TYPES, POLLUTANTS, double_fields, create_empty_df
from airtide.session import new_work_folder, stage
from airtide.sources.inputs import InputTables


def forest_feature_contributions(spark: SparkSession, folder: str) -> DataFrame:
    """Compute feature contributions per location for the latest stored forest."""
    inputs = InputTables(spark, folder)
    features_df = frames.build_serving_frame(inputs.indexed_readings())
    return explanations.compute_feature_contributions(
        features_df, find_stored_forest(*inputs.models())
    )


def compare_stored_forests(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate every stored forest on the current test set and flag the most accurate."""
    inputs = InputTables(spark, folder)
    test_df = frames.build_training_frame(inputs.indexed_readings()).filter(
        "split = 'test'"
    )
    return modelling.compare_forests(test_df, *inputs.models())


def registry_model_choice(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest, latest loadable and most accurate version for each model name."""
    return modelling.select_model_versions(*InputTables(spark, folder).models())
