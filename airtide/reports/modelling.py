"""Reports on forecast model inputs and registered models."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtide.functions.metrics import (
    clamp,
    select_most_accurate,
    scores,
    has_multiple_values,
)
from airtide.functions.numbers import finite_or_null
from airtide.models.registry import forest_from_version, filter_versions_with_trees
from airtide.operators.columns import summarize_columns
from airtide.operators.frames import assign_training_roles
from airtide.operators.splits import time_split
from airtide.schema import FEATURES, KEY, double_fields, create_empty_df, from_records
from airtide.session import stage

FOREST_SCORES_SCHEMA = {
    "model_id": "bigint",
    "model_name": "string",
    "model_version": "int",
    "test_rows": "bigint",
    **double_fields(["mae", "rmse", "r2", "accuracy"]),
    "is_best": "boolean",
}

# Maximum number of forests loaded on the executors at once during a comparison.
_FORESTS_PER_PASS = 4


def count_dropped_rows(inserts_df: DataFrame, readings_df: DataFrame) -> DataFrame:
    """Report rows dropped by each preprocessing step and the train/test boundary per location.

    ``readings_df`` holds the current readings from ``inserts_df``, with AQI. ``bridged_rows`` counts
    training and test rows whose first lag is more than an hour old.
    """
    raw_counts_df = inserts_df.groupBy("location_id").agg(
        F.expr("count(*) AS raw_rows")
    )
    dropped_counts_df = readings_df.groupBy("location_id").agg(
        F.expr("count(*) AS current_rows"),
        F.expr("count_if(aqi IS NULL) AS no_aqi_rows"),
        F.expr("count_if(aqi IS NOT NULL AND NOT complete) AS incomplete_rows"),
    )
    has_stale_lag = "role != 'warmup' AND datetime - previous > INTERVAL 1 HOUR"
    role_counts_df = (
        assign_training_roles(readings_df)
        .groupBy("location_id")
        .agg(
            F.expr("count_if(role = 'warmup') AS warmup_rows"),
            F.expr("count_if(role = 'train') AS train_rows"),
            F.expr("count_if(role = 'test') AS test_rows"),
            F.expr("max(datetime) FILTER (WHERE role = 'train') AS last_train_time"),
            F.expr("min(datetime) FILTER (WHERE role = 'test') AS first_test_time"),
            F.expr(f"count_if({has_stale_lag}) AS bridged_rows"),
        )
    )
    report_df = raw_counts_df.join(dropped_counts_df, "location_id", "left").join(
        role_counts_df, "location_id", "left"
    )
    return report_df.fillna(
        0, [name for name in report_df.columns if name.endswith("_rows")]
    )


def compute_feature_correlations(features_df: DataFrame) -> DataFrame:
    """Compute each feature's mean, standard deviation and Pearson correlation with ``aqi``."""
    stddev = F.stddev_pop("value")
    pearson = F.try_divide(F.covar_pop("value", "aqi"), stddev * F.stddev_pop("aqi"))
    return summarize_columns(
        features_df,
        FEATURES,
        "feature",
        F.count("*").alias("row_count"),
        F.avg("value").alias("mean_value"),
        stddev.alias("std_value"),
        F.when(
            has_multiple_values("value") & has_multiple_values("aqi"),
            clamp(pearson, -1.0, 1.0),
        ).alias("correlation"),
    ).fillna({"row_count": 0})


def count_time_split_rows(readings_df: DataFrame) -> DataFrame:
    """Count each location's train and test rows under a global 80/20 time cutoff."""
    return (
        time_split(
            stage(
                assign_training_roles(readings_df)
                .filter("role != 'warmup'")
                .select(*KEY)
            )
        )
        .groupBy("location_id", "cutoff")
        .agg(
            F.expr("count(*) AS frame_rows"),
            F.expr("count_if(split = 'train') AS train_rows"),
            F.expr("count_if(split = 'test') AS test_rows"),
        )
    )


def select_model_versions(versions_df: DataFrame, trees_df: DataFrame) -> DataFrame:
    """Return the latest, latest loadable and most accurate version for each model name."""
    loadable_df = trees_df.select("model_id", F.lit(True).alias("loadable")).distinct()
    sort_key_sql = "struct(-accuracy, model_version, model_id, model_kind, accuracy)"
    return (
        versions_df.join(loadable_df, "model_id", "left")
        .withColumn("accuracy", finite_or_null("accuracy"))
        .groupBy("model_name")
        .agg(
            F.expr("count(*) AS version_count"),
            F.expr("max(model_version) AS latest_version"),
            F.expr("max(model_version) FILTER (WHERE loadable) AS loadable_version"),
            F.expr(f"min({sort_key_sql}) FILTER (WHERE accuracy IS NOT NULL) AS best"),
        )
        .selectExpr(
            "* EXCEPT (best)",
            "best.model_id AS best_model_id",
            "best.model_version AS best_version",
            "best.model_kind AS best_kind",
            "best.accuracy AS best_accuracy",
        )
    )


def compare_forests(
    test_df: DataFrame, versions_df: DataFrame, trees_df: DataFrame
) -> DataFrame:
    """Evaluate every version with trees on the same test set; ``is_best`` flags the most accurate."""
    models = (
        filter_versions_with_trees(versions_df, trees_df)
        .select("model_id", "model_name", "model_version")
        .collect()
    )
    if len(models) > _FORESTS_PER_PASS:
        test_df = stage(test_df)
    results = []
    for start in range(0, len(models), _FORESTS_PER_PASS):
        batch, predictions_df = models[start : start + _FORESTS_PER_PASS], test_df
        for index, model in enumerate(batch):
            predictions_df = forest_from_version(model, trees_df).predict(
                predictions_df, KEY, f"pred_{index}"
            )
        row_count, *batch_metrics = predictions_df.agg(
            F.count("*"),
            *(F.struct(*scores("aqi", f"pred_{i}")) for i in range(len(batch))),
        ).first()
        if row_count:
            for model, model_metrics in zip(batch, batch_metrics):
                results.append(
                    {**model.asDict(), "test_rows": row_count, **model_metrics.asDict()}
                )
    if not results:
        return create_empty_df(test_df.sparkSession, FOREST_SCORES_SCHEMA)
    best_result = select_most_accurate(
        sorted(results, key=lambda result: result["model_id"])
    )
    records = [{**result, "is_best": result is best_result} for result in results]
    return from_records(test_df.sparkSession, records, FOREST_SCORES_SCHEMA)
