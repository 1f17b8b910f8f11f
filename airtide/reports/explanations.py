"""Feature attribution for forest predictions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtide.models.forest import Forest
from airtide.models.native import NativeForest
from airtide.schema import KEY, double_fields, create_empty_df
from airtide.session import stage

CONTRIBUTIONS_SCHEMA = {
    "location_id": "bigint",
    "feature": "string",
    "model_id": "bigint",
    "row_count": "bigint",
    **double_fields(["baseline", "mean_contribution", "mean_abs_contribution"]),
}


def compute_feature_contributions(
    features_df: DataFrame, forest: Forest | None
) -> DataFrame:
    """Compute each feature's mean signed and absolute contribution to predictions per location.

    The ``baseline`` and a location's mean contributions sum to its mean prediction. A feature that
    appears in no decision path contributes zero. Returns an empty DataFrame if ``forest`` is None.
    """
    if forest is None:
        return create_empty_df(features_df.sparkSession, CONTRIBUTIONS_SCHEMA)
    native_forest = NativeForest.of(forest)
    features_df = stage(features_df)
    totals_df = (
        native_forest.contributions(features_df, KEY)
        .groupBy("location_id", "feature")
        .agg(
            F.sum("contribution").alias("net"),
            F.sum(F.abs("contribution")).alias("gross"),
        )
    )
    return (
        features_df.groupBy("location_id")
        .agg(F.count("*").alias("row_count"))
        .withColumn("feature", F.explode(F.lit(list(forest.features))))
        .join(totals_df, ["location_id", "feature"], "left")
        .withColumns(
            {
                "model_id": F.lit(forest.model_id).cast("bigint"),
                "baseline": F.lit(native_forest.baseline),
                "mean_contribution": F.expr("coalesce(net, 0) / row_count"),
                "mean_abs_contribution": F.expr("coalesce(gross, 0) / row_count"),
            }
        )
        .select(*CONTRIBUTIONS_SCHEMA)
    )
