"""Export a forest as a native Spark ML model that any Spark job can load without this library."""

import json

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import functions as F

from airtide.models.forest import MAX_NODES_SETTING, Forest, get_max_nodes
from airtide.models.native import levels
from airtide.operators.keys import with_row_index
from airtide.session import create_scratch_folder
from airtide.sources import files


def to_spark_model(forest: Forest, prediction_col: str = "pred_aqi") -> PipelineModel:
    """A ``VectorAssembler`` and a ``RandomForestRegressionModel`` that predict as the forest does.

    Spark ML keeps a model on the driver, so a forest above the session's bound on nodes is refused.
    Impurities are not stored, so feature importances mean nothing.
    """
    spark = forest.trees.sparkSession
    num_trees, num_nodes = forest.trees.agg(
        F.count("*"), F.sum(F.size("low_child"))
    ).first()
    if num_nodes > get_max_nodes(spark):
        raise ValueError(
            f"the forest has {num_nodes} nodes, more than {MAX_NODES_SETTING} allows"
        )

    def build_metadata(class_name: str, **params: int) -> str:
        header = {
            "class": f"org.apache.spark.ml.regression.{class_name}",
            "uid": class_name,
            "timestamp": 0,
        }
        model_info = {
            "sparkVersion": spark.version,
            "numFeatures": len(forest.features),
            **params,
        }
        param_maps = {"paramMap": params, "defaultParamMap": {"impurity": "variance"}}
        return json.dumps(header | model_info | param_maps)

    # Spark ML requires each node's ID to exceed its parent's, which level order guarantees.
    node_struct = """named_struct(
        'id', id, 'prediction', node_value[n], 'impurity', 0D,
        'impurityStats', array(1D, node_value[n], node_value[n] * node_value[n]),
        'rawCount', 1L, 'gain', 0D,
        'leftChild', coalesce(get(ids, low_child[n]), -1),
        'rightChild', coalesce(get(ids, high_child[n]), -1),
        'split', named_struct(
            'featureIndex', int(array_position(inputs, feature[n])) - 1,
            'leftCategoriesOrThreshold', array(threshold[n]), 'numCategories', -1
        )
    )"""
    trees = (
        with_row_index(forest.trees, "tree_id", "treeID")
        .withColumns(
            {"by_level": F.flatten(levels()), "inputs": F.lit(list(forest.features))}
        )
        .withColumn(
            "ids",
            F.expr("sort_array(transform(by_level, (n, id) -> struct(n, id))).id"),
        )
    )
    model_dir = create_scratch_folder(spark, "spark-ml")
    node_data = f"explode(transform(by_level, (n, id) -> {node_struct})) AS nodeData"
    trees.selectExpr("treeID", node_data).write.parquet(f"{model_dir}/data")
    tree_metadata = {
        "metadata": F.lit(build_metadata("DecisionTreeRegressionModel")),
        "weights": F.lit(1.0),
    }
    trees.select("treeID").withColumns(tree_metadata).write.parquet(
        f"{model_dir}/treesMetadata"
    )
    forest_metadata = build_metadata("RandomForestRegressionModel", numTrees=num_trees)
    files.publish_text(spark, f"{model_dir}/metadata/part-00000", forest_metadata)
    model = RandomForestRegressionModel.load(model_dir).setPredictionCol(prediction_col)
    assembler = VectorAssembler(
        inputCols=[*forest.features], outputCol=model.getFeaturesCol()
    )
    return PipelineModel([assembler, model])
