"""Inference for forests stored as a table with one row per tree.

A tree is a set of parallel arrays with the root at index 0. An internal node branches to
``low_child`` if its ``feature`` is at most its ``threshold``, else to ``high_child``; a leaf has
-1 for both. A forest predicts the mean ``node_value`` of the leaves reached.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airtide.models.trees import (
    PackedTrees,
    serialize_trees,
    lists_to_matrix,
    pack_trees,
)
from airtide.operators.keys import lookup_join
from airtide.schema import FEATURES, to_ddl, double_fields
from airtide.session import stage

# Maximum number of tree nodes per task, about 200 MB. Forests up to this size are broadcast.
MAX_NODES_SETTING = "spark.airtide.maxNodesPerTask"
DEFAULT_MAX_NODES = 12_000_000

# Target number of rows cogrouped with each replica of a forest. They are about as large as the
# largest forest partition, so replicating trees never costs more than shuffling the rows.
ROWS_PER_GROUP = 500_000

COGROUP_KEYS = ("forest_id", "row_part", "tree_part")


def get_max_nodes(spark: SparkSession) -> int:
    """Return the session's limit on tree nodes per task."""
    return int(spark.conf.get(MAX_NODES_SETTING, str(DEFAULT_MAX_NODES)))


def feature_vector(features: Sequence[str]) -> Column:
    """Assemble the feature columns into an array of doubles."""
    return F.expr(f"array({', '.join(f'double(`{name}`)' for name in features)})")


def compact_trees(
    trees: DataFrame, features: Sequence[str], *id_cols: str
) -> DataFrame:
    """Return ``id_cols`` with each tree serialized, which cuts its transfer size to a third."""

    def serialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            yield pa.record_batch(
                {name: batch[name] for name in id_cols}
                | serialize_trees(batch, features)
            )

    schema = {**dict(trees.select(*id_cols).dtypes), "depth": "int", "nodes": "binary"}
    return trees.mapInArrow(serialize_batches, to_ddl(schema))


@dataclass(frozen=True)
class Forest:
    """The trees of one model, with its registry ID and version."""

    trees: DataFrame
    features: Sequence[str] = FEATURES
    model_id: int | None = None
    model_version: int | None = None

    @cached_property
    def broadcast(self) -> Broadcast | None:
        """A broadcast of the :class:`PackedTrees` fields, or None if the forest is too large."""
        num_nodes = self.trees.agg(F.sum(F.size("low_child"))).first()[0]
        if num_nodes > get_max_nodes(self.trees.sparkSession):
            return None
        return self.trees.sparkSession.sparkContext.broadcast(
            tuple(self._packed(self.trees))
        )

    def predict(
        self, df: DataFrame, key_cols: Sequence[str], output_col: str
    ) -> DataFrame:
        """Add the prediction as ``output_col``. Rows must be unique on ``key_cols``."""
        if self.broadcast is None:
            return df.join(
                self._predict_in_passes(df, key_cols, output_col), [*key_cols]
            )
        return df.withColumn(
            output_col, self._walk(self.broadcast, PackedTrees.predict)
        )

    def _predict_in_passes(
        self, df: DataFrame, key_cols: Sequence[str], output_col: str
    ) -> DataFrame:
        """Return ``key_cols`` and predictions, broadcasting one bounded chunk of trees at a time.

        The features are staged once and never shuffled. Each pass yields one partial sum per row.
        """
        inputs = stage(df.select(*dict.fromkeys([*key_cols, *self.features])))
        partial_sums = []
        num_trees = 0
        min_leaf = np.inf
        max_leaf = -np.inf
        for chunk in map(self._packed, self._parts()):
            broadcast_trees = df.sparkSession.sparkContext.broadcast(tuple(chunk))
            leaf_sum = self._walk(broadcast_trees, PackedTrees.leaf_sums).alias(
                output_col
            )
            partial_sums.append(stage(inputs.select(*key_cols, leaf_sum)))
            broadcast_trees.destroy()
            num_trees += len(chunk.roots)
            min_leaf = min(min_leaf, chunk.lowest)
            max_leaf = max(max_leaf, chunk.highest)
        mean = F.least(
            F.greatest(F.sum(output_col) / num_trees, F.lit(min_leaf)), F.lit(max_leaf)
        )
        return (
            reduce(DataFrame.union, partial_sums)
            .groupBy(*key_cols)
            .agg(mean.alias(output_col))
        )

    def _parts(self) -> list[DataFrame]:
        """Split into ``tree_id`` ranges, each within the node limit excluding its last tree."""
        node_offset = "sum(nodes) OVER (ORDER BY tree_id) - nodes"
        id_ranges = (
            self.trees.selectExpr("tree_id", "size(low_child) AS nodes")
            .selectExpr(
                "tree_id",
                f"({node_offset}) DIV {get_max_nodes(self.trees.sparkSession)} AS part",
            )
            .groupBy("part")
            .agg(F.min("tree_id"), F.max("tree_id"))
        )
        tree_id = F.col("tree_id")
        return [
            self.trees.filter(tree_id.between(*bounds))
            for _, *bounds in sorted(id_ranges.collect())
        ]

    def _packed(self, trees: DataFrame) -> PackedTrees:
        return pack_trees(compact_trees(trees, self.features, "tree_id").toArrow())

    def _walk(
        self,
        broadcast_trees: Broadcast,
        score_fn: Callable[[PackedTrees, np.ndarray], np.ndarray],
    ) -> Column:
        num_features = len(self.features)

        @F.arrow_udf("double")
        def score_batch(vectors: pa.Array) -> pa.Array:
            return pa.array(
                score_fn(
                    PackedTrees(*broadcast_trees.value),
                    lists_to_matrix(vectors, num_features),
                )
            )

        return score_batch(feature_vector(self.features))


def predict_by_forest(
    df: DataFrame,
    trees: DataFrame,
    features: Sequence[str],
    key_cols: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Return ``key_cols`` and the prediction for each row whose ``forest_id`` matches a forest.

    Nothing is broadcast. Each forest's rows and trees are split into bounded partitions, every row
    partition is cogrouped with every tree partition, and the partial sums are aggregated.
    """
    vectors = df.select("forest_id", *key_cols, feature_vector(features).alias("x"))
    compacted = compact_trees(trees, features, "forest_id", "tree_id")
    return _predict_partitioned(
        *partition_rows_and_trees(vectors, trees, compacted, key_cols),
        len(features),
        key_cols,
        output_col,
    )


def partition_rows_and_trees(
    df: DataFrame,
    trees: DataFrame,
    tree_payloads: DataFrame,
    key_cols: Sequence[str],
    min_cogroups: int = 1,
) -> tuple[DataFrame, DataFrame]:
    """Return the rows and trees of each forest, partitioned for a cogroup.

    Rows with a matching forest get ``row_part`` and ``tree_parts``; trees are replicated per row
    partition. ``tree_payloads`` holds the stored ``trees`` in the format to send to each cogroup.
    """
    row_parts = df.groupBy("forest_id").agg(
        F.expr(f"int(ceil(count(*) / {ROWS_PER_GROUP})) AS row_parts")
    )
    min_tree_parts = f"ceil(sum(size(low_child)) / {get_max_nodes(trees.sparkSession)})"
    forest_sizes = trees.groupBy("forest_id").agg(
        F.expr(f"{min_tree_parts} AS needed"), F.expr("count(*) trees")
    )
    target_tree_parts = f"greatest(needed, ceil({min_cogroups} / row_parts))"
    tree_parts = f"int(least({target_tree_parts}, trees)) AS tree_parts"
    partition_counts = stage(
        row_parts.join(forest_sizes, "forest_id").selectExpr(
            *row_parts.columns, tree_parts
        )
    )
    hashed_df = df.withColumn("draw", F.xxhash64(*key_cols))
    row_groups = lookup_join(
        hashed_df, partition_counts, ["forest_id"], "draw"
    ).selectExpr("* EXCEPT (draw, row_parts)", "int(pmod(draw, row_parts)) AS row_part")
    tree_groups = lookup_join(
        tree_payloads, partition_counts, ["forest_id"], "tree_id"
    ).selectExpr(
        "* EXCEPT (row_parts, tree_parts)",
        "explode(sequence(0, row_parts - 1)) AS row_part",
        "int(pmod(tree_id, tree_parts)) AS tree_part",
    )
    return row_groups, tree_groups


def _predict_partitioned(
    row_groups: DataFrame,
    tree_groups: DataFrame,
    num_features: int,
    key_cols: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Score each row's feature vector ``x``, given the output of :func:`partition_rows_and_trees`.

    ``key_cols`` are returned with the prediction and must uniquely identify each row.
    """

    def score_cogroup(group: pa.Table, group_trees: pa.Table) -> pa.Table:
        sums = np.zeros(len(group))
        min_leaf = np.inf
        max_leaf = -np.inf
        if len(group) and len(group_trees):
            packed = pack_trees(group_trees)
            sums = packed.leaf_sums(lists_to_matrix(group["x"], num_features))
            min_leaf, max_leaf = packed.lowest, packed.highest
        partial = {
            "total": sums,
            "trees": len(group_trees),
            "low": min_leaf,
            "high": max_leaf,
        }
        columns = {
            field: np.full(len(group), value, float) for field, value in partial.items()
        }
        return pa.table({**{column: group[column] for column in key_cols}, **columns})

    schema = dict(row_groups.select(*key_cols).dtypes) | double_fields(
        ["total", "trees", "low", "high"]
    )
    return (
        row_groups.selectExpr("*", "explode(sequence(0, tree_parts - 1)) AS tree_part")
        .groupBy(*COGROUP_KEYS)
        .cogroup(tree_groups.groupBy(*COGROUP_KEYS))
        .applyInArrow(score_cogroup, to_ddl(schema))
        .groupBy(*key_cols)
        .agg(
            F.expr(
                "least(greatest(sum(total) / sum(trees), min(low)), max(high))"
            ).alias(output_col)
        )
    )
