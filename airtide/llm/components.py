"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

Each iteration draws a new random order and maps every node to the minimum of itself and its
neighbours. This shrinks any graph, including long chains and large stars, by a constant fraction.
Once the remaining edges fit in a single task, their components are computed in memory.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtide.llm.batches import prepare_workers
from airtide.llm.hot_keys import HotKeys
from airtide.session import stage

MAX_EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, max_edges_per_task: int = MAX_EDGES_PER_TASK, depth: int = 0
) -> DataFrame:
    """Label each node ``id`` in ``edges`` (``id``, ``other``) with its component, as ``group``.

    No task holds more than ``max_edges_per_task`` edges in memory.
    """
    prepare_workers(edges.sparkSession)
    edges = stage(edges.select("id", "other").filter("id != other"))
    if edges.count() <= max_edges_per_task:
        return stage(
            edges.coalesce(1).mapInArrow(
                _resolve_partition_components, "id long, group long"
            )
        )
    symmetric_edges = edges.union(edges.select("other", "id"))
    node_key, neighbor_key = (
        F.struct(F.xxhash64(F.lit(depth), endpoint), F.col(endpoint).alias("to"))
        for endpoint in ("id", "other")
    )
    representative = F.min(F.least(node_key, neighbor_key))["to"].alias("to")
    nodes = stage(
        symmetric_edges.groupBy("id").agg(representative, F.count("*").alias("size"))
    )
    node_mapping = nodes.drop("size")
    hot_keys = HotKeys.among(nodes, "id")
    partly_mapped = hot_keys.join(edges, node_mapping, "other").toDF(
        "other", "id", "other_to"
    )
    contracted = (
        hot_keys.join(partly_mapped, node_mapping, "other")
        .select(
            F.least("to", "other_to").alias("id"),
            F.greatest("to", "other_to").alias("other"),
        )
        .distinct()
    )
    components = connected_components(contracted, max_edges_per_task, depth + 1).toDF(
        "to", "group"
    )
    return stage(
        node_mapping.join(components, "to", "left").selectExpr(
            "id", "coalesce(group, to) AS group"
        )
    )


def with_component_id(nodes: DataFrame, edges: DataFrame, label_col: str) -> DataFrame:
    """Add ``component_id``, the minimum ``label_col`` value in each node's connected component."""
    labeled = nodes.join(connected_components(edges), "id", "left")
    components = labeled.filter("group IS NOT NULL").groupBy("group")
    component_stats = stage(
        components.agg(F.min(label_col).alias("least"), F.count("*").alias("size"))
    )
    labeled = labeled.withColumn("group", F.coalesce("group", "id"))
    return (
        HotKeys.among(component_stats, "group")
        .join(labeled, component_stats.drop("size"), "id", "left")
        .withColumn("component_id", F.coalesce("least", label_col))
        .drop("group", "least")
    )


def label_local_components(
    size: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label each of ``size`` in-memory nodes with the lowest node index in its component."""
    root = np.arange(size)
    while (unmerged := root[left] != root[right]).any():
        left = root[left[unmerged]]
        right = root[right[unmerged]]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while ((grandparent := root[root]) != root).any():
            root = grandparent
    return root


def _resolve_partition_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        endpoints = np.concatenate(
            [column.to_numpy() for column in pa.Table.from_batches(batches).columns]
        )
        ids, node_indices = np.unique(endpoints, return_inverse=True)
        roots = label_local_components(len(ids), *node_indices.reshape(2, -1))
        yield pa.record_batch({"id": ids, "group": ids[roots]})
