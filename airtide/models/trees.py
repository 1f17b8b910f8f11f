"""Storage layout and vectorized traversal of regression trees within a single task.

Spark partitions rows and trees across tasks (see :mod:`airtide.models.forest`). This module is
pickled by value, so executors need NumPy and PyArrow but no installed copy of the package.
"""

import sys
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Approximate number of array elements per chunk, chosen to fit in the CPU cache.
_CHUNK_SIZE = 65_536

# Serialized node format: `number` is an internal node's threshold or a leaf's value.
_COMPACT_NODE_DTYPE = np.dtype(
    [("feature", "<i2"), ("children", "<i4", (2,)), ("number", "<f8")]
)


class TreeNodes(NamedTuple):
    """The nodes of several trees. Node 1 is a root; node n has the children 2n and 2n + 1."""

    tree: np.ndarray
    node: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray


def lists_to_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert a column of equal-length lists to a 2D array."""
    return (
        pc.list_flatten(lists).to_numpy(zero_copy_only=False).reshape(len(lists), width)
    )


def nodes_to_columns(nodes: TreeNodes, features: Sequence[str]) -> dict[str, pa.Array]:
    """Convert nodes to the storage layout: a row of parallel arrays per tree, in ``tree`` order."""
    sort_key = nodes.tree.astype(np.int64) << 32 | nodes.node
    order = np.argsort(sort_key)
    sort_key, nodes = sort_key[order], TreeNodes(*(field[order] for field in nodes))
    bounds = np.append(np.flatnonzero(nodes.node == 1), len(sort_key))
    root = np.repeat(bounds[:-1], np.diff(bounds))
    low_child = np.searchsorted(sort_key, sort_key + nodes.node) - root
    is_leaf = nodes.feature < 0
    flat_cols = {
        "feature": pa.array(["", *features]).take(nodes.feature + 1),
        "threshold": nodes.threshold,
        "low_child": np.where(is_leaf, -1, low_child).astype(np.int32),
        "high_child": np.where(is_leaf, -1, low_child + 1).astype(np.int32),
        "node_value": nodes.value,
    }
    offsets = pa.array(bounds, pa.int32())
    return {
        name: pa.ListArray.from_arrays(offsets, values)
        for name, values in flat_cols.items()
    }


class PackedTrees(NamedTuple):
    """Trees concatenated into flat arrays for vectorized traversal over many rows and trees."""

    roots: np.ndarray
    depths: np.ndarray
    feature: np.ndarray
    children: np.ndarray
    number: np.ndarray
    lowest: float
    highest: float

    def leaf_sums(self, x: np.ndarray) -> np.ndarray:
        """Return each row's sum of leaf values across all trees."""
        sums = np.zeros(len(x))
        for row_slice in cache_sized_slices(len(x), x.shape[1]):
            for tree_slice in cache_sized_slices(
                len(self.roots), 4 * len(x[row_slice])
            ):
                leaf_values = self.number.take(self._leaves(x[row_slice], tree_slice))
                # Sum sequentially by tree so a row's result is independent of the rest of its batch.
                sums[row_slice] = np.vstack([sums[row_slice], leaf_values]).cumsum(
                    axis=0
                )[-1]
        return sums

    def _leaves(self, x: np.ndarray, tree_slice: slice) -> np.ndarray:
        """Return the leaf index per tree and row, periodically dropping finished traversals."""
        node = np.repeat(self.roots[tree_slice], len(x))
        leaves, active = np.empty_like(node), np.arange(len(node))
        values, row_start = x.ravel(), active % len(x) * x.shape[1]
        for level in range(1, self.depths[tree_slice].max() + 1):
            feature_values = _take_unchecked(
                values, row_start + _take_unchecked(self.feature, node)
            )
            above_threshold = feature_values > _take_unchecked(self.number, node)
            prev_node, node = node, _take_unchecked(
                self.children, node + node + above_threshold
            ).astype(np.int64)
            if level % 3 == 0 and len(
                moved := np.flatnonzero(node != prev_node)
            ) < 0.8 * len(node):
                leaves[active] = node
                node, active, row_start = (
                    _take_unchecked(v, moved) for v in (node, active, row_start)
                )
                if not len(moved):
                    break
        leaves[active] = node
        return leaves.reshape(-1, len(x))

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Return each row's mean leaf value, clipped to the leaf range in case of rounding error."""
        return np.clip(self.leaf_sums(x) / len(self.roots), self.lowest, self.highest)


class Edges(NamedTuple):
    """Concatenated trees in the :func:`build_edge_columns` layout.

    ``credit`` holds each edge's contribution to the prediction.
    """

    roots: np.ndarray
    depths: np.ndarray
    input: np.ndarray
    threshold: np.ndarray
    leads_to: np.ndarray
    credit: np.ndarray

    @classmethod
    def of(cls, trees: pa.Table) -> "Edges":
        """Build the edge arrays from a table of trees, in ``tree_id`` order."""
        trees, columns = trees.sort_by("tree_id"), (
            "input",
            "threshold",
            "leads_to",
            "node_value",
        )
        feature_idx, threshold, children, value = (
            pc.list_flatten(trees[c]).to_numpy() for c in columns
        )
        sizes = pc.list_value_length(trees["input"]).to_numpy()
        roots = np.cumsum(sizes, dtype=np.int64) - sizes
        children = children + np.repeat(roots, 2 * sizes)
        contributions = value[children] - np.repeat(value, 2)
        return cls(
            roots,
            trees["depth"].to_numpy(),
            feature_idx,
            threshold,
            children,
            contributions,
        )

    def credits(
        self, vectors: pa.Array, num_features: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (row, feature, total contribution) for each feature on a row's decision paths."""
        # Leaves read feature -1, the padding column. As in SQL, null branches low and NaN high.
        raw_x = (
            pc.list_flatten(vectors)
            .fill_null(-np.inf)
            .to_numpy()
            .reshape(-1, num_features)
        )
        x = np.pad(np.where(np.isnan(raw_x), np.inf, raw_x), ((0, 0), (1, 0)))
        sums = np.zeros(x.shape)
        is_used = np.zeros(x.shape, bool)
        # The `add.at` fast path needs NumPy's built-in dtype object, which an unpickled array lacks.
        contributions = self.credit.view(np.float64)
        for row_slice in cache_sized_slices(len(x), 2 * x.shape[1]):
            values, chunk_sums, chunk_used = (
                matrix[row_slice].ravel() for matrix in (x, sums, is_used)
            )
            row_start = np.arange(1, len(values), x.shape[1])
            for tree_slice in cache_sized_slices(len(self.roots), 8 * len(row_start)):
                node = np.repeat(self.roots[tree_slice], len(row_start))
                starts = np.tile(row_start, len(self.roots[tree_slice]))
                for _ in range(self.depths[tree_slice].max()):
                    flat_idx = starts + _take_unchecked(self.input, node)
                    edge = (
                        node
                        + node
                        + (
                            _take_unchecked(values, flat_idx)
                            > _take_unchecked(self.threshold, node)
                        )
                    )
                    np.add.at(
                        chunk_sums, flat_idx, _take_unchecked(contributions, edge)
                    )
                    chunk_used[flat_idx], node = True, _take_unchecked(
                        self.leads_to, edge
                    )
        row, feature = np.nonzero(is_used[:, 1:])
        return row, feature.astype(np.int32), sums[row, feature + 1]


def serialize_trees(
    trees: pa.Table | pa.RecordBatch, features: Sequence[str]
) -> dict[str, pa.Array]:
    """Return each tree's ``depth`` and binary ``nodes``, with ``features`` encoded by index."""

    def flatten_column(name: str) -> np.ndarray:
        return pc.list_flatten(trees[name]).to_numpy()

    sizes = pc.list_value_length(trees["low_child"]).to_numpy()
    roots = np.cumsum(sizes, dtype=np.int64) - sizes
    is_leaf = flatten_column("low_child") < 0
    feature_idx = pc.index_in(pc.list_flatten(trees["feature"]), pa.array(features))
    nodes = np.empty(len(is_leaf), _COMPACT_NODE_DTYPE)
    nodes["feature"] = np.where(is_leaf, 0, feature_idx.fill_null(-1).to_numpy())
    nodes["children"] = np.stack(
        [flatten_column("low_child"), flatten_column("high_child")], axis=1
    )
    nodes["number"] = np.where(
        is_leaf, flatten_column("node_value"), flatten_column("threshold")
    )
    if (nodes["feature"] < 0).any():
        raise ValueError("a tree splits on a feature that the rows do not have")
    children = nodes["children"] + np.repeat(roots, sizes)[:, None]
    depth = np.zeros(len(is_leaf), np.int32)
    level = roots
    while len(level := level[~is_leaf[level]]):
        depth[children[level]] = depth[level, None] + 1
        level = children[level].ravel()
    serialized = [tree.tobytes() for tree in np.split(nodes, roots[1:])]
    return {
        "depth": pa.array(np.maximum.reduceat(depth, roots)),
        "nodes": pa.array(serialized),
    }


def pack_trees(trees: pa.Table) -> PackedTrees:
    """Concatenate the output of :func:`serialize_trees` into flat arrays, in ``tree_id`` order."""
    trees = trees.sort_by("tree_id")
    nodes = np.frombuffer(
        b"".join(tree.as_buffer() for tree in trees["nodes"]), _COMPACT_NODE_DTYPE
    )
    sizes = pc.binary_length(trees["nodes"]).to_numpy() // _COMPACT_NODE_DTYPE.itemsize
    roots = np.cumsum(sizes, dtype=np.int64) - sizes
    is_leaf = nodes["children"][:, 0] < 0
    children = nodes["children"] + np.repeat(roots, sizes).astype(np.int32)[:, None]
    # Leaves point to themselves, so rows that reach a leaf early need no special handling.
    children[is_leaf] = np.flatnonzero(is_leaf)[:, None]
    feature = nodes["feature"].copy()
    number = nodes["number"].copy()
    leaf_range = number[is_leaf].min(), number[is_leaf].max()
    return PackedTrees(
        roots, trees["depth"].to_numpy(), feature, children.ravel(), number, *leaf_range
    )


def build_edge_columns(
    trees: pa.RecordBatch, features: Sequence[str]
) -> dict[str, pa.Array]:
    """Build the columns that :func:`airtide.models.native.walkable` adds to stored trees."""
    serialized = serialize_trees(trees, features)
    nodes = np.frombuffer(
        b"".join(serialized["nodes"].to_pylist()), _COMPACT_NODE_DTYPE
    )
    sizes = pc.list_value_length(trees["low_child"]).to_numpy()
    offsets = np.append(0, np.cumsum(sizes)).astype(np.int32)
    is_leaf = nodes["children"][:, 0] < 0
    local_idx = np.arange(len(nodes), dtype=np.int32) - np.repeat(offsets[:-1], sizes)
    children = np.where(is_leaf[:, None], local_idx[:, None], nodes["children"])
    feature_idx = np.where(is_leaf, -1, nodes["feature"].astype(np.int32))
    return {
        "depth": serialized["depth"],
        "input": pa.ListArray.from_arrays(offsets, feature_idx),
        "leads_to": pa.ListArray.from_arrays(2 * offsets, children.ravel()),
        "lowest": np.minimum.reduceat(
            np.where(is_leaf, nodes["number"], np.inf), offsets[:-1]
        ),
        "highest": np.maximum.reduceat(
            np.where(is_leaf, nodes["number"], -np.inf), offsets[:-1]
        ),
    }


def _take_unchecked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return ``values[indices]`` using NumPy's fastest mode. The indices must be in bounds."""
    return values.take(indices, mode="wrap")


def cache_sized_slices(count: int, elements_per_item: int) -> list[slice]:
    """Split ``count`` items into slices small enough to fit in the CPU cache."""
    step = max(1, _CHUNK_SIZE // elements_per_item)
    return [slice(start, start + step) for start in range(0, count, step)]
