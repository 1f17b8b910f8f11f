"""Build a prefix trie over conversation turns and measure the savings from sharing prefixes.

1. Each turn is replaced by a 128-bit hash of the conversation up to that turn, so no text is
   shuffled. Identical conversations are deduplicated into one weighted path.
2. A bounded sample of the paths forms the *top trie* (``_Crown``), a broadcast z-fast trie. Fat
   binary search finds each path's longest matching prefix in it.
3. Paths that exit the top trie by the same turn form an independent branch. Branches are small,
   because a prefix shared by many paths appears in the sample. Tasks insert whole branches into
   z-fast tries, in batches, and expand the compressed edges to one node per turn.
4. Spark aggregates the branches per top trie node, and the top trie is expanded with those totals.

The sample only affects load balancing. The result is the same for any sample.

A very long conversation is split into one path per segment. Segments that start at the same node
form a trie below that *boundary* node, whose totals are propagated to the preceding segments.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtide.llm.batches import (
    flatten_bytes,
    sizes_to_offsets,
    prepare_workers,
    to_binary_array,
)
from airtide.llm.turn_segments import ROOT_ID, build_hashed_segments
from airtide.llm.z_fast import PREFIX_DTYPE, PrefixIndex, SubtreeStats, Paths, ZFastTrie
from airtide.schema import to_ddl
from airtide.session import stage

NODE_SCHEMA = {
    "node_id": "binary",
    "parent_id": "binary",
    **dict.fromkeys(
        ["depth", "parent_conv_id", "turn_bytes", *SubtreeStats._fields], "bigint"
    ),
}

_MAX_TURNS_PER_TASK = 2_000_000
# Statistics for the subtree below a path's last node.
_SUBTREE_COLUMNS = ("n_children", "n_leaves", "saved_bytes")


class PrefixTrie(NamedTuple):
    """A prefix trie stored as two DataFrames.

    ``nodes`` has one row per distinct prefix of ``depth`` turns, with its ``node_id``,
    ``parent_id``, ``n_children`` and ``turn_bytes`` (the UTF-8 size of its last turn's text).
    ``n_convs`` counts the conversations with that prefix, ``conv_id`` is their smallest id, and
    ``parent_conv_id`` is the parent's ``conv_id``. ``n_leaves`` and ``saved_bytes`` cover the
    subtree, including the node itself; ``saved_bytes`` is the text saved by storing each node's
    turn once instead of ``n_convs`` times.

    ``ends`` maps each ``conv_id`` to the ``node_id`` where the conversation ends.
    """

    nodes: DataFrame
    ends: DataFrame


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    crown_share: float = 1 / 16,
    max_crown_turns: int = 1_000_000,
    segment_turns: int = 10_000,
) -> PrefixTrie:
    """Build a prefix trie from ``turns`` (``conv_id``, ``turn``, ``role`` and ``text``).

    Turns are ordered by ``turn``, nulls first, with ties broken deterministically by hash.
    Duplicate rows count as repeated turns. A null role or text is treated as empty, and texts are
    never truncated. Extra columns and rows with a null ``conv_id`` are ignored. Any ``conv_id`` in
    ``conversations`` that has no turns ends at the root. Empty input produces no nodes.

    Conversations are split into rows of up to ``segment_turns`` turns, at 20 bytes per turn. The
    top trie samples a ``crown_share`` fraction of the distinct rows, capped at ``max_crown_turns``
    turns. None of these three parameters affects the result.
    """
    prepare_workers(turns.sparkSession)
    segments = stage(build_hashed_segments(turns, conversations, segment_turns))
    build_nodes = partial(_build_nodes, crown_share, max_crown_turns)
    if segments.filter("goes_on").count():
        nodes = _build_nodes_across_segments(segments, segment_turns, build_nodes)
    else:
        nodes = build_nodes(
            segments.withColumns(dict.fromkeys(_SUBTREE_COLUMNS, F.lit(0)))
        )
    return PrefixTrie(
        nodes, segments.filter("NOT goes_on").select("conv_id", "node_id")
    )


def _build_nodes_across_segments(
    segments: DataFrame,
    segment_turns: int,
    build_nodes: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Build the nodes for conversations with any number of segments, in three passes.

    The first pass aggregates the segments directly below each boundary node. Those totals are
    assigned to the smallest ``conv_id`` that crosses the boundary and propagated to all its earlier
    segments, so each ancestor counts them once. The other two passes use these subtree statistics
    to build the nodes of the first segments and of the later segments.
    """
    boundary_id_expr = "unhex(md5({}))".format
    segment_key = ["conv_id", "segment"]
    later_segments = segments.filter("segment > 0")
    rerooted = later_segments.selectExpr(
        *segment_key,
        *(
            "goes_on",
            "node_id",
            "length + 1 AS length",
            "array(0) || turn_bytes AS turn_bytes",
        ),
        f"array(X'{ROOT_ID.hex()}', {boundary_id_expr('prefixes[0]')}) || slice(prefixes, 2, length) prefixes",
    )
    initial_stats = dict.fromkeys(_SUBTREE_COLUMNS, F.lit(0)) | {
        "n_children": F.col("goes_on").cast("int")
    }
    boundary_nodes = build_nodes(rerooted.withColumns(initial_stats)).filter(
        "depth = 1"
    )
    over_clause = "OVER (PARTITION BY conv_id ORDER BY segment DESC)"
    subtree_stats = stage(
        rerooted.selectExpr(
            "conv_id", "segment - 1 AS segment", "prefixes[1] AS node_id"
        )
        .join(boundary_nodes, ["conv_id", "node_id"], "left")
        .selectExpr(
            *segment_key,
            "n_children",
            *(f"sum({c}) {over_clause} AS {c}" for c in _SUBTREE_COLUMNS[1:]),
        )
    )
    first_segment_nodes, later_segment_nodes = (
        build_nodes(
            stage(
                paths.join(subtree_stats, segment_key, "left").fillna(
                    0, _SUBTREE_COLUMNS
                )
            )
        )
        for paths in (segments.filter("segment = 0"), rerooted)
    )
    node_positions = later_segments.selectExpr(
        "*", "explode(sequence(1, length)) AS step"
    ).selectExpr(
        *("conv_id", "prefixes[step] AS node_id", "prefixes[step - 1] AS parent_id"),
        f"segment * {segment_turns} + step AS depth",
    )
    # Conversations that end exactly at a boundary belong to its node without crossing it.
    boundary_conv_ids = (
        segments.filter(F.col("length") == segment_turns)
        .groupBy(F.expr(boundary_id_expr("node_id")).alias("parent_id"))
        .agg(F.min("conv_id").alias("seam_conv_id"))
    )
    return first_segment_nodes.unionByName(
        later_segment_nodes.filter("depth > 1")
        .join(boundary_conv_ids, "parent_id", "left")
        .withColumn("parent_conv_id", F.coalesce("seam_conv_id", "parent_conv_id"))
        .drop("parent_id", "depth")
        .join(node_positions, ["conv_id", "node_id"])
        .select(*NODE_SCHEMA)
    )


def _build_nodes(
    crown_share: float, max_crown_turns: int, segments: DataFrame
) -> DataFrame:
    """Build the nodes for paths from the root, given the subtree statistics below each path."""
    spark = segments.sparkSession
    paths = segments.groupBy("node_id", "prefixes", "turn_bytes").agg(
        F.min("conv_id").alias("conv_id"),
        F.count("*").alias("n_convs"),
        *(F.sum(name).alias(name) for name in _SUBTREE_COLUMNS),
    )
    total_turns = segments.agg(F.sum(F.col("length") + 1)).first()[0] or 1
    fraction = min(crown_share, max_crown_turns / total_turns)
    top_trie = spark.sparkContext.broadcast(
        _Crown.of(_sample_conversations(segments, fraction, max_crown_turns))
    )

    @F.arrow_udf("int")
    def find_exit_depth(prefixes: pa.Array) -> pa.Array:
        return pa.array(top_trie.value.trie.locate(_paths(prefixes))[1], pa.int32())

    routed_paths = stage(paths.withColumn("base", find_exit_depth("prefixes")))
    exits_top_trie = F.expr("base + 1 < size(prefixes)")
    n_partitions = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(total_turns / _MAX_TURNS_PER_TASK),
    )
    branch_nodes = stage(
        routed_paths.filter(exits_top_trie)
        .selectExpr(
            "xxhash64(prefixes[base + 1]) AS branch",
            *(
                f"slice({c}, base + 1, size({c})) AS {c}"
                for c in ("prefixes", "turn_bytes")
            ),
            *("base", *SubtreeStats._fields),
        )
        .repartition(n_partitions, "branch")
        .sortWithinPartitions("branch")
        .mapInArrow(_expand_branches, to_ddl(NODE_SCHEMA))
    )
    stats = _aggregate_top_trie_stats(
        routed_paths.filter(~exits_top_trie),
        branch_nodes.filter("parent_conv_id IS NULL"),
    )
    # There is at most one stats row per turn in the top trie, so both fit in a single task.
    top_nodes = stage(
        stats.repartition(1).mapInArrow(
            partial(_expand_top_trie, top_trie), to_ddl(NODE_SCHEMA)
        )
    )
    parent_lookup = top_nodes.selectExpr(
        "node_id AS parent_id", "conv_id AS fork_conv_id"
    )
    linked_branch_nodes = branch_nodes.join(
        F.broadcast(parent_lookup), "parent_id", "left"
    ).withColumn("parent_conv_id", F.coalesce("parent_conv_id", "fork_conv_id"))
    return top_nodes.unionByName(linked_branch_nodes.select(*NODE_SCHEMA))


class _Crown(NamedTuple):
    paths: Paths
    turn_bytes: np.ndarray
    trie: ZFastTrie

    @classmethod
    def of(cls, sample: pa.Table) -> "_Crown":
        root = pa.table({"prefixes": [[ROOT_ID]], "turn_bytes": [[0]]}, sample.schema)
        sample = pa.concat_tables([root, sample])
        paths = _paths(sample["prefixes"])
        return cls(
            paths, np.asarray(pc.list_flatten(sample["turn_bytes"])), ZFastTrie(paths)
        )


def _sample_conversations(
    segments: DataFrame, fraction: float, max_turns: int
) -> pa.Table:
    """Sample about ``fraction`` of the distinct conversations, up to ``max_turns`` total turns."""
    sampled = segments.filter(
        F.pmod(F.xxhash64("node_id"), F.lit(1 << 40)) < fraction * (1 << 40)
    )
    return (
        sampled.select("node_id", "length", "prefixes", "turn_bytes")
        .filter(F.col("length") < max_turns)
        .distinct()
        .withColumn("so_far", F.expr("sum(length + 1) OVER (ORDER BY node_id)"))
        .filter(F.col("so_far") <= max_turns)
        .select("prefixes", "turn_bytes")
        .toArrow()
    )


def _aggregate_top_trie_stats(
    terminal_paths: DataFrame, branch_roots: DataFrame
) -> DataFrame:
    """Aggregate, per top trie node, the paths that end at it and the branches that leave it."""
    sum_columns = SubtreeStats._fields[1:]
    branch_stats = branch_roots.withColumns(
        {"node_id": F.col("parent_id"), "n_children": F.lit(1)}
    )
    return (
        branch_stats.select("node_id", *SubtreeStats._fields)
        .unionByName(terminal_paths.select("node_id", *SubtreeStats._fields))
        .groupBy("node_id")
        .agg(
            F.min("conv_id").alias("conv_id"),
            *(F.sum(name).alias(name) for name in sum_columns),
        )
    )


def _expand_branches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Expand sorted branches into nodes, leaving ``parent_conv_id`` null for branch roots."""
    for rows in _rebatch_by_branch(batches):
        paths = _paths(rows["prefixes"])
        turn_bytes = np.asarray(pc.list_flatten(rows["turn_bytes"]))
        stats = SubtreeStats(*(rows[name].to_numpy() for name in SubtreeStats._fields))
        nodes = ZFastTrie(paths).expand(paths, stats, turn_bytes)
        nodes["parent_conv_id"] = pa.array(
            nodes["parent_conv_id"], mask=nodes["depth"] == 1
        )
        nodes["depth"] += np.repeat(rows["base"].to_numpy(), paths.length + 1)[
            nodes["place"]
        ]
        # Drop the first node, a placeholder for these branches' parents in the top trie.
        yield _to_node_batch(nodes, paths.prefixes, turn_bytes).slice(1)


def _rebatch_by_branch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch sorted rows so that no ``branch`` is split across tables."""
    buffered = []
    for batch in filter(len, batches):
        branch = batch["branch"].to_numpy()
        if last_start := branch.searchsorted(branch[-1]):
            yield pa.Table.from_batches([*buffered, batch.slice(0, last_start)])
            buffered = []
        buffered.append(batch.slice(last_start))
    if buffered:
        yield pa.Table.from_batches(buffered)


def _expand_top_trie(
    top_trie: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    if batches := list(filter(len, batches)):
        stats, (sampled, turn_bytes, _) = pa.Table.from_batches(batches), top_trie.value
        positions = PrefixIndex(sampled.prefixes).find(
            flatten_bytes(stats["node_id"])[0].view(PREFIX_DTYPE)
        )
        start = sampled.start[sampled.start.searchsorted(positions, side="right") - 1]
        paths = Paths(sampled.prefixes, start, positions - start)
        stats = SubtreeStats(*(stats[name].to_numpy() for name in SubtreeStats._fields))
        nodes = ZFastTrie(paths).expand(paths, stats, turn_bytes)
        nodes["parent_conv_id"] = pa.array(
            nodes["parent_conv_id"], mask=nodes["depth"] == 0
        )
        yield _to_node_batch(nodes, sampled.prefixes, turn_bytes)


def _paths(prefixes: pa.Array | pa.ChunkedArray) -> Paths:
    sizes = np.asarray(pc.list_value_length(prefixes), np.int64)
    hashes = flatten_bytes(pc.list_flatten(prefixes))[0].view(PREFIX_DTYPE)
    return Paths(hashes, sizes_to_offsets(sizes)[:-1], sizes - 1)


def _to_node_batch(
    nodes: dict, prefixes: np.ndarray, turn_bytes: np.ndarray
) -> pa.RecordBatch:
    positions = nodes["place"]
    offsets = np.arange(len(nodes["place"]) + 1)
    derived_columns = {
        "node_id": to_binary_array(prefixes[positions], offsets),
        "parent_id": pc.if_else(
            nodes["depth"] > 0, to_binary_array(prefixes[positions - 1], offsets), None
        ),
        "turn_bytes": turn_bytes[positions].astype(np.int64),
    }
    return pa.record_batch(
        {name: (nodes | derived_columns)[name] for name in NODE_SCHEMA}
    )
