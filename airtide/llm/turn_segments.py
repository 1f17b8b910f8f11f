"""Compute conversation prefix hashes, split into *segments* with a bounded number of turns.

Each half of a prefix hash is the cumulative XOR of a hash of each turn and its depth. A segment can
therefore be hashed independently and needs only two values from the preceding segments, so no task
has to hold or sort a whole conversation that is longer than one segment.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtide.llm.z_fast import PREFIX_DTYPE
from airtide.operators.keys import lookup_join, with_row_index
from airtide.session import stage

ROOT_ID = bytes(PREFIX_DTYPE.itemsize)

_HASH_HALF_COLUMNS = ("half_1", "half_2")
_TURN_ORDER = ("turn", *_HASH_HALF_COLUMNS)


def build_hashed_segments(
    turns: DataFrame, conversations: DataFrame | None, segment_turns: int
) -> DataFrame:
    """Return one row per ``conv_id`` and 0-based ``segment``; ``goes_on`` is true if more follow.

    ``prefixes`` and ``turn_bytes`` begin with the segment's start node, followed by ``length``
    more elements. The last prefix is the segment's ``node_id``. The texts are read only once.
    """
    role, text = (f"coalesce(string({name}), '')" for name in ("role", "text"))
    hashed_turns = stage(
        turns.selectExpr(
            "bigint(conv_id) AS conv_id",
            "turn",
            f"octet_length({text}) AS bytes",
            *(
                f"xxhash64({salt}, {role}, {text}) AS {half}"
                for salt, half in enumerate(_HASH_HALF_COLUMNS, 1)
            ),
        ).filter("conv_id IS NOT NULL")
    )
    short_df, long_df = assign_turn_depths(hashed_turns, _TURN_ORDER, segment_turns)
    segments = _whole(short_df)
    if long_df is not None:
        segments = segments.unionByName(
            _segment_long_conversations(long_df, segment_turns)
        )
    if conversations is not None:
        conv_ids = (
            conversations.selectExpr("bigint(conv_id) AS conv_id").dropna().distinct()
        )
        empty_convs = conv_ids.join(
            hashed_turns.select("conv_id").distinct(), "conv_id", "left_anti"
        )
        empty_segments = empty_convs.selectExpr(
            "*", "0L AS segment", "false AS goes_on"
        )
        segments = segments.unionByName(empty_segments, allowMissingColumns=True)

    def build_prefix_sql(*local_halves: str) -> str:
        global_halves = (
            f"{local} ^ coalesce({half}, 0L)"
            for local, half in zip(local_halves, _HASH_HALF_COLUMNS)
        )
        return f"""unhex({" || ".join(f"lpad(hex({half}), 16, '0')" for half in global_halves)})"""

    step_prefixes = (
        f"transform(steps, step -> {build_prefix_sql('step.half_1', 'step.half_2')})"
    )
    return segments.selectExpr(
        *("conv_id", "segment", "goes_on"),
        f"array({build_prefix_sql('0L', '0L')}) || coalesce({step_prefixes}, array()) AS prefixes",
        "array(0) || coalesce(steps.bytes, array()) AS turn_bytes",
    ).selectExpr(
        "*", "size(prefixes) - 1 AS length", "element_at(prefixes, -1) AS node_id"
    )


def assign_turn_depths(
    turns: DataFrame, order_by: Sequence[str], max_task_turns: int
) -> tuple[DataFrame, DataFrame | None]:
    """Add a 1-based ``depth``, ordered by ``order_by``, and split ``turns`` by conversation length.

    The first result holds conversations of up to ``max_task_turns`` turns, each sorted in one task.
    The second holds longer ones, numbered in parallel by range, or is None if there are none.
    """
    depth = F.expr(
        f"bigint(row_number() OVER (PARTITION BY conv_id ORDER BY {', '.join(order_by)}))"
    )
    long_convs = stage(
        turns.groupBy("conv_id").count().filter(F.col("count") > max_task_turns)
    )
    if long_convs.isEmpty():
        return turns.withColumn("depth", depth), None
    short_df, long_df = (
        lookup_join(turns, long_convs, ["conv_id"], "turn", how)
        for how in ("anti", "semi")
    )
    # Add a tiebreaker, generated once on write, so that range partitioning can split duplicate rows.
    sort_key = F.struct(
        "conv_id", *order_by, F.monotonically_increasing_id().alias("copy")
    )
    keyed = stage(long_df.withColumn("order", sort_key).drop("conv_id", *order_by))
    indexed = stage(with_row_index(keyed, "order", "place")).select("order.*", "*")
    first_indices = stage(indexed.groupBy("conv_id").agg(F.min("place").alias("first")))
    long_with_depth = lookup_join(
        indexed, first_indices, ["conv_id"], "place"
    ).selectExpr(*turns.columns, "bigint(place) - first + 1 AS depth")
    return short_df.withColumn("depth", depth), long_with_depth


def _whole(turns: DataFrame) -> DataFrame:
    """Build the segments of conversations that fit in a single segment."""
    return _collect_segment_steps(turns, "conv_id").selectExpr(
        "*",
        "0L AS segment",
        "false AS goes_on",
        *(f"0L AS {half}" for half in _HASH_HALF_COLUMNS),
    )


def _segment_long_conversations(turns: DataFrame, segment_turns: int) -> DataFrame:
    """Split long conversations into segments, each with both halves of its starting prefix hash."""
    segmented_turns = turns.selectExpr(
        "*", f"(depth - 1) DIV {segment_turns} AS segment"
    )
    steps = stage(_collect_segment_steps(segmented_turns, "conv_id", "segment"))
    window = "PARTITION BY conv_id ORDER BY segment"
    preceding_window = f"{window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    start_hashes = steps.selectExpr(
        *("conv_id", "segment"),
        f"lead(segment) OVER ({window}) IS NOT NULL AS goes_on",
        *(
            f"bit_xor(element_at(steps.{h}, -1)) OVER ({preceding_window}) AS {h}"
            for h in _HASH_HALF_COLUMNS
        ),
    )
    return steps.join(start_hashes, ["conv_id", "segment"])


def _collect_segment_steps(turns: DataFrame, *segment_keys: str) -> DataFrame:
    """Collect each segment's ``steps``: every turn's byte count and running hash in the segment."""
    running_window = f"PARTITION BY {', '.join(segment_keys)} ORDER BY depth ROWS UNBOUNDED PRECEDING"
    halves = (
        f"bit_xor(xxhash64({half}, depth)) OVER ({running_window}) AS {half}"
        for half in _HASH_HALF_COLUMNS
    )
    return (
        turns.selectExpr(*segment_keys, "depth", "bytes", *halves)
        .groupBy(*segment_keys)
        .agg(
            F.sort_array(
                F.collect_list(F.struct("depth", "bytes", *_HASH_HALF_COLUMNS))
            ).alias("steps")
        )
    )
