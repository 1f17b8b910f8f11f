"""Comparing the members of hash buckets in bounded tiles, without ever listing their pairs.

A member is a row with an ``id``, the ``bucket`` it falls into under one ``band`` of hashes, and a
``group``: null, or shared with members that it need not be compared with. A crowded bucket is cut
into blocks, and a task gets two blocks at a time. Blocks of the bucket's largest group never meet,
so a huge group of copies costs work in proportion to its size and not to its square.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtide.llm.components import label_local_components
from airtide.llm.hot_keys import HotKeys
from airtide.session import stage

CandidateFilter = Callable[[pa.Table, pa.Table], np.ndarray]
CandidateVerifier = Callable[[pa.Table, pa.Table, np.ndarray], np.ndarray]

TILE = ("band", "bucket", "row_block", "column_block")


def deal(members: DataFrame, block_rows: int) -> DataFrame:
    """``members`` once for each tile that needs them, with their ``block`` and the tile's two.

    Any two members of a bucket that are not in one group meet in exactly one tile. Blocks expect at
    most ``block_rows`` members.
    """
    grouped = F.when(F.col("group").isNotNull(), F.struct("count", "group"))
    size = F.col("size")
    major = F.coalesce("largest.count", F.lit(0))
    crowded = size > block_rows
    layout = stage(
        members.groupBy("band", "bucket", "group")
        .count()
        .groupBy("band", "bucket")
        .agg(F.sum("count").alias("size"), F.max(grouped).alias("largest"))
        .filter(size > F.greatest(major, F.lit(1)))
        .select(
            *("band", "bucket", "size"),
            F.when(crowded, F.col("largest.group")).alias("major"),
            F.ceil((size - major) / block_rows).alias("minor_blocks"),
            F.when(crowded, F.ceil(major / block_rows))
            .otherwise(0)
            .alias("major_blocks"),
        )
    )
    in_major = F.col("group") == F.col("major")
    spread = F.xxhash64("id")
    minors = F.col("minor_blocks")
    majors = F.col("major_blocks")
    block = F.when(in_major, minors + F.pmod(spread, majors)).otherwise(
        F.pmod(spread, minors)
    )
    partners = F.sequence(
        F.lit(0), F.when(in_major, minors).otherwise(minors + majors) - 1
    )
    return (
        HotKeys.among(layout, "band", "bucket")
        .join(members, layout.drop("size"), "id")
        .select(
            *members.columns, block.alias("block"), F.explode(partners).alias("partner")
        )
        .withColumn("row_block", F.least("block", "partner"))
        .withColumn("column_block", F.greatest("block", "partner"))
        .drop("partner")
        # Rows partitioned by bucket for the join would pass as grouped by tile, all in one task.
        .repartition(*TILE)
    )


def find_edges_in_tiles(
    members: DataFrame,
    payloads: DataFrame,
    screen: CandidateFilter,
    confirm: CandidateVerifier,
    block_rows: int,
) -> DataFrame:
    """Per tile and linked member: ``id``, its ``n_links`` there and the ``other`` id they lead to.

    ``screen`` sees only the members' own small columns and says which pairs of two blocks may be
    similar. Just the members of such pairs are joined with their large ``payloads``, by ``id``, and
    ``confirm`` says which of those pairs are.
    """

    def candidates(tile: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        rows, columns = (
            np.flatnonzero(pc.equal(tile["block"], tile[side])) for side in TILE[2:]
        )
        groups = pc.coalesce(tile["group"], tile["id"]).to_numpy()
        apart = groups[rows, None] != groups[columns]
        pairs = screen(tile.take(rows), tile.take(columns)) & apart
        on_diagonal = tile["row_block"][0] == tile["column_block"][0]
        return rows, columns, np.triu(pairs) if on_diagonal else pairs

    def shortlist(tile: pa.Table) -> pa.Table:
        if (
            tile["row_block"][0] != tile["column_block"][0]
            and len(tile["block"].unique()) < 2
        ):
            return tile[:0]
        tile = tile.sort_by("id")
        rows, columns, pairs = candidates(tile)
        return tile.take(
            np.union1d(rows[pairs.any(axis=1)], columns[pairs.any(axis=0)])
        )

    def link(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("id")
        rows, columns, pairs = candidates(tile)
        left, right = np.nonzero(confirm(tile.take(rows), tile.take(columns), pairs))
        left = rows[left]
        right = columns[right]
        ids = tile["id"].to_numpy()
        n_links = np.bincount(np.concatenate([left, right]), minlength=len(tile))
        other = ids[label_local_components(len(tile), left, right)]
        return pa.table({"id": ids, "n_links": n_links, "other": other}).filter(
            n_links > 0
        )

    dealt = deal(members, block_rows)
    columns = ", ".join(f"`{name}` {kind}" for name, kind in dealt.dtypes)
    return (
        dealt.groupBy(*TILE)
        .applyInArrow(shortlist, columns)
        .join(payloads, "id")
        .groupBy(*TILE)
        .applyInArrow(link, "id long, n_links long, other long")
    )


def shares_earlier_band(
    row_keys: np.ndarray, column_keys: np.ndarray, pairs: np.ndarray
) -> np.ndarray:
    """Which of the ``pairs`` share a bucket in an earlier band, given their keys in those bands."""
    met = np.zeros_like(pairs)
    left, right = np.nonzero(pairs)
    for mine, theirs in zip(row_keys.T, column_keys.T):
        shared = mine[left] == theirs[right]
        met[left[shared], right[shared]] = True
        left, right = left[~shared], right[~shared]
    return met
