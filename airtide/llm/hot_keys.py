"""Salted joins for skewed keys, where a few key values hold a large share of all rows.

Only hot keys are salted, each in proportion to its row count. The other side of the join therefore
grows by one row per salt bucket, instead of being replicated in full.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtide.operators.keys import MAX_BROADCAST_ROWS
from airtide.session import stage

# Target number of rows of a single key per task.
KEY_ROWS_SETTING = "spark.airtide.keyRows"
DEFAULT_KEY_ROWS = 50_000


@dataclass(frozen=True)
class HotKeys:
    """Values of ``key`` too frequent for one task, if any, with salt counts in ``_salts``."""

    key: list[str]
    salts: DataFrame | None

    @classmethod
    def among(cls, key_sizes: DataFrame, *key: str) -> "HotKeys":
        """Find hot keys, given one row per key with its row count (or an upper bound) in ``size``.

        The hot keys are broadcast. If they exceed the broadcast limit, only the largest are kept;
        any remaining key then holds at most a few millionths of all rows.
        """
        rows_per_task = int(
            key_sizes.sparkSession.conf.get(KEY_ROWS_SETTING, str(DEFAULT_KEY_ROWS))
        )
        hot_keys = key_sizes.filter(F.col("size") > rows_per_task)
        if not hot_keys.count():
            return cls([*key], None)
        top_keys = (
            hot_keys.select(*key, "size")
            .orderBy(F.desc("size"))
            .limit(MAX_BROADCAST_ROWS)
        )
        num_salts = F.ceil(F.col("size") / rows_per_task).alias("_salts")
        return cls([*key], stage(top_keys.select(*key, num_salts)))

    def join(
        self, df: DataFrame, lookup: DataFrame, salt_by: str, how: str = "inner"
    ) -> DataFrame:
        """Join ``df``, the side whose keys were counted, to a ``lookup`` with one row per key.

        ``salt_by`` names a column of ``df`` that varies within a key. ``how`` must be an inner join
        or any kind of left join.
        """
        if self.salts is None:
            return df.join(lookup, self.key, how)
        hot_keys = F.broadcast(self.salts)
        num_salts = F.coalesce("_salts", F.lit(1))
        row_salt = F.pmod(F.xxhash64(salt_by), num_salts)
        all_salts = F.sequence(F.lit(0), num_salts - 1)
        salted_df = df.join(hot_keys, self.key, "left").withColumn("_salts", row_salt)
        replicated_lookup = lookup.join(hot_keys, self.key, "left").withColumn(
            "_salts", F.explode(all_salts)
        )
        return salted_df.join(replicated_lookup, [*self.key, "_salts"], how).drop(
            "_salts"
        )
