"""Replay stored tables into a watermarked stream in time order.

Backlog files are unordered, so a watermark would drop most of their rows. A replay splits the
tables into time-range batches (*waves*) at shared quantiles of a time column, in one pass per table.
The job processes one wave per run, so it holds at most one wave in addition to its own state.
"""

import math
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtide.functions.clock import to_event_time
from airtide.session import input_bytes, overriding, create_scratch_folder
from airtide.sources import files
from airtide.streaming.runner import Job

# Target on-disk bytes per core in each wave.
_BATCH_BYTES_PER_CORE = 16 << 20
_SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"
_NO_DATA_BATCHES_CONF = "spark.sql.streaming.noDataMicroBatches.enabled"


class StreamReplay:
    """Replays each of ``tables`` as a stream. The time column ``by`` must not contain nulls.

    There are at least ``min_waves`` waves, unless timestamps are tied, and more for large tables.
    """

    def __init__(self, tables: Sequence[DataFrame], by: str, min_waves: int = 3):
        self._tables = tables
        self._by = by
        self._min_waves = min_waves
        self._spark = tables[0].sparkSession
        self._folders = [create_scratch_folder(self._spark, "replay") for _ in tables]
        self.streams = [
            self._spark.readStream.schema(table.schema).parquet(f"{folder}/landed/*")
            for table, folder in zip(tables, self._folders)
        ]

    def waves(self) -> Iterator[int]:
        """Publish the waves one at a time, yielding the number remaining after each.

        No query may read the streams while a wave is being published.
        """
        event_time = F.unix_micros(to_event_time(F.col(self._by)))
        bounds = self._cuts(event_time)
        wave_col = F.size(
            F.filter(
                F.lit(bounds).cast("array<bigint>"), lambda bound: bound < event_time
            )
        )
        for table, folder in zip(self._tables, self._folders):
            table.withColumn("wave", wave_col).write.parquet(
                f"{folder}/cut", partitionBy="wave"
            )
        for wave in range(len(bounds) + 1):
            for folder in self._folders:
                if files.exists(
                    self._spark, staged_path := f"{folder}/cut/wave={wave}"
                ):
                    files.publish_folder(
                        self._spark, staged_path, f"{folder}/landed/{wave}"
                    )
            yield len(bounds) - wave

    def feed(self, job: Job) -> None:
        """Run ``job``, which reads the replay streams, once per wave.

        Shuffle partitions are capped at one per core, because adaptive execution does not coalesce
        state partitions and each writes files in every batch. Only the last wave needs a no-data
        micro-batch to evict state; for earlier waves, the next wave triggers eviction.
        """
        spark = self._spark
        num_partitions = min(
            int(spark.conf.get(_SHUFFLE_PARTITIONS_CONF)),
            spark.sparkContext.defaultParallelism,
        )
        with overriding(spark, _SHUFFLE_PARTITIONS_CONF, num_partitions):
            for remaining in self.waves():
                with overriding(spark, _NO_DATA_BATCHES_CONF, not remaining):
                    job.run()

    def _cuts(self, event_time: Column) -> list[int]:
        """Return the inclusive upper time bound of every wave except the last."""
        wave_bytes = _BATCH_BYTES_PER_CORE * self._spark.sparkContext.defaultParallelism
        num_waves = max(
            self._min_waves, math.ceil(sum(map(input_bytes, self._tables)) / wave_bytes)
        )
        probabilities = [wave / num_waves for wave in range(1, num_waves + 1)]
        quantiles = (
            self._tables[0]
            .agg(F.percentile_approx(event_time, probabilities, 100 * num_waves))
            .first()[0]
        )
        return sorted(set(quantiles or []))[:-1]
