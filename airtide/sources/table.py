"""A keyed Parquet or CSV table that Spark jobs can merge into safely.

Spark cannot overwrite files that it is reading, and a job that fails halfway through an overwrite
loses data. Each commit therefore writes new files and then publishes a new manifest::

    <path>/data/<id>/part-*          immutable data files
    <path>/masks/<id>/part-*         delete masks: the file names and keys of superseded rows
    <path>/versions/<number>.json    manifest: the version's files, with their slices and masks

A *slice* is a logical partition derived from the key, by default the day. A merge reads only the
files in the affected slices and adds only changed rows, so replaying it is a no-op. A file is
compacted once much of it is masked. Masked CSV files are rewritten immediately, since people read
them directly. Published files are never deleted here; :meth:`Table.files` tells a retention policy
which data to keep. A table supports one writer at a time and any number of readers.
"""

import json
import logging
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airtide.operators.keys import first_row_per_key
from airtide.schema import KEY, Schema, to_ddl, create_empty_df, validate_schema
from airtide.session import LARGE_ROW_PARQUET_OPTIONS, cached, stage
from airtide.sources import files
from airtide.sources.csv_files import read_csv, write_csv

log = logging.getLogger(__name__)

# Compact a file when its fraction of masked rows or its number of masks exceeds these limits.
MAX_MASKED_FRACTION = 0.25
MAX_MASKS = 32
# A merge also compacts the small files in its slices once there are MAX_SMALL_FILES of them.
SMALL_FILE_ROWS = 10_000
MAX_SMALL_FILES = 4


def partition_by_day(column: str) -> str:
    """Return a daily partition expression, for tables whose changes cluster in time."""
    return f"unix_date(to_date(`{column}`))"


def partition_by_hash(column: str) -> str:
    """Return a hash partition expression, for tables whose key has no time column."""
    return f"pmod(hash(`{column}`), 251)"


class DataFile(NamedTuple):
    """Manifest entry for a data file. ``masked`` counts the ``rows`` deleted by its ``masks``."""

    name: str
    slices: list[int]
    rows: int
    masked: int
    masks: list[str]

    def is_worn(self) -> bool:
        """Return whether compacting the file is cheaper than applying its masks on read."""
        return (
            self.masked > MAX_MASKED_FRACTION * self.rows or len(self.masks) > MAX_MASKS
        )


class Version(NamedTuple):
    """A committed snapshot of a table."""

    number: int
    files: list[DataFile]

    def files_with(self, slice_ids: set[int]) -> list[DataFile]:
        """Return the files that contain rows from any of the given slices."""
        return [file for file in self.files if not slice_ids.isdisjoint(file.slices)]


@dataclass(frozen=True)
class Table:
    """A stored table with one row per ``key``, created on first write."""

    spark: SparkSession
    path: str
    schema: Schema
    key: Sequence[str] = KEY
    slice_by: str = partition_by_day("datetime")
    as_csv: bool = False
    large_rows: bool = False

    def version(self) -> Version:
        """Return the current version, or version 0 before the first write.

        Version numbers are contiguous, so exponential search avoids a directory listing.
        """

        def is_missing(number: int) -> bool:
            return not files.exists(self.spark, self._version_file(number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        number = (
            bisect_left(range(upper_bound), True, upper_bound // 2 + 1, key=is_missing)
            - 1
        )
        if not number:
            return Version(0, [])
        manifest = json.loads(files.read_text(self.spark, self._version_file(number)))
        return Version(number, [DataFile(**entry) for entry in manifest])

    def files(self) -> list[str]:
        """Return the paths of the current data files, followed by their delete mask folders."""
        data_files = self.version().files
        return self._paths(file.name for file in data_files) + self._mask_paths(
            data_files
        )

    def slices(self) -> set[int]:
        """Return the slice IDs present in the current data files."""
        return {slice_id for file in self.version().files for slice_id in file.slices}

    def read(self, slice_ids: Iterable[int] | None = None) -> DataFrame:
        """Read a snapshot of the table or of the given slices. Later commits do not affect it."""
        if slice_ids is None:
            return self._read(self.version().files).drop("_file")
        requested_ids = set(slice_ids)
        df = self._read(self.version().files_with(requested_ids)).drop("_file")
        return df.filter(F.expr(self.slice_by).isin(requested_ids))

    def read_existing(self) -> DataFrame:
        """Like :meth:`read`, but raise ``FileNotFoundError`` if the table was never written."""
        if self.version().number == 0:
            raise FileNotFoundError(f"there is no table at {self.path}")
        return self.read()

    def read_near(self, df: DataFrame, version: Version | None = None) -> DataFrame:
        """Read the files that share a slice with ``df``, as of ``version`` (default: current).

        Pruning is per file, so the result may include rows from other slices.
        """
        return self._read(self._files_near(version or self.version(), df)).drop("_file")

    def overwrite(self, df: DataFrame) -> None:
        """Replace the table's contents with ``df``."""
        self._commit(self.version(), self._checked(df), kept=[])

    def insert_absent(self, df: DataFrame, interleave: bool = False) -> None:
        """Insert the rows whose key is not in the table. ``df`` must have one row per key.

        New rows go into separate files. With ``interleave``, the files overlapping their slice
        range are instead rewritten to include them, with all rows in key order.
        """
        df, base = self._checked(df), self.version()
        if not base.number:
            return self._commit(base, df, kept=[])
        with cached(
            df.join(self.read_near(df, base), [*self.key], "left_anti")
        ) as new_df:
            if not (slice_ids := self._slices_of(new_df)):
                return
            min_slice = min(slice_ids)
            max_slice = max(slice_ids)
            before = [
                file
                for file in base.files
                if not interleave or max(file.slices) < min_slice
            ]
            after = [
                file
                for file in base.files
                if interleave and min(file.slices) > max_slice
            ]
            overlapping_df = self._read(
                _exclude_files(base.files, before + after)
            ).drop("_file")
            self._commit(base, overlapping_df.unionByName(new_df), before, after)

    def upsert(self, df: DataFrame, order_by: Sequence[Column]) -> None:
        """Upsert whole rows, keeping the existing or new row that ranks first for each key.

        ``order_by`` sets the ranking, so batches may arrive out of order or more than once. The
        batch is written directly to its final files; only key and ordering columns are compared.
        """
        source_df = first_row_per_key(self._checked(df), self.key, order_by)
        base = self.version()
        if not base.number:
            return self._commit(base, source_df, kept=[])

        def find_stale(
            candidates: list[DataFile], new_files: list[DataFile]
        ) -> DataFrame | None:
            if not candidates:
                return None
            new_df = self._read(new_files)
            old_df = self._read(candidates).join(
                new_df.select(*self.key), [*self.key], "left_semi"
            )
            # File names start with their version, so the existing row wins a tie.
            rank = F.row_number().over(
                Window.partitionBy(*self.key).orderBy(*order_by, "_file")
            )
            ranked_df = old_df.unionByName(new_df).select(
                "_file", *self.key, rank.alias("_place")
            )
            return ranked_df.filter("_place > 1")

        self._change(base, source_df, find_stale)

    def replace(self, scope: DataFrame, df: DataFrame) -> None:
        """Replace the existing rows that match ``scope`` on its columns with ``df``.

        The scope's columns must determine the slice, and every row of ``df`` must be in scope.
        """

        def subtract_rows(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
            row_struct = F.struct(*self.schema)
            return left_df.join(
                right_df.select(row_struct.alias("_row")),
                row_struct == F.col("_row"),
                "left_anti",
            )

        df, base = self._checked(df), self.version()
        if not base.number:
            return self._commit(base, df, kept=[])
        old_df = self._read(self._files_near(base, scope)).join(
            scope, scope.columns, "left_semi"
        )
        # Materialize so both anti-joins see identical values, including floating-point sums.
        df = stage(df)
        self._change(
            base, subtract_rows(df, old_df), lambda *_: subtract_rows(old_df, df)
        )

    def _checked(self, df: DataFrame) -> DataFrame:
        validate_schema(df, self.schema)
        return df.select(*self.schema)

    def _slices_of(self, df: DataFrame) -> set[int]:
        return set(df.selectExpr(f"collect_set({self.slice_by})").first()[0])

    def _files_near(self, version: Version, df: DataFrame) -> list[DataFile]:
        return version.files_with(self._slices_of(df)) if version.files else []

    def _version_file(self, number: int) -> str:
        return f"{self.path}/versions/{number:010d}.json"

    def _paths(self, names: Iterable[str]) -> list[str]:
        return [f"{self.path}/{name}" for name in names]

    def _mask_paths(self, data_files: Iterable[DataFile]) -> list[str]:
        return self._paths(sorted({mask for file in data_files for mask in file.masks}))

    def _scan(self, names: Iterable[str]) -> DataFrame:
        """Read files without applying delete masks, adding the source file name as ``_file``."""
        paths = self._paths(names)
        if not paths:
            return create_empty_df(self.spark, {**self.schema, "_file": "string"})
        if self.as_csv:
            df = read_csv(self.spark, paths, self.schema)
        else:
            df = self.spark.read.schema(to_ddl(self.schema)).parquet(*paths)
        return df.withColumn("_file", F.substring_index("_metadata.file_path", "/", -3))

    def _read(self, data_files: Sequence[DataFile]) -> DataFrame:
        """Read files with :meth:`_scan` and apply their delete masks."""
        df = self._scan(file.name for file in data_files)
        mask_paths = self._mask_paths(data_files)
        if not mask_paths:
            return df
        row_ids_df = df.select("_file", *self.key)
        deletes_df = self.spark.read.schema(row_ids_df.schema).parquet(*mask_paths)
        return df.join(deletes_df, row_ids_df.columns, "left_anti").select(*df.columns)

    def _write(self, df: DataFrame, folder: str) -> list[DataFile]:
        """Write ``df`` to a new table folder and return manifest entries for non-empty files."""
        sliced_df = df.withColumn("_slice", F.expr(self.slice_by))
        if self.as_csv:
            # Range partitioning keeps each location in time order across files.
            partitioned_df = sliced_df.repartitionByRange("_slice", *self.key)
        else:
            # Rebalancing merges small slices into one file and splits large ones over many.
            partitioned_df = sliced_df.hint("rebalance", "_slice")
        sorted_df = partitioned_df.sortWithinPartitions(*self.key).select(*self.schema)
        if self.as_csv:
            write_csv(sorted_df, f"{self.path}/{folder}")
        else:
            options = LARGE_ROW_PARQUET_OPTIONS if self.large_rows else {}
            sorted_df.write.options(**options).parquet(f"{self.path}/{folder}")
        stats = self._scan([folder]).groupBy("_file")
        stats = stats.agg(
            F.expr(f"sort_array(collect_set({self.slice_by}))"), F.count("*")
        )
        return [DataFile(*row, 0, []) for row in sorted(stats.collect())]

    def _write_mask(self, stale_df: DataFrame, mask: str) -> dict[str, int]:
        """Write a delete mask for ``stale_df`` and return the number of masked rows per file."""
        row_ids_df = stale_df.select("_file", *self.key)
        path = f"{self.path}/{mask}"
        row_ids_df.write.parquet(path)
        mask_df = self.spark.read.schema(row_ids_df.schema).parquet(path)
        return dict(mask_df.groupBy("_file").count().collect())

    def _change(
        self,
        base: Version,
        new_df: DataFrame,
        find_stale: Callable[[list[DataFile], list[DataFile]], DataFrame | None],
    ) -> None:
        """Add ``new_df`` and delete stale rows, skipping the commit if nothing changes.

        ``find_stale`` receives the existing files in the affected slices and the new files.
        """
        folder, mask = (f"{kind}/{_new_id(base)}" for kind in ("data", "masks"))
        added = self._write(new_df, folder)
        candidates = base.files_with(
            {slice_id for file in added for slice_id in file.slices}
        )
        stale_df = find_stale(candidates, added)
        counts = {} if stale_df is None else self._write_mask(stale_df, mask)
        existing, added = (
            _apply_delete_mask(group, mask, counts) for group in (base.files, added)
        )
        manifest = []
        if added or existing != base.files:
            to_compact = [
                file
                for file in existing
                if file.is_worn() or self.as_csv and file.masked
            ]
            to_compact += [file for file in added if file.masked]
            if (
                sum(file.rows < SMALL_FILE_ROWS for file in candidates)
                >= MAX_SMALL_FILES
            ):
                to_compact += [
                    file for file in candidates + added if file.rows < SMALL_FILE_ROWS
                ]
            manifest = _exclude_files(existing + added, to_compact)
            if files_to_rewrite := _exclude_files(existing + added, manifest):
                manifest += self._write(
                    self._read(files_to_rewrite), f"data/{_new_id(base)}"
                )
            self._publish(base, manifest)
        in_use = {
            name
            for file in manifest
            for name in (file.name.rpartition("/")[0], *file.masks)
        }
        # Safe to delete: this call created these folders, and no version references them.
        for unused_path in self._paths({folder, mask} - in_use):
            filesystem, hadoop_path = files.locate(self.spark, unused_path)
            filesystem.delete(hadoop_path, True)

    def _commit(
        self,
        base: Version,
        df: DataFrame,
        kept: list[DataFile],
        after: Sequence[DataFile] = (),
    ) -> None:
        self._publish(base, [*kept, *self._write(df, f"data/{_new_id(base)}"), *after])

    def _publish(self, base: Version, manifest: list[DataFile]) -> None:
        path = self._version_file(base.number + 1)
        files.publish_text(
            self.spark, path, json.dumps([file._asdict() for file in manifest])
        )
        rows_written = sum(file.rows for file in _exclude_files(manifest, base.files))
        log.info("published %s: %d rows written", path, rows_written)


def _apply_delete_mask(
    data_files: Iterable[DataFile], mask: str, counts: dict[str, int]
) -> list[DataFile]:
    """Add a delete mask and its row counts to manifest entries, dropping fully masked files."""
    updated_files = (
        (
            file._replace(
                masked=file.masked + counts[file.name], masks=[*file.masks, mask]
            )
            if file.name in counts
            else file
        )
        for file in data_files
    )
    return [file for file in updated_files if file.masked < file.rows]


def _new_id(base: Version) -> str:
    return f"{base.number + 1:010d}-{uuid.uuid4().hex[:12]}"


def _exclude_files(
    data_files: Iterable[DataFile], excluded: Iterable[DataFile]
) -> list[DataFile]:
    excluded_names = {file.name for file in excluded}
    return [file for file in data_files if file.name not in excluded_names]
