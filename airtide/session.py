"""Spark session setup, staging of intermediate results, and concurrent actions."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from io import BytesIO
from pathlib import Path
from threading import Lock
from zipfile import ZIP_DEFLATED, ZipFile

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from airtide.sources import files

_SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    # One job generates more classes than the default cache holds, and an evicted class has to be
    # compiled and warmed up again by the next job or micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Parquet options for megabyte-sized rows. By default a writer buffers 100 rows before a size check.
LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": "false",
}

_staged: ContextVar[list] = ContextVar("staged")
_shipped_to: set[str] = set()
_shipping_lock = Lock()


def build_session(settings: Mapping[str, str | int] | None = None) -> SparkSession:
    """Get or create a session. Master and resources come from ``settings`` or ``spark-submit``."""
    builder = SparkSession.builder.appName("airtide")
    return builder.config(map={**_SESSION_SETTINGS, **(settings or {})}).getOrCreate()


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """An unused path below ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="airtide-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def ship_package(spark: SparkSession) -> None:
    """Distribute this package so that executors can import it without having it installed."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parent
    with _shipping_lock:
        # If the package is not a directory, it came from an archive submitted with the job.
        if sc.applicationId in _shipped_to or not package_dir.is_dir():
            return
        with ZipFile(buffer := BytesIO(), "w", ZIP_DEFLATED) as archive:
            for module in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    str(module.relative_to(package_dir.parent)), module.read_bytes()
                )
        path = f"{new_work_folder(spark, package_dir.name)}.zip"
        files.write_file_atomically(spark, path, buffer.getvalue())
        filesystem, hadoop_path = files.locate(spark, path)
        filesystem.deleteOnExit(hadoop_path)
        sc.addPyFile(filesystem.makeQualified(hadoop_path).toUri().toString())
        _shipped_to.add(sc.applicationId)


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a :func:`new_work_folder`, deleted on :func:`staging_scope` or application exit."""
    folder = new_work_folder(spark, prefix)
    filesystem, hadoop_path = files.locate(spark, folder)
    filesystem.mkdirs(hadoop_path)
    if (scoped_folders := _staged.get(None)) is None:
        filesystem.deleteOnExit(hadoop_path)
    else:
        scoped_folders.append((filesystem, hadoop_path))
    return folder


def stage(rows: DataFrame, *partition_by: str, large_rows: bool = False) -> DataFrame:
    """Materialize ``rows`` in a folder from :func:`create_scratch_folder` and read them back.

    This truncates the lineage in a way that survives executor loss, and downstream reads get
    column and partition pruning as on any Parquet table.
    """
    folder = create_scratch_folder(rows.sparkSession, "staged")
    return _materialize(
        rows, folder, partition_by, LARGE_ROW_PARQUET_OPTIONS if large_rows else {}
    )


def run_staged_steps(
    rows: DataFrame, steps: Iterable[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Apply and :func:`stage` each step in order, deleting intermediate data no longer needed."""
    spark, previous_folder = rows.sparkSession, None
    for step in steps:
        folder = create_scratch_folder(spark, "step")
        with staging_scope():
            rows = _materialize(step(rows), folder, (), {})
        if previous_folder:
            filesystem, hadoop_path = files.locate(spark, previous_folder)
            filesystem.delete(hadoop_path, True)
        previous_folder = folder
    return rows


@contextmanager
def staging_scope() -> Iterator[None]:
    """Delete the scratch folders created inside a ``with`` block when the block exits.

    They would otherwise accumulate in a long-running service or stream.
    """
    scoped_folders = []
    token = _staged.set(scoped_folders)
    try:
        yield
    finally:
        _staged.reset(token)
        for filesystem, folder in scoped_folders:
            filesystem.delete(folder, True)


@contextmanager
def overriding(
    spark: SparkSession, name: str, value: str | int | bool
) -> Iterator[None]:
    """Override a session config value for the duration of a ``with`` block."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def input_bytes(rows: DataFrame) -> int:
    """Return the input size of ``rows`` in bytes from plan statistics, without running a job."""
    sources = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(sources.apply(i).stats().sizeInBytes())) for i in range(sources.size())
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent actions concurrently, so stages with few tasks do not idle the cluster.

    Waits for all of them, then returns their results or raises the first failure.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        inherit_session = inheritable_thread_target(spark)
        futures = [
            pool.submit(copy_context().run, inherit_session(action))
            for action in actions
        ]
    return [future.result() for future in futures]


def _materialize(
    rows: DataFrame, folder: str, partition_by: Iterable[str], options: dict
) -> DataFrame:
    rows.write.options(**options).partitionBy(*partition_by).parquet(
        folder, mode="append"
    )
    staged_df = rows.sparkSession.read.schema(rows.schema).parquet(folder)
    return staged_df.select(*map(_quote_identifier, rows.columns))


def _quote_identifier(name: str) -> str:
    return f"`{name.replace('`', '``')}`"
