"""Read and write small metadata files on any file system the Spark session can access."""

import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def locate(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path or URI."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    filesystem, hadoop_path = locate(spark, path)
    return filesystem.exists(hadoop_path)


def find_last_glob_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the lexicographically last path matching a glob, or ``None`` if nothing matches."""
    filesystem, hadoop_path = locate(spark, pattern)
    matches = filesystem.globStatus(hadoop_path)
    return matches[-1].getPath().toString() if matches else None


def read_text(spark: SparkSession, path: str) -> str:
    """Read a UTF-8 file into a string."""
    filesystem, hadoop_path = locate(spark, path)
    stream = filesystem.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Write text as UTF-8 using :func:`write_file_atomically`."""
    write_file_atomically(spark, path, text.encode())


def write_file_atomically(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a new file atomically. Raises ``FileExistsError`` if the path already exists."""
    filesystem, hadoop_path = locate(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = filesystem.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if filesystem.exists(hadoop_path) or not filesystem.rename(temp_path, hadoop_path):
        raise FileExistsError(f"another writer has already made {path}")


def publish_folder(spark: SparkSession, staging_path: str, path: str) -> None:
    """Publish a fully written folder by renaming it to ``path``."""
    filesystem, hadoop_path = locate(spark, path)
    filesystem.mkdirs(hadoop_path.getParent())
    if filesystem.exists(hadoop_path) or not filesystem.rename(
        locate(spark, staging_path)[1], hadoop_path
    ):
        raise FileExistsError(f"another writer has already made {path}")
