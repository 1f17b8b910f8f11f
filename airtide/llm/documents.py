"""Document keys, and joins between documents and narrow per-document results."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtide.operators.keys import MAX_BROADCAST_ROWS
from airtide.session import stage


def select_texts(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text``, so other columns are pruned and cannot collide."""
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def row_key() -> Column:
    """Return a document's join key: a struct of its ``doc_id`` and a hash of its text.

    Duplicate rows share a key. Rows with the same id or a null id are distinguished by their text.
    """
    doc_id = F.col("doc_id").cast("long")
    text = F.col("text").cast("string")
    return F.struct(doc_id.alias("doc_id"), F.xxhash64(text).alias("text_hash")).alias(
        "key"
    )


def temp_column_name() -> str:
    """Return a unique column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def join_by_key(docs: DataFrame, lookup: DataFrame, how: str = "inner") -> DataFrame:
    """Join ``docs`` with a narrow ``lookup`` table whose ``key`` column holds a :func:`row_key`.

    The lookup table is counted first and broadcast if it is small enough, which avoids shuffling
    the document text.
    """
    key_col = temp_column_name()
    lookup = stage(lookup.withColumnRenamed("key", key_col))
    strategy = "broadcast" if lookup.count() <= MAX_BROADCAST_ROWS else "merge"
    return docs.join(lookup.hint(strategy), row_key() == F.col(key_col), how).drop(
        key_col
    )


def anti_join_by_key(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose key is not in ``excluded``, keeping all columns."""
    return join_by_key(docs, excluded.select("key"), "left_anti")
