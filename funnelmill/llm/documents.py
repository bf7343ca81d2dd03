"""Shared helpers for document DataFrames, which have an integer ``doc_id`` column and a ``text`` column."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def select_doc_texts(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions with output columns. Null text becomes empty."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"))


def text_hash() -> Column:
    """Return a hash of ``text``, used to distinguish rows with the same ``doc_id`` but different text."""
    return F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash")


def is_held_out(folds: int) -> Column:
    """Return whether a document is in the holdout fold, one of ``folds``. Null ids are always held out."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == 0, F.lit(True))


def select_surviving_rows(docs: DataFrame, survivors: DataFrame) -> DataFrame:
    """Return one full row of ``docs`` for each (``doc_id``, ``text_hash``) pair in ``survivors``.

    Rows are deduplicated map-side before the shuffle, and the semi join reuses that shuffle.
    """
    join_key = F.concat_ws("/", F.col("doc_id").cast("long"), text_hash())
    deduplicated = docs.select(
        join_key.alias("key"), F.struct("*").alias("row")
    ).dropDuplicates(["key"])
    survivor_keys = survivors.select(
        F.concat_ws("/", "doc_id", "text_hash").alias("key")
    )
    return deduplicated.join(survivor_keys, "key", "left_semi").select("row.*")
