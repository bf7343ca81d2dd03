"""Change records: rows whose signed ``change`` counts the copies inserted (positive) or deleted (negative)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelmill.functions.rates import measure_sum_exprs
from funnelmill.schema import MEASURES

# Duplicate hashes set bits in a bitmap of at most 2^20 words. As it fills, false positives cause needless comparisons.
_BITMAP_INDEX_BITS = 20


def difference(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return each distinct row whose count differs, with the ``change`` in count from ``before`` to ``after``.

    A row with a unique hash has no duplicate on either side, so it is a change and needs no comparison. Hashes are
    therefore counted first, and only possible duplicates are shuffled in full and compared.
    """
    one = F.lit(1).cast("long")
    signed = before.withColumn("change", -one).unionByName(
        after.withColumn("change", one)
    )
    hashed = signed.withColumn("_hash", F.xxhash64(*before.columns))
    word_index = F.shiftright("_hash", 64 - _BITMAP_INDEX_BITS)
    bit_mask = F.expr("shiftleft(1L, int(_hash & 63))")
    duplicate_hashes = hashed.groupBy("_hash").count().filter("count > 1")
    bitmap = duplicate_hashes.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    with_bitmap = hashed.join(F.broadcast(bitmap), word_index == F.col("_word"), "left")
    is_unique = F.coalesce(F.col("_bits").bitwiseAND(bit_mask), F.lit(0)) == 0
    net_changes = (
        with_bitmap.filter(~is_unique)
        .groupBy(*before.columns)
        .agg(F.sum("change").alias("change"))
    )
    return (
        with_bitmap.filter(is_unique)
        .select(*signed.columns)
        .unionByName(net_changes.filter("change != 0"))
    )


def to_change_records(df: DataFrame) -> DataFrame:
    """Mark every row as an insert, unless ``df`` already has a ``change`` column."""
    return (
        df if "change" in df.columns else df.withColumn("change", F.lit(1).cast("long"))
    )


def aggregate_deltas(
    facts: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute the net change in ``fact_rows`` and each measure from new or changed ``facts``, grouped by ``keys``."""
    weighted = to_change_records(facts).withColumns(
        {name: F.col(name) * F.col("change") for name in MEASURES}
    )
    return merge_deltas(
        weighted.withColumnRenamed("change", "fact_rows"), keys, *extra_aggs
    )


def merge_deltas(
    parts: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Sum partial results of :func:`aggregate_deltas` by ``keys``."""
    return parts.groupBy(*keys).agg(
        *extra_aggs, F.sum("fact_rows").alias("fact_rows"), *measure_sum_exprs()
    )
