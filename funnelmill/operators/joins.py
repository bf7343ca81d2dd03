"""Joins that handle null and skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelmill.functions.conditions import all_of
from funnelmill.functions.generators import explode_range


def null_safe_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the key columns of ``df``.

    A null-safe join reshuffles both sides, even if ``lookup_df`` was just grouped by ``keys``.
    That is the only plan in which adaptive query execution (AQE) can split a hot key of ``df`` across tasks,
    so also use this to join a DataFrame to its own aggregate.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    join_condition = all_of(
        [F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()]
    )
    return df.join(lookup_df.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def self_join_pairs(
    df: DataFrame, key: str, id_col: str, tile_size: int = 256
) -> DataFrame:
    """Return all pairs of rows with the same ``key`` as structs ``a`` and ``b``, where ``a`` has the lower ``id_col``.

    Use this only when the pairs themselves are the required output. Each key's rows are hashed into tiles of
    about ``tile_size``, and each pair of tiles gets its own join key, so the pairs of a hot key are
    distributed across the cluster and none are dropped.
    """
    key_counts_df = (
        df.groupBy(key).agg(F.count("*").alias("members")).filter("members > 1")
    )
    num_tiles = F.ceil(F.col("members") / tile_size)
    replicated_df = null_safe_join(df, key_counts_df, [key]).select(
        key,
        F.struct(*(name for name in df.columns if name != key)).alias("member"),
        F.pmod(F.xxhash64(id_col), num_tiles).alias("own_tile"),
        explode_range(num_tiles).alias("other_tile"),
    )
    join_keys = [key, "tile_a", "tile_b"]
    # Fix the partition count: AQE would size partitions by the small input rather than by the output.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    left_df = replicated_df.toDF(key, "a", "tile_a", "tile_b").repartition(
        num_partitions, *join_keys
    )
    right_df = replicated_df.toDF(key, "b", "tile_b", "tile_a")
    return (
        left_df.join(right_df, join_keys)
        .filter(F.col("a")[id_col] < F.col("b")[id_col])
        .select(key, "a", "b")
    )
