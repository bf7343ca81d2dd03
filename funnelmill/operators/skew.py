"""Skew detection and salting for groups that are too large to shuffle to a single task."""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelmill.functions.generators import explode_range
from funnelmill.operators.groupings import Groupings
from funnelmill.operators.joins import null_safe_join
from funnelmill.workspace import materialize

# Salting a group with fewer rows than this costs more than it saves.
_LEAST_GROUP_LIMIT = 250_000

# The values of this many rows fit comfortably in one task's memory.
_GREATEST_GROUP_LIMIT = 2_000_000

# Salt buckets are hash-partitioned, so many are needed to balance the load across cores.
_SLICES_PER_CORE = 32

# Expected number of sampled rows for a group at the size limit. Determines the sampling fraction.
_SIGHTINGS = 1000

# Each large group is stored as two integers, so this many take 16 MB.
_MOST_GROUPS_TO_BROADCAST = 1_000_000


class SkewLimits(NamedTuple):
    """The maximum rows of one group per task, and the target rows per salt bucket for larger groups."""

    group_rows: int
    slice_rows: int


def limits_for(
    spark: SparkSession, total_rows: int, max_group_rows: int | None = None
) -> SkewLimits:
    """Compute skew limits. ``max_group_rows`` defaults to a quarter of the rows per core, clamped to fixed bounds."""
    rows_per_core = total_rows // spark.sparkContext.defaultParallelism
    group_rows = max_group_rows or min(
        max(rows_per_core // 4, _LEAST_GROUP_LIMIT), _GREATEST_GROUP_LIMIT
    )
    return SkewLimits(
        group_rows, slice_rows=min(rows_per_core // _SLICES_PER_CORE + 1, group_rows)
    )


def count_total_and_largest_group(
    df: DataFrame, keys: Sequence[str]
) -> tuple[int, int]:
    """Return the total row count and the row count of the largest group by ``keys``."""
    total_rows, largest_group_rows = (
        df.groupBy(*keys).count().agg(F.sum("count"), F.max("count")).first()
    )
    return total_rows or 0, largest_group_rows or 0


@dataclass(frozen=True)
class SizedRows:
    """Rows annotated with their groups' salt bucket counts. ``skewed`` lists the groupings with a large group."""

    rows: DataFrame
    skewed: Sequence[str]

    def slices(self, grouping: str) -> Column:
        """Return the number of salt buckets for a row's group, which is 1 unless the group is large."""
        return (
            F.coalesce(_salt_count_column(grouping), F.lit(1))
            if grouping in self.skewed
            else F.lit(1)
        )

    def is_large(self, grouping: str) -> Column:
        """Return whether a row's group is too large for one task. The result is the same for all rows in a group."""
        return self.slices(grouping) > 1


def estimate_group_sizes(
    df: DataFrame, groupings: Groupings, limits: SkewLimits, at_most: float = math.inf
) -> SizedRows:
    """Find the groups above the size limit in each of ``groupings``, using a single scan.

    Sizes are estimated by sampling, as in Spark's range partitioning. They only affect which task processes
    a row, so no rows are dropped and results do not depend on them. The scan is skipped if ``at_most``,
    a known upper bound on group size, is within the limit.
    """
    if at_most <= limits.group_rows:
        return SizedRows(df, skewed=[])
    large_groups_df = _find_large_groups(df, groupings, limits)
    return _join_group_sizes(
        df,
        large_groups_df,
        {name: groupings[name] for name in _collect_skewed_groupings(large_groups_df)},
    )


@dataclass(frozen=True)
class HotKeys:
    """Join keys with too many rows for one task, detected once and reused across a chain of joins."""

    large: DataFrame | None = None
    skewed: Sequence[str] = ()

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key_lists: Iterable[Sequence[str]],
        max_group_rows: int | None = None,
    ) -> "HotKeys":
        """Detect the hot keys of ``df`` for each of ``key_lists``."""
        groupings = {"_".join(keys): keys for keys in key_lists}
        total_rows = df.count() if groupings else 0
        limits = limits_for(df.sparkSession, total_rows, max_group_rows)
        if total_rows <= limits.group_rows:
            return cls()
        large_groups_df = _find_large_groups(df, groupings, limits)
        return cls(large_groups_df, _collect_skewed_groupings(large_groups_df))

    def look_up(
        self, df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Run :func:`look_up` with the detected hot keys. ``df`` may have gained columns since detection."""
        grouping = "_".join(keys)
        if grouping not in self.skewed:
            return null_safe_join(df, lookup_df, keys, "left")
        left, right = (
            _join_group_sizes(side_df, self.large, {grouping: keys})
            for side_df in (df, lookup_df)
        )
        # The salt depends on the input partition but not on row order, so it is deterministic across task retries.
        salt = F.xxhash64(F.spark_partition_id(), *df.columns)
        salted_df = left.rows.select(
            *df.columns, F.pmod(salt, left.slices(grouping)).alias("_slice")
        )
        replicated_df = right.rows.select(
            *lookup_df.columns, explode_range(right.slices(grouping)).alias("_slice")
        )
        # Materializing the lookup tells Spark its size, so a small one is broadcast and the left side avoids a shuffle.
        return null_safe_join(
            salted_df,
            materialize(replicated_df, "salted-lookup"),
            [*keys, "_slice"],
            "left",
        ).drop("_slice")


def look_up(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    max_group_rows: int | None = None,
) -> DataFrame:
    """Left join on ``keys``, spreading each hot key across tasks regardless of the session configuration.

    Only hot keys are salted, and their ``lookup_df`` rows are replicated per salt bucket. The join is null-safe.
    Key types must match on both sides. ``df`` is scanned eagerly to detect hot keys.
    """
    return HotKeys.of(df, [keys], max_group_rows).look_up(df, lookup_df, keys)


def _collect_skewed_groupings(large_groups_df: DataFrame) -> list[str]:
    return sorted(
        name for (name,) in large_groups_df.select("grouping").distinct().collect()
    )


def _find_large_groups(
    df: DataFrame, groupings: Groupings, limits: SkewLimits
) -> DataFrame:
    """Return the salt bucket count (``slices``) of each large group. There is at most one per ``limits.group_rows`` rows."""
    group_structs = [
        F.struct(F.lit(name).alias("grouping"), _group(name, keys))
        for name, keys in groupings.items()
    ]
    fraction = min(_SIGHTINGS / limits.group_rows, 1.0)
    sample_df = df.sample(fraction, seed=0).select(F.inline(F.array(*group_structs)))
    sizes_df = sample_df.groupBy("grouping", "_group").agg(
        (F.count("*") / fraction).alias("size")
    )
    large_groups_df = sizes_df.filter(F.col("size") > limits.group_rows)
    return materialize(
        large_groups_df.withColumn("slices", F.ceil(F.col("size") / limits.slice_rows)),
        "large-groups",
    )


def _join_group_sizes(
    df: DataFrame, large_groups_df: DataFrame, groupings: Groupings
) -> SizedRows:
    """Join salt bucket counts to ``df``, broadcasting them if small enough, as a shuffle join would itself be skewed."""
    if groupings and large_groups_df.count() <= _MOST_GROUPS_TO_BROADCAST:
        large_groups_df = F.broadcast(large_groups_df)
    for name, keys in groupings.items():
        salt_counts_df = large_groups_df.select(
            F.col("_group").alias("_large"),
            F.col("slices").alias(_salt_count_column(name)),
        )
        df = df.join(
            salt_counts_df, _group(name, keys) == F.col("_large"), "left"
        ).drop("_large")
    return SizedRows(df, list(groupings))


def _group(grouping: str, keys: Sequence[str]) -> Column:
    return F.xxhash64(F.lit(grouping), *keys).alias("_group")


def _salt_count_column(grouping: str) -> str:
    return f"_slices_of_{grouping}"
