"""Exact medians and other order statistics for groups of any size.

Group sizes are measured first. Groups that fit in one task use a window or an aggregate. Larger groups are never
shuffled to a single task: their statistics come from the histograms in :mod:`funnelmill.operators.selection`.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelmill.functions.conditions import any_of
from funnelmill.operators.groupings import (
    Groupings,
    all_grouping_keys,
    build_prefix_chains,
    expand_grouping_sets,
    sort_hash,
)
from funnelmill.operators.joins import null_safe_join
from funnelmill.operators.selection import Positions, select_order_statistics
from funnelmill.operators.skew import (
    SizedRows,
    limits_for,
    estimate_group_sizes,
    count_total_and_largest_group,
)

# The lower median of n values is at position ceil(n / 2).
MEDIAN: Positions = {"median": lambda size: F.shiftright(size + 1, 1)}

_SCOPE = "_scope"


@dataclass(frozen=True)
class OrderStatisticsSpec:
    """Statistics to compute per group: ``size`` (the non-null count of ``value``) and the values at ``positions``."""

    value: str
    positions: Positions

    @property
    def figures(self) -> list[str]:
        """The names of the output statistics."""
        return ["size", *self.positions]


def compute_lower_medians(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    max_group_rows: int | None = None,
) -> DataFrame:
    """Return ``keys``, the value count as ``size`` and the lower ``median`` for each group with non-null values."""
    values_df = df.select(*keys, value_col).filter(F.isnotnull(value_col))
    total_rows = df.count()
    sized = estimate_group_sizes(
        values_df,
        {"group": keys},
        limits_for(df.sparkSession, total_rows, max_group_rows),
        at_most=total_rows,
    )
    is_large = sized.is_large("group")
    small_groups = sized.rows.filter(~is_large).groupBy(sort_hash(keys), *keys)
    medians_df = small_groups.agg(
        F.count("*").alias("size"), _lower_median(value_col).alias("median")
    ).drop("_hash")
    if not sized.skewed:
        return medians_df
    return medians_df.unionByName(
        select_order_statistics(sized.rows.filter(is_large), keys, value_col, MEDIAN)
    )


def with_order_statistics(
    df: DataFrame,
    scope: Sequence[str],
    groupings: Groupings,
    spec: OrderStatisticsSpec,
    max_group_rows: int | None = None,
    scope_rows: Collection[int] | None = None,
) -> DataFrame:
    """Add the statistics in ``spec`` for each row's group in every grouping, as ``<grouping>_<statistic>`` columns.

    Every group is nested within one ``scope`` value, such as a batch. If every scope fits in a task, a single
    shuffle covers all groupings. Otherwise large scopes are split into salt buckets and each chain of nested
    groupings needs one shuffle, although a few large scopes do not force the rest to be reshuffled. In both cases
    the output is clustered by ``scope``, ready for a partitioned write.

    Scope sizes are counted eagerly unless ``scope_rows`` provides them. The default ``max_group_rows`` is derived
    from the input size and the cluster's parallelism.
    """
    total_rows, max_scope_rows = (
        (sum(scope_rows), max(scope_rows))
        if scope_rows
        else count_total_and_largest_group(df, scope)
    )
    limits = limits_for(df.sparkSession, total_rows, max_group_rows)
    if scope and max_scope_rows <= limits.group_rows:
        result_df = df.repartition(*scope)
        for chain in build_prefix_chains(groupings):
            result_df = _with_window_statistics(result_df, scope, chain, spec)
    else:
        scoped_groupings = {name: [*scope, *keys] for name, keys in groupings.items()}
        sized = estimate_group_sizes(
            df,
            {_SCOPE: scope, **scoped_groupings} if scope else scoped_groupings,
            limits,
            at_most=max_scope_rows,
        )
        large_scope_rows = sum(
            size for size in scope_rows or [max_scope_rows] if size > limits.group_rows
        )
        mostly_small_scopes = bool(scope) and 2 * large_scope_rows < total_rows
        result_df = _with_salted_statistics(
            sized, scope, groupings, spec, mostly_small_scopes
        )
        skewed_groupings = {
            name: keys
            for name, keys in scoped_groupings.items()
            if name in sized.skewed
        }
        if skewed_groupings:
            result_df = _correct_skewed_groups(result_df, sized, skewed_groupings, spec)
    return result_df.select(
        *df.columns, *(f"{name}_{stat}" for name in groupings for stat in spec.figures)
    )


def _with_salted_statistics(
    sized: SizedRows,
    scope: Sequence[str],
    groupings: Groupings,
    spec: OrderStatisticsSpec,
    mostly_small_scopes: bool,
) -> DataFrame:
    """Add each chain's statistics, partitioning rows by their coarsest group that fits in a task, or else by salt.

    With ``mostly_small_scopes``, unsplit scopes take part only in the last shuffle, which covers all their chains.
    """

    def shuffle_and_add_statistics(df: DataFrame, chain: Groupings) -> DataFrame:
        partition_hash = F.coalesce(
            *(
                F.when(~sized.is_large(name), F.xxhash64(*keys))
                for name, keys in chain.items()
            ),
            "_salt",
        )
        df = df.withColumn(
            "_slice",
            F.pmod(partition_hash, sized.slices(_SCOPE)) if scope else partition_hash,
        )
        return _with_window_statistics(
            df.repartition(*scope, "_slice"), [*scope, "_slice"], chain, spec
        )

    # The salt depends on the input partition but not on row order, so it is deterministic across task retries.
    df = sized.rows.withColumn("_salt", F.xxhash64(F.spark_partition_id(), spec.value))
    *earlier_chains, last_chain = build_prefix_chains(groupings)
    if not (mostly_small_scopes and earlier_chains):
        return reduce(shuffle_and_add_statistics, [*earlier_chains, last_chain], df)

    is_large_scope = sized.is_large(_SCOPE)
    stat_cols = [
        f"{name}_{stat}"
        for chain in earlier_chains
        for name in chain
        for stat in spec.figures
    ]
    large_scopes_df = reduce(
        shuffle_and_add_statistics, earlier_chains, df.filter(is_large_scope)
    ).select(*df.columns, F.struct(*stat_cols).alias("_known"))
    df = shuffle_and_add_statistics(
        large_scopes_df.unionByName(
            df.filter(~is_large_scope).drop("_salt"), allowMissingColumns=True
        ),
        last_chain,
    )
    for chain in earlier_chains:
        df = _with_window_statistics(df, [*scope, "_slice"], chain, spec)
    return df.withColumns(
        {
            name: F.when(is_large_scope, F.col("_known")[name]).otherwise(F.col(name))
            for name in stat_cols
        }
    )


def _correct_skewed_groups(
    df: DataFrame, sized: SizedRows, groupings: Groupings, spec: OrderStatisticsSpec
) -> DataFrame:
    """Replace the partial, per-bucket window statistics of large groups with exact statistics for the whole group."""
    large_flags = {name: sized.is_large(name) for name in groupings}
    large_grouping_names = F.array(
        *(F.when(is_large, name) for name, is_large in large_flags.items())
    )
    skewed_df = sized.rows.filter(any_of(large_flags.values())).withColumn(
        "_large_in", large_grouping_names
    )
    expanded_df = expand_grouping_sets(
        skewed_df, groupings, "_grouping", spec.value, "_large_in"
    )
    exact_stats_df = select_order_statistics(
        expanded_df.filter("array_contains(_large_in, _grouping)"),
        ["_grouping", *all_grouping_keys(groupings)],
        spec.value,
        spec.positions,
    )
    for name, keys in groupings.items():
        stats_df = exact_stats_df.filter(F.col("_grouping") == name).select(
            *keys, F.struct(*spec.figures).alias("_true")
        )
        corrected_exprs = {
            f"{name}_{stat}": F.coalesce(f"_true.{stat}", f"{name}_{stat}")
            for stat in spec.figures
        }
        df = (
            null_safe_join(df, stats_df, keys, "left")
            .withColumns(corrected_exprs)
            .drop("_true")
        )
    return df


def _with_window_statistics(
    df: DataFrame,
    partition_cols: Sequence[str],
    chain: Groupings,
    spec: OrderStatisticsSpec,
) -> DataFrame:
    """Add a chain's statistics to a DataFrame already partitioned by ``partition_cols``, without a shuffle."""
    window_keys = {name: [*partition_cols, *keys] for name, keys in chain.items()}
    if spec.positions == MEDIAN:
        return _with_window_medians(df, window_keys, spec.value)
    for name, keys in window_keys.items():
        df = _with_rank_statistics(df, name, keys, spec)
    return df


def _with_window_medians(df: DataFrame, chain: Groupings, value_col: str) -> DataFrame:
    """Add sizes and medians. Spark's built-in aggregate needs no ranks, so one sort covers the whole chain."""
    key_lists = list(chain.values())
    df = df.withColumn("_hash", sort_hash(key_lists[0])).sortWithinPartitions(
        "_hash", *key_lists[-1]
    )
    size = F.count(value_col)
    median = _lower_median(value_col)
    stat_exprs = {}
    for name, keys in chain.items():
        group_window = Window.partitionBy("_hash", *keys)
        stat_exprs |= {
            f"{name}_size": size.over(group_window),
            f"{name}_median": median.over(group_window),
        }
    return df.withColumns(stat_exprs)


def _with_rank_statistics(
    df: DataFrame, grouping: str, keys: Sequence[str], spec: OrderStatisticsSpec
) -> DataFrame:
    value = F.col(spec.value)
    size_col = f"{grouping}_size"
    ordered_window = Window.partitionBy("_hash", *keys).orderBy(value.asc_nulls_last())
    group_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    rank_exprs = {
        "_rank": F.row_number().over(ordered_window),
        size_col: F.count(value).over(group_window),
    }
    stat_exprs = {
        f"{grouping}_{stat}": F.max(
            F.when(F.col("_rank") == position_fn(F.col(size_col)), value)
        ).over(group_window)
        for stat, position_fn in spec.positions.items()
    }
    return (
        df.withColumn("_hash", sort_hash(keys))
        .withColumns(rank_exprs)
        .withColumns(stat_exprs)
    )


def _lower_median(value_col: str) -> Column:
    return F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY `{value_col}`)")
