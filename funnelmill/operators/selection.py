"""Histogram-based selection of exact order statistics, without sorting a group or shuffling it to one task.

Values are counted in fine, order-preserving bins, and a cumulative count locates the bin that contains the
target position. That bin's minimum or maximum is almost always the result. Otherwise, only the values in
that bin are re-binned at a finer resolution. Counts use map-side aggregation, so even for a group with a third
of all rows, a task receives only the group's bins.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from funnelmill.functions.numbers import log_scale_bin
from funnelmill.operators.joins import null_safe_join
from funnelmill.workspace import materialize

# Fine enough to give every whole-cent amount up to 650 its own bin.
RESOLUTION = 2**16

# Maps each statistic name to a function from the value count to a 1-based position.
Positions = Mapping[str, Callable[[Column], Column]]


def select_order_statistics(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    positions: Positions,
    resolution: int = RESOLUTION,
) -> DataFrame:
    """Return the values at ``positions`` among each group's finite values in ascending order.

    The result has ``keys``, the value count as ``size``, and one column per position. Nulls are
    ignored, and a group is omitted if all positions are out of range.

    Runs eagerly and rescans ``df`` once per refinement pass.
    """
    values_df = df.select(*keys, F.col(value_col).alias("_value")).filter(
        "_value IS NOT NULL"
    )
    value = F.col("_value")
    bin_min = F.col("_low")
    bin_max = F.col("_high")

    bins_df = _build_histogram(values_df, keys, log_scale_bin(value, resolution))
    group_window = _bin_window(keys).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    bins_df = bins_df.withColumns(
        {"size": F.sum("_held").over(group_window), "_before": _preceding_count(keys)}
    )
    target_positions = [
        F.struct(
            F.lit(name).alias("_name"),
            position_fn(F.col("size")).cast("long").alias("_position"),
        )
        for name, position_fn in positions.items()
    ]
    search_keys = [*keys, "size", "_name"]
    results_df = target_bins_df = _find_target_bins(
        bins_df.select("*", F.inline(F.array(*target_positions))), search_keys
    )

    while not (unresolved_df := target_bins_df.filter("_answer IS NULL")).isEmpty():
        candidates_df = null_safe_join(values_df, unresolved_df, keys).filter(
            value.between(bin_min, bin_max)
        )
        bins_df = _build_histogram(
            candidates_df,
            [*search_keys, "_position"],
            F.floor((value - bin_min) / (bin_max - bin_min) * resolution),
        )
        target_bins_df = _find_target_bins(
            bins_df.withColumn("_before", _preceding_count(search_keys)), search_keys
        )
        results_df = results_df.unionByName(target_bins_df)

    return _pivot_statistics(
        results_df.filter("_answer IS NOT NULL"), keys, list(positions)
    )


def _build_histogram(
    values_df: DataFrame, keys: Sequence[str], bin_index: Column
) -> DataFrame:
    return values_df.groupBy(*keys, bin_index.alias("_bin")).agg(
        F.count("*").alias("_held"),
        F.min("_value").alias("_low"),
        F.max("_value").alias("_high"),
    )


def _bin_window(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy("_bin")


def _preceding_count(keys: Sequence[str]) -> Column:
    cumulative_window = _bin_window(keys).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return F.sum("_held").over(cumulative_window) - F.col("_held")


def _find_target_bins(bins_df: DataFrame, search_keys: Sequence[str]) -> DataFrame:
    """Return each target's bin, its position within that bin, and its value if the bin's min or max determines it."""
    position_in_bin = F.col("_position") - F.col("_before")
    bin_min, bin_max = F.col("_low"), F.col("_high")
    resolved_value = F.when(
        (position_in_bin == 1) | (bin_min == bin_max), bin_min
    ).when(position_in_bin == F.col("_held"), bin_max)
    target_bins_df = bins_df.filter(position_in_bin.between(1, F.col("_held")))
    return materialize(
        target_bins_df.select(
            *search_keys,
            position_in_bin.alias("_position"),
            bin_min,
            bin_max,
            resolved_value.alias("_answer"),
        ),
        "bins",
    )


def _pivot_statistics(
    results_df: DataFrame, keys: Sequence[str], stat_names: list[str]
) -> DataFrame:
    if len(stat_names) == 1:
        return results_df.select(*keys, "size", F.col("_answer").alias(stat_names[0]))
    agg_exprs = [
        F.max(F.when(F.col("_name") == name, F.col("_answer"))).alias(name)
        for name in stat_names
    ]
    return results_df.groupBy(*keys, "size").agg(*agg_exprs)
