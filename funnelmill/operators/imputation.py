"""Hierarchical median imputation: fill nulls from the most specific group that has observed values.

Rows with an observed value are *donors*. A *level* lists the columns that a donor must share with the
row being imputed, and the *scope* lists columns that must match at every level.
"""

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelmill.functions.conditions import all_of
from funnelmill.operators.groupings import (
    Groupings,
    all_grouping_keys,
    expand_grouping_sets,
    sort_hash,
)
from funnelmill.operators.order_statistics import (
    MEDIAN,
    OrderStatisticsSpec,
    compute_lower_medians,
    with_order_statistics,
)
from funnelmill.operators.skew import HotKeys, look_up
from funnelmill.schema import BATCH_COLUMNS
from funnelmill.workspace import materialize

# Fallback levels for imputing spend, most specific first.
SPEND_LEVELS: Groupings = {
    "ad_country": ("ad_id", "country"),
    "ad": ("ad_id",),
    "brand_country": ("brand", "country"),
    "brand": ("brand",),
}

OBSERVED = "observed"

# Approximate medians have a relative rank error of at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 20_000


def donors(df: DataFrame, value_col: str = "spend") -> DataFrame:
    """Return the rows where ``value_col`` is not null."""
    return df.filter(F.isnotnull(value_col))


def compute_group_medians(
    df: DataFrame, value_col: str, keys: Sequence[str], exact: bool = True
) -> DataFrame:
    """Return ``keys``, the ``donors`` count and the lower ``median`` for each group that has donors.

    The median is always an observed value. If ``exact`` is false, it is approximated in a single
    pass and may be off by a few ranks in groups of more than 10,000 values.
    """
    if exact:
        return compute_lower_medians(df, keys, value_col).withColumnRenamed(
            "size", "donors"
        )
    median = F.percentile_approx(value_col, 0.5, SKETCH_ACCURACY)
    grouped = donors(df, value_col).groupBy(sort_hash(keys), *keys)
    return grouped.agg(F.count("*").alias("donors"), median.alias("median")).drop(
        "_hash"
    )


def join_medians(
    df: DataFrame, medians_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join each row to its group's statistics. ``medians_df`` must be unique on ``keys``."""
    return look_up(df, medians_df, keys)


def spend_lookups(df: DataFrame, exact: bool = True) -> DataFrame:
    """Compute ``median_spend`` per group at every ``level``, across all batches. Keys unused by a level are null."""
    expanded_df = expand_grouping_sets(df, SPEND_LEVELS, "level", "spend")
    medians_df = compute_group_medians(
        expanded_df, "spend", ["level", *all_grouping_keys(SPEND_LEVELS)], exact
    )
    return medians_df.withColumnRenamed("median", "median_spend")


def impute_from_lookups(df: DataFrame, lookups_df: DataFrame) -> DataFrame:
    """Fill null spend from the first matching level in stored :func:`spend_lookups` output and add ``spend_source``."""
    df = df.withColumn("spend_source", F.when(F.isnotnull("spend"), OBSERVED))
    fill_exprs = {
        "spend": F.coalesce("spend", "median_spend"),
        "spend_source": F.coalesce("spend_source", "level"),
    }
    hot_keys = HotKeys.of(df, SPEND_LEVELS.values())
    for level, keys in SPEND_LEVELS.items():
        medians_df = lookups_df.filter(F.col("level") == level).select(
            *keys, "level", "median_spend"
        )
        df = (
            hot_keys.look_up(df, medians_df, keys)
            .withColumns(fill_exprs)
            .drop("level", "median_spend")
        )
    return df


def resolve_imputation_levels(
    df: DataFrame,
    is_donor: Column,
    levels: Groupings = SPEND_LEVELS,
    scope: Sequence[str] = BATCH_COLUMNS,
) -> DataFrame:
    """Return non-donor rows with the ``level`` they would be imputed from, or null, without computing medians.

    One aggregation over all levels finds the few groups with both donors and non-donors, and only those are joined.
    """
    expanded_df = expand_grouping_sets(
        df.withColumn("_donates", is_donor), levels, "_level", *scope, "_donates"
    )
    is_mixed = (F.bool_or("_donates") & ~F.bool_and("_donates")).alias("mixed")
    mixed_df = materialize(
        expanded_df.groupBy("_level", *scope, *all_grouping_keys(levels))
        .agg(is_mixed)
        .filter("mixed"),
        "mixed-groups",
    )

    missing_df = df.filter(~is_donor).withColumn("level", F.lit(None).cast("string"))
    hot_keys = HotKeys.of(missing_df, ([*scope, *keys] for keys in levels.values()))
    for level, keys in levels.items():
        groups_df = mixed_df.filter(F.col("_level") == level).select(
            *scope, *keys, "_level"
        )
        joined_df = hot_keys.look_up(missing_df, groups_df, [*scope, *keys])
        missing_df = joined_df.withColumn("level", F.coalesce("level", "_level")).drop(
            "_level"
        )
    return missing_df


def with_first_level_statistics(
    df: DataFrame,
    spec: OrderStatisticsSpec,
    levels: Groupings = SPEND_LEVELS,
    scope: Sequence[str] = BATCH_COLUMNS,
    max_group_rows: int | None = None,
) -> DataFrame:
    """Add the first ``level`` at which a row's group has a value for every position in ``spec``.

    Also adds that group's ``donors`` count and one column per position. All are null if no level qualifies.
    """
    has_all_stats = {
        level: all_of(F.isnotnull(f"{level}_{name}") for name in spec.positions)
        for level in levels
    }

    def coalesce_levels(column_for_level: Callable[[str], Column]) -> Column:
        return F.coalesce(
            *(F.when(has_all_stats[level], column_for_level(level)) for level in levels)
        )

    def get_statistic(name: str) -> Column:
        return coalesce_levels(lambda level: F.col(f"{level}_{name}"))

    return with_order_statistics(df, scope, levels, spec, max_group_rows).select(
        *df.columns,
        coalesce_levels(F.lit).alias("level"),
        get_statistic("size").alias("donors"),
        *(get_statistic(name).alias(name) for name in spec.positions),
    )


def fill_nulls_with_medians(
    df: DataFrame,
    value_col: str = "spend",
    levels: Groupings = SPEND_LEVELS,
    scope: Sequence[str] = BATCH_COLUMNS,
    max_group_rows: int | None = None,
) -> DataFrame:
    """Fill nulls in ``value_col`` with the exact lower median of the first level that has donors.

    Adds ``<value_col>_source`` (``observed`` or the level used) and ``donors`` (the median's sample size).
    All three columns stay null for rows with no donors. Imputed values are never used as donors.
    """
    source_col = f"{value_col}_source"
    required_cols = [*scope, *all_grouping_keys(levels), value_col]
    # Shuffle only the keys and value for donor rows.
    passthrough = F.when(
        F.isnull(value_col),
        F.struct(*(name for name in df.columns if name not in required_cols)),
    )
    projected_df = df.select(*required_cols, passthrough.alias("_rest"))
    stats_df = with_first_level_statistics(
        projected_df,
        OrderStatisticsSpec(value_col, MEDIAN),
        levels,
        scope,
        max_group_rows,
    )
    imputed_df = (
        stats_df.filter(F.isnull(value_col))
        .withColumn(value_col, F.col("median"))
        .select("*", "_rest.*")
    )
    observed_df = donors(df, value_col).withColumns(
        {source_col: F.lit(OBSERVED), "donors": F.lit(None).cast("long")}
    )
    return observed_df.unionByName(
        imputed_df.select(*df.columns, F.col("level").alias(source_col), "donors")
    )


def drop_unimputed_rows(df: DataFrame, value_col: str = "spend") -> DataFrame:
    """Drop rows that could not be imputed at any level. There is no global fallback."""
    return df.filter(F.isnotnull(value_col))


def impute_hierarchical(
    df: DataFrame,
    value_col: str = "spend",
    levels: Groupings = SPEND_LEVELS,
    scope: Sequence[str] = BATCH_COLUMNS,
    max_group_rows: int | None = None,
    scope_rows: Collection[int] | None = None,
) -> DataFrame:
    """Impute nulls as :func:`fill_nulls_with_medians` does, and drop rows that cannot be imputed at any level.

    The result has the same columns as ``df`` and is clustered by ``scope``. With ``scope=()``, medians are
    computed across all batches.
    """
    stats_df = with_order_statistics(
        df,
        scope,
        levels,
        OrderStatisticsSpec(value_col, MEDIAN),
        max_group_rows,
        scope_rows,
    )
    imputed_df = stats_df.withColumn(
        value_col, F.coalesce(value_col, *(f"{level}_median" for level in levels))
    )
    return drop_unimputed_rows(imputed_df, value_col).select(*df.columns)
