"""Performance reports by geographic location."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelmill.functions.conditions import all_of
from funnelmill.functions.numbers import safe_divide
from funnelmill.functions.rates import aggregate_rate_columns, measure_sum_exprs
from funnelmill.functions.text import has_known_values
from funnelmill.operators.ranking import top_k
from funnelmill.reports.performance import aggregate_kpis, aggregate_totals
from funnelmill.schema import MEASURES, GEO_COLUMNS

AllowedValues = str | Collection[str] | None


def filter_geo(
    df: DataFrame,
    country: AllowedValues = None,
    state: AllowedValues = None,
    city: AllowedValues = None,
    zipcode: AllowedValues = None,
) -> DataFrame:
    """Keep rows that match the allowed values at every geographic level. Levels set to ``None`` are not filtered."""
    level_filters = zip(GEO_COLUMNS, (country, state, city, zipcode), strict=True)
    allowed_values = {
        level: values for level, values in level_filters if values is not None
    }
    return df.filter(
        all_of(
            [
                F.col(level).isin(_as_list(values))
                for level, values in allowed_values.items()
            ]
        )
    )


def geo_breakdown(facts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Roll up totals and rates for each ``by`` group at the ``total``, country, state, city and zipcode levels.

    Geographic columns below a row's ``level`` are null.
    """
    grouping_sets = {
        name: [*by, *GEO_COLUMNS[:depth]]
        for depth, name in enumerate(("total", *GEO_COLUMNS))
    }
    level = F.lit(list(reversed(grouping_sets)))[F.bit_count(F.grouping_id())]
    # Grouping sets replicate the input once per level, so pre-aggregate the facts to zipcode totals.
    rolled_up = (
        aggregate_totals(facts, [*by, *GEO_COLUMNS])
        .groupingSets(list(grouping_sets.values()), *by, *GEO_COLUMNS)
        .agg(level.alias("level"), *measure_sum_exprs())
    )
    return rolled_up.select(*by, "level", *GEO_COLUMNS, *MEASURES).withColumns(
        aggregate_rate_columns()
    )


def campaign_geo_breakdown(facts: DataFrame) -> DataFrame:
    """Compare each campaign's performance at every geographic level with its own totals.

    ``parent_share`` is the location's share of the campaign's impressions in the parent location, and
    ``ctr_index`` is its CTR divided by the campaign's overall CTR. The windows process one row per location,
    regardless of the campaign's fact volume.
    """
    parent_keys = [F.when(F.col("level") != name, F.col(name)) for name in GEO_COLUMNS]
    parent_window = Window.partitionBy("campaign_id", "level", *parent_keys)
    level_window = Window.partitionBy("campaign_id", "level")
    campaign_ctr = safe_divide(
        F.sum("clicks").over(level_window), F.sum("impressions").over(level_window)
    )
    location_kpis = geo_breakdown(facts, by=["campaign_id"]).filter("level != 'total'")
    return (
        location_kpis.withColumn("ctr_index", safe_divide("ctr", campaign_ctr))
        .withColumn(
            "parent_share",
            safe_divide("impressions", F.sum("impressions").over(parent_window)),
        )
        .select(*location_kpis.columns, "parent_share", "ctr_index")
    )


def rank_regions(
    facts: DataFrame,
    level: str = "city",
    metric: str = "ctr",
    k: int = 5,
    min_impressions: int = 100_000,
) -> DataFrame:
    """Return the top and bottom ``k`` regions by ``metric``, labeled ``high`` and ``low`` in ``side``.

    Regions must have known values at every level down to ``level`` and at least ``min_impressions`` impressions.
    """
    region_keys = GEO_COLUMNS[: GEO_COLUMNS.index(level) + 1]
    regions = aggregate_kpis(
        facts.filter(has_known_values(*region_keys)), region_keys
    ).filter(F.col("impressions") >= min_impressions)
    regions_by_side = regions.withColumn("side", F.explode(F.lit(["high", "low"])))
    sort_key = F.when(F.col("side") == "high", -F.col(metric)).otherwise(F.col(metric))
    return top_k(regions_by_side, ["side"], [sort_key, *region_keys], k).select(
        "side", "rank", *regions.columns
    )


def _as_list(values: str | Collection[str]) -> list[str]:
    return [values] if isinstance(values, str) else list(values)
