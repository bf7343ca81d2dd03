"""Sketch-based reports that use a fixed amount of memory per group, regardless of row count."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelmill.functions.conditions import all_of
from funnelmill.functions.rates import RATES
from funnelmill.functions.times import week_start
from funnelmill.reports.performance import filter_dated_facts
from funnelmill.schema import GEO_COLUMNS

PRICE_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}

# Maps each brand coverage metric to the key columns of its distinct count.
COVERAGE_KEYS = {"places": GEO_COLUMNS, "placements": (*GEO_COLUMNS, "ad_id")}


def cost_quantiles(
    facts: DataFrame,
    quantiles: Mapping[str, float] = PRICE_QUANTILES,
    accuracy: int = 2000,
) -> DataFrame:
    """Compute approximate quantiles of row-level CPC and CPM per country and overall (null country).

    The relative rank error is at most ``1 / accuracy``.
    """
    prices = [
        F.struct(
            F.lit(name).alias("metric"),
            F.when(
                F.col(rate.denominator) > 0,
                F.try_divide("spend", rate.denominator) * rate.per,
            ).alias("price"),
        )
        for name, rate in RATES.items()
        if rate.numerator == "spend"
    ]
    estimates = F.percentile_approx("price", list(quantiles.values()), accuracy)
    return (
        facts.select("country", F.inline(F.array(*prices)))
        .filter(F.isnotnull("price"))
        .groupingSets([["country", "metric"], ["metric"]], "country", "metric")
        .agg(F.count("*").alias("fact_rows"), estimates.alias("estimates"))
        .withColumns(
            {name: F.col("estimates")[index] for index, name in enumerate(quantiles)}
        )
        .drop("estimates")
    )


def weekly_coverage_sketches(facts: DataFrame, lg_config_k: int = 13) -> DataFrame:
    """Compute the row count and HyperLogLog sketches of distinct places and placements per brand and week.

    At the default size, a sketch takes about 4 KB and has a standard error of 1.2%.
    """
    sketches = [
        F.hll_sketch_agg(F.xxhash64(*keys), lg_config_k).alias(name)
        for name, keys in COVERAGE_KEYS.items()
    ]
    by_brand_week = filter_dated_facts(facts).groupBy(
        "brand", week_start("date").alias("week_start")
    )
    return by_brand_week.agg(F.count("*").alias("fact_rows"), *sketches)


def brand_coverage(weekly_sketches: DataFrame) -> DataFrame:
    """Estimate each brand's coverage per week and across all weeks (null week), using only the sketches."""
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
        for name in COVERAGE_KEYS
    ]
    grouped = weekly_sketches.groupingSets(
        [["brand", "week_start"], ["brand"]], "brand", "week_start"
    )
    return grouped.agg(F.sum("fact_rows").alias("fact_rows"), *estimates)


def heavy_ad_markets(
    facts: DataFrame, min_share: float = 0.0015, width: int = 4096, depth: int = 3
) -> DataFrame:
    """Find the heavy hitters: (ad, country) pairs with at least ``min_share`` of all impressions.

    The first pass builds a count-min sketch with ``depth`` rows of ``width`` counters, where each pair increments
    one counter per row. All counters of a heavy hitter reach the threshold, which is rare for other pairs. The
    second pass aggregates only those candidates, so the reported totals are exact.
    """
    served_df = facts.filter(F.col("impressions") > 0)
    counter_ids = [
        row * width + F.pmod(F.xxhash64(F.lit(row), "ad_id", "country"), width)
        for row in range(depth)
    ]
    increments_df = served_df.select(
        F.explode(F.array(*counter_ids)).alias("counter"), "impressions"
    )
    sketch = dict(increments_df.groupBy("counter").sum("impressions").collect())
    total_impressions = sum(sketch.values()) // depth
    threshold = min_share * total_impressions
    heavy_counter_ids = [
        counter_id
        for counter_id, impressions in sketch.items()
        if impressions >= threshold
    ]
    return (
        served_df.filter(
            all_of(counter_id.isin(heavy_counter_ids) for counter_id in counter_ids)
        )
        .groupBy("ad_id", "country")
        .agg(F.sum("impressions").alias("estimated_impressions"))
        .filter(F.col("estimated_impressions") >= threshold)
        .withColumn("total_impressions", F.lit(total_impressions).cast("long"))
    )
