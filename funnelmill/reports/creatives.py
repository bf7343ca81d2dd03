"""Creative ranking, significance testing and fatigue reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelmill.functions.numbers import safe_divide
from funnelmill.functions.rates import RATES
from funnelmill.functions.text import has_known_values
from funnelmill.operators.joins import null_safe_join
from funnelmill.operators.ranking import top_k
from funnelmill.reports.performance import (
    filter_dated_facts,
    aggregate_kpis,
    aggregate_totals,
)
from funnelmill.schema import MEASURES


def top_creatives(
    facts: DataFrame, metric: str = "ctr", k: int = 3, ascending: bool = False
) -> DataFrame:
    """Return the top ``k`` ads per brand by any measure or rate, breaking ties by ascending ad ID."""
    sort_order = [F.asc(metric) if ascending else F.desc(metric), "ad_id"]
    top_ads = top_k(aggregate_kpis(facts, ["brand", "ad_id"]), ["brand"], sort_order, k)
    return top_ads.select("brand", "rank", "ad_id", *MEASURES, *RATES)


def creative_significance_test(facts: DataFrame, critical_z: float = 1.96) -> DataFrame:
    """Run a two-proportion z-test of each ad's CTR against the ad with the most impressions in its campaign."""
    ad_kpis = aggregate_kpis(
        facts.filter(has_known_values("campaign_id", "ad_id")), ["campaign_id", "ad_id"]
    )
    controls = top_k(
        ad_kpis, ["campaign_id"], [F.desc("impressions"), "ad_id"], 1
    ).select(
        "campaign_id",
        F.struct("ad_id", "impressions", "clicks", "ctr").alias("control"),
    )
    impressions = F.col("impressions")
    control_impressions = F.col("control.impressions")
    pooled_ctr = F.try_divide(
        F.col("clicks") + F.col("control.clicks"), impressions + control_impressions
    )
    variance = (
        pooled_ctr
        * (1 - pooled_ctr)
        * (
            F.try_divide(F.lit(1), impressions)
            + F.try_divide(F.lit(1), control_impressions)
        )
    )
    z_score = F.when(
        variance > 0,
        F.try_divide(F.col("ctr") - F.col("control.ctr"), F.sqrt(variance)),
    )
    verdict = (
        F.when(z_score >= critical_z, "better")
        .when(z_score <= -critical_z, "worse")
        .otherwise("unclear")
    )
    variants = null_safe_join(ad_kpis, controls, ["campaign_id"]).filter(
        "ad_id != control.ad_id"
    )
    return variants.select(
        "campaign_id",
        "ad_id",
        F.col("control.ad_id").alias("control_ad_id"),
        "impressions",
        "clicks",
        "ctr",
        F.col("control.ctr").alias("control_ctr"),
        z_score.alias("z"),
        verdict.alias("verdict"),
    )


def creative_fatigue(facts: DataFrame) -> DataFrame:
    """Return each ad's CTR by week since its first delivery, and the ratio to its week 0 CTR."""
    ad_window = Window.partitionBy("ad_id")
    daily_totals = aggregate_totals(
        filter_dated_facts(facts).filter(has_known_values("ad_id")), ["ad_id", "date"]
    )
    age_week = (
        F.floor(F.datediff("date", "first_date") / 7).cast("int").alias("age_week")
    )
    weekly_kpis = aggregate_kpis(
        daily_totals.withColumn("first_date", F.min("date").over(ad_window)),
        ["ad_id", age_week, "first_date"],
    )
    age_window = ad_window.orderBy("age_week")
    return weekly_kpis.select(
        "ad_id",
        "age_week",
        "first_date",
        "impressions",
        "clicks",
        (F.sum("impressions").over(age_window) - F.col("impressions")).alias(
            "impressions_before"
        ),
        "ctr",
        safe_divide("ctr", F.first("ctr").over(age_window)).alias("ctr_retained"),
    )
