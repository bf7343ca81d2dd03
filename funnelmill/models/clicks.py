"""Click-through rate (CTR) models."""

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelmill.functions.numbers import safe_divide
from funnelmill.models.effects import Effects, fit_effects, log_rate_residual
from funnelmill.reports.performance import aggregate_kpis
from funnelmill.workspace import cached, materialize

MARKET_KEYS = ("ad_id", "country")
REGION_KEYS = ("country", "state")


def fit_ctr_model(
    facts: DataFrame,
    as_of: datetime.date,
    half_life_days: float = 7.0,
    prior_clicks: float = 100.0,
) -> Effects:
    """Fit country, ad and ad-by-country effects on the rows dated before ``as_of``.

    To account for ad fatigue, row weights decay exponentially with a half-life of ``half_life_days``.
    """
    weight = F.pow(0.5, F.datediff(F.lit(as_of), "date") / half_life_days)
    markets = (
        facts.filter(F.col("date") < as_of)
        .groupBy(*MARKET_KEYS)
        .agg(
            *(
                F.sum(F.col(name) * weight).alias(name)
                for name in ("impressions", "clicks")
            )
        )
    )
    residual = log_rate_residual(F.col("clicks"), F.col("impressions"), prior_clicks)
    return fit_effects(
        materialize(markets, "markets"),
        [("country",), ("ad_id",), MARKET_KEYS],
        residual,
    )


def predict_ctr(model: Effects, markets: DataFrame) -> DataFrame:
    """Add ``predicted_ctr`` to rows with an ad and a country, including those unseen in training."""
    return (
        model.score(markets)
        .withColumn("predicted_ctr", F.least(F.exp("score"), F.lit(1.0)))
        .drop("score")
    )


def evaluate_ctr_holdout(
    facts: DataFrame, first_holdout_day: datetime.date
) -> DataFrame:
    """Train on rows before ``first_holdout_day`` and return actual and predicted holdout CTR per ad and country."""
    holdout_kpis = aggregate_kpis(
        facts.filter(F.col("date") >= first_holdout_day), MARKET_KEYS
    )
    markets = holdout_kpis.select(
        *MARKET_KEYS, "impressions", "clicks", F.col("ctr").alias("actual_ctr")
    )
    return predict_ctr(fit_ctr_model(facts, first_holdout_day), markets)


def estimate_region_effects(facts: DataFrame, num_iterations: int = 10) -> DataFrame:
    """Estimate each region's CTR index, both as observed (``raw_index``) and adjusted for ad mix.

    Clicks are modelled as impressions times an ad factor times a region factor, and each iteration fits the
    two in turn. The cells (one row per ad and region) stay partitioned by ad, so an iteration shuffles only
    the region aggregates, provided their materialized table is small enough to broadcast.
    """
    ad_window = Window.partitionBy("ad_id")
    ad_factor = safe_divide(
        "ad_clicks", F.sum(F.col("impressions") * F.col("factor")).over(ad_window)
    )
    expected_clicks = F.col("impressions") * ad_factor
    region_factor = safe_divide(F.sum("clicks"), F.sum("expected")).alias("factor")
    sum_exprs = [F.sum(name).alias(name) for name in ("impressions", "clicks")]

    ad_region_totals = facts.groupBy("ad_id", *REGION_KEYS).agg(*sum_exprs)
    with cached(
        ad_region_totals.withColumn("ad_clicks", F.sum("clicks").over(ad_window))
    ) as cells:
        weighted = cells.withColumn("factor", F.lit(1.0))
        for _ in range(num_iterations):
            regions = (
                weighted.withColumn("expected", expected_clicks)
                .groupBy(*REGION_KEYS)
                .agg(*sum_exprs, region_factor)
            )
            fitted = materialize(regions, "region-factors")
            weighted = cells.join(
                fitted.select(*REGION_KEYS, "factor"), list(REGION_KEYS)
            )

    overall_ctr = fitted.agg(
        safe_divide(F.sum("clicks"), F.sum("impressions"))
    ).first()[0]
    raw_index = safe_divide(safe_divide("clicks", "impressions"), F.lit(overall_ctr))
    return fitted.select(
        *REGION_KEYS,
        "impressions",
        "clicks",
        raw_index.alias("raw_index"),
        F.col("factor").alias("adjusted_index")
    )
