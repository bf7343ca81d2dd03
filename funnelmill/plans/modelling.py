"""Queries that fit a model to the input tables and apply it."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from funnelmill.models import (
    budget,
    clicks,
    conversions,
    forecast,
    root_causes,
    segments,
    shifts,
    spend,
)
from funnelmill.operators.cleaning import clean
from funnelmill.sources.tables import (
    delivery_history,
    delivery_records,
    monitored_history,
)

# Start dates of the holdout periods used to evaluate predictions on the history and the records.
HISTORY_HOLDOUT = datetime.date(2026, 2, 23)
RECORDS_HOLDOUT = datetime.date(2026, 3, 7)


def region_effects_net_of_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each region's effect on click-through rate, controlling for ad mix."""
    return clicks.estimate_region_effects(delivery_history(spark, data_dir))


def smoothed_conversion_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute conversion rates by ad and country, smoothed so that small samples do not distort rankings."""
    return conversions.smoothed_conversion_rates(delivery_history(spark, data_dir))


def learned_spend_imputation(
    spark: SparkSession, data_dir: str, holdout: datetime.date = RECORDS_HOLDOUT
) -> DataFrame:
    """Impute missing spend with a model that, unlike a median, accounts for each record's volume.

    Records that arrived on or after ``holdout`` are excluded from training and also scored to measure the error.
    """
    return spend.evaluate_spend_holdout(
        clean(delivery_records(spark, data_dir)), holdout
    )


def learned_ctr_prediction(
    spark: SparkSession, data_dir: str, holdout: datetime.date = HISTORY_HOLDOUT
) -> DataFrame:
    """Return the predicted and actual click-through rate per ad and country from ``holdout`` onwards."""
    return clicks.evaluate_ctr_holdout(delivery_history(spark, data_dir), holdout)


def campaign_spend_forecast(
    spark: SparkSession, data_dir: str, holdout: datetime.date = HISTORY_HOLDOUT
) -> DataFrame:
    """Return the forecast and actual spend of each active campaign for the seven days starting at ``holdout``."""
    return forecast.forecast_campaign_spend(delivery_history(spark, data_dir), holdout)


def city_performance_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster cities into four targeting segments by their click, cost and conversion metrics."""
    return segments.cluster_cities(delivery_history(spark, data_dir))


def creative_budget_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend how to reallocate each campaign's budget across ads and regions, with the expected conversion gain."""
    return budget.plan_budgets(delivery_history(spark, data_dir))


def kpi_shift_root_causes(
    spark: SparkSession, data_dir: str, day: datetime.date | None = None
) -> DataFrame:
    """Attribute each sudden shift in a daily rate, or its change on ``day``, to campaigns, ads, brands or locations.

    If the rates show only random variation, no shift is detected and the result is empty.
    """
    facts = delivery_history(spark, data_dir)
    return root_causes.explain_shifts(facts, shifts.find_shifts(facts, day=day))


def monitored_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days in the monitored weeks on which a rate spiked or dropped, with the root-cause segments."""
    facts = monitored_history(spark, data_dir)
    return root_causes.explain_shifts(facts, shifts.find_shifts(facts))
