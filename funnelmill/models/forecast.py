"""Forecast each campaign's daily spend one week ahead.

A forecast is the campaign's level times a weekday factor shared by all campaigns. The level is the mean of
its 3-, 7- and 14-day trailing medians: medians are robust to one-day spikes, and the short windows track a
campaign that is ramping up or down. Days without rows count as 0 once the campaign has started.
"""

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelmill.functions.numbers import array_median
from funnelmill.reports.performance import filter_dated_facts
from funnelmill.workspace import materialize

HORIZON_DAYS = 7
LEVEL_SPANS = (3, 7, 14)


def forecast_campaign_spend(facts: DataFrame, start_date: datetime.date) -> DataFrame:
    """Forecast one week from ``start_date`` for the campaigns with rows in the preceding two weeks.

    ``forecast_spend`` uses only rows dated before ``start_date``. For comparison, ``actual_spend`` is the
    spend recorded for the day so far, and ``last_week_spend`` is the spend seven days earlier.
    """
    offset = F.datediff("date", F.lit(start_date)).alias("offset")
    daily_spend = materialize(
        filter_dated_facts(facts)
        .groupBy("campaign_id", offset)
        .agg(F.sum("spend").alias("spend")),
        "campaign-days",
    )
    weekday_factors = F.lit(_compute_weekday_factors(daily_spend))
    level = sum(
        _deseasonalized_median(window_days, weekday_factors)
        for window_days in LEVEL_SPANS
    ) / len(LEVEL_SPANS)
    campaigns = _get_active_campaigns(daily_spend).withColumn(
        "level", F.greatest(level, F.lit(0.0))
    )

    days_ahead = F.col("ahead")
    return campaigns.withColumn(
        "ahead", F.explode(F.lit(list(range(HORIZON_DAYS))))
    ).select(
        "campaign_id",
        F.date_add(F.lit(start_date), days_ahead).alias("date"),
        _spend_at_offset(days_ahead).alias("actual_spend"),
        _spend_at_offset(days_ahead - 7).alias("last_week_spend"),
        (F.col("level") * weekday_factors[days_ahead]).alias("forecast_spend"),
    )


def _get_active_campaigns(daily_spend: DataFrame) -> DataFrame:
    """Return active campaigns with their ``start`` offset and ``spends`` by offset over the lookback and horizon."""
    in_window = F.col("offset").between(-max(LEVEL_SPANS), HORIZON_DAYS - 1)
    campaigns = daily_spend.groupBy("campaign_id").agg(
        F.min("offset").alias("start"),
        F.bool_or(in_window & (F.col("offset") < 0)).alias("running"),
        F.map_from_entries(
            F.collect_list(F.when(in_window, F.struct("offset", "spend")))
        ).alias("spends"),
    )
    return campaigns.filter("running")


def _spend_at_offset(offset: Column) -> Column:
    return F.zeroifnull(F.try_element_at("spends", offset))


def _deseasonalized_median(window_days: int, weekday_factors: Column) -> Column:
    """Return a campaign's median spend over its last ``window_days``, with weekly seasonality removed."""
    past_offsets = F.sequence(F.greatest("start", F.lit(-window_days)), F.lit(-1))
    return array_median(
        F.transform(
            past_offsets,
            lambda offset: _spend_at_offset(offset)
            / weekday_factors[F.pmod(offset, 7)],
        )
    )


def _compute_weekday_factors(daily_spend: DataFrame) -> list[float]:
    """Return each weekday's median total spend relative to the average across weekdays, starting at offset 0."""
    daily_totals = (
        daily_spend.filter("offset < 0")
        .groupBy("offset")
        .agg(F.greatest(F.sum("spend"), F.lit(0.0)).alias("spend"))
    )
    medians = dict(
        daily_totals.groupBy(F.pmod("offset", 7)).agg(F.median("spend")).collect()
    )
    positive_medians = [spend for spend in medians.values() if spend > 0]
    return [
        (
            medians[day] * len(positive_medians) / sum(positive_medians)
            if medians.get(day)
            else 1.0
        )
        for day in range(7)
    ]
