"""Reconciliation of campaign spend against booked budgets."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelmill.reports.performance import filter_dated_facts

BUDGET_PERIOD_KEYS = ("campaign_id", "period_start")


def cents(column: str) -> Column:
    """Convert an amount to integer cents so that sums are exact, rounding halves away from zero."""
    return (F.col(column).cast("decimal(18, 2)") * 100).cast("long")


def reconcile_budgets(
    facts: DataFrame, bookings: DataFrame, period_days: int = 14
) -> DataFrame:
    """Return the budget, spend and first overspend dates for each campaign and booking period.

    ``exceeded_on`` is the first delivery date on which cumulative spend exceeded the budget, and ``visible_on`` is
    the first arrival date on which it did. Later refunds reset neither. Overlapping periods each count the spend.
    A campaign's spend outside all its periods is reported in an extra row with a null ``period_start`` and zero
    budget. Bookings with null fields are ignored.
    """
    budgets = (
        bookings.dropna()
        .groupBy(*BUDGET_PERIOD_KEYS)
        .agg(F.sum(cents("amount")).alias("budget_cents"))
    )
    period_end = F.date_add("period_start", period_days - 1)
    budget_days = budgets.withColumn(
        "date", F.explode(F.sequence("period_start", period_end))
    )
    # Pre-aggregate to one row per campaign, delivery date and arrival date, regardless of fact volume.
    daily_spend = (
        filter_dated_facts(facts)
        .groupBy("campaign_id", "date", "partition_date")
        .agg(F.sum(cents("spend")).alias("cents"))
    )
    period_spend = daily_spend.join(
        budget_days, ["campaign_id", "date"], "full"
    ).fillna({"budget_cents": 0})

    def date_if_over_budget(date_column: str) -> Column:
        cumulative_spend = F.sum("cents").over(
            Window.partitionBy(*BUDGET_PERIOD_KEYS).orderBy(date_column)
        )
        return F.when(
            F.isnotnull("cents") & (cumulative_spend > F.col("budget_cents")),
            F.col(date_column),
        )

    with_overspend_dates = period_spend.withColumns(
        {
            "exceeded_on": date_if_over_budget("date"),
            "visible_on": date_if_over_budget("partition_date"),
        }
    )
    return with_overspend_dates.groupBy(*BUDGET_PERIOD_KEYS, "budget_cents").agg(
        F.zeroifnull(F.sum("cents")).alias("spend_cents"),
        F.min("exceeded_on").alias("exceeded_on"),
        F.min("visible_on").alias("visible_on"),
    )
