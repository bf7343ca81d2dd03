"""Time series performance reports.

Facts are pre-aggregated by day or week before any window function runs, so a window partition holds at most one
row per calendar day, regardless of how many facts its campaign, brand or country has.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelmill.functions.numbers import array_lower_median
from funnelmill.functions.rates import aggregate_rate_columns
from funnelmill.functions.times import arrival_day, week_start
from funnelmill.operators.ranking import rank_by_count
from funnelmill.reports.performance import filter_dated_facts, aggregate_totals
from funnelmill.schema import MEASURES
from funnelmill.workspace import materialize

# Spend below half a cent is treated as zero.
_MIN_SPEND = 0.005


def rolling_campaign_kpis(facts: DataFrame, days: int = 7) -> DataFrame:
    """Build a gap-filled daily series per campaign with cumulative spend and rolling sums and rates over ``days``."""
    date_window = Window.partitionBy("campaign_id").orderBy("date")
    daily_df = aggregate_totals(filter_dated_facts(facts), ["campaign_id", "date"])
    fill_end_date = F.coalesce(F.date_sub(F.lead("date").over(date_window), 1), "date")
    gap_filled_df = (
        daily_df.withColumn("until", fill_end_date)
        .select(
            "campaign_id",
            *MEASURES,
            F.posexplode(F.sequence("date", "until")).alias("days_since", "date"),
        )
        .withColumns(
            {
                name: F.when(F.col("days_since") == 0, F.col(name)).otherwise(0)
                for name in MEASURES
            }
        )
    )
    rolling_df = gap_filled_df.select(
        "campaign_id",
        "date",
        F.col("spend").alias("day_spend"),
        F.sum("spend")
        .over(date_window.rowsBetween(Window.unboundedPreceding, 0))
        .alias("spend_to_date"),
        *(
            F.sum(name).over(date_window.rowsBetween(1 - days, 0)).alias(name)
            for name in MEASURES
        ),
    )
    rates = aggregate_rate_columns()
    return rolling_df.withColumns(rates).withColumnsRenamed(
        {name: f"{name}_{days}d" for name in (*MEASURES, *rates)}
    )


def weekly_brand_change(facts: DataFrame) -> DataFrame:
    """Compare each brand's spend, click-through rate and rank by conversions week over week."""
    weekly_df = materialize(
        aggregate_totals(
            filter_dated_facts(facts), ["brand", week_start("date").alias("week_start")]
        ),
        "brand-weeks",
    )
    ranked_df = rank_by_count(
        weekly_df.withColumn("ctr", aggregate_rate_columns()["ctr"]),
        ["week_start"],
        "conversions",
    )
    last_active_week = F.lag(F.struct("week_start", "rank", "ctr", "spend")).over(
        Window.partitionBy("brand").orderBy("week_start")
    )
    prev_week = F.when(
        F.datediff("week_start", "last_active.week_start") == 7, F.col("last_active")
    )
    return ranked_df.withColumn("last_active", last_active_week).select(
        *ranked_df.columns,
        prev_week["rank"].alias("previous_rank"),
        prev_week["ctr"].alias("previous_ctr"),
        F.when(
            prev_week["spend"] >= _MIN_SPEND, F.try_divide("spend", prev_week["spend"])
        ).alias("spend_ratio"),
    )


def daily_spend_anomalies(
    facts: DataFrame,
    lookback_days: int = 14,
    min_baseline_days: int = 7,
    mad_threshold: int = 5,
) -> DataFrame:
    """Find the days on which a campaign's spend is an outlier relative to its active days in the lookback window.

    An outlier is more than ``mad_threshold`` median absolute deviations (MAD) from the median. Spend is converted
    to integer cents to keep the comparison exact.
    """
    cents = (F.col("spend").cast("decimal(30,2)") * 100).cast("long")
    daily_df = (
        filter_dated_facts(facts)
        .groupBy("campaign_id", "date")
        .agg(F.sum(cents).alias("spend_cents"))
    )
    lookback_window = (
        Window.partitionBy("campaign_id")
        .orderBy(F.unix_date("date"))
        .rangeBetween(-lookback_days, -1)
    )
    median = F.col("median_cents")
    mad = F.col("mad_cents")
    deviation = F.col("spend_cents") - median
    return (
        daily_df.withColumn(
            "baseline", F.collect_list("spend_cents").over(lookback_window)
        )
        .withColumns(
            {
                "baseline_days": F.size("baseline"),
                "median_cents": array_lower_median(F.col("baseline")),
            }
        )
        .withColumn(
            "mad_cents",
            array_lower_median(F.transform("baseline", lambda x: F.abs(x - median))),
        )
        .filter(
            (F.col("baseline_days") >= min_baseline_days)
            & (mad > 0)
            & (F.abs(deviation) > mad_threshold * mad)
        )
        .withColumn("direction", F.when(deviation > 0, "high").otherwise("low"))
        .drop("baseline")
    )


def late_arrival_profile(facts: DataFrame) -> DataFrame:
    """Aggregate facts by country and days from delivery to arrival, with the cumulative share of dated rows."""
    lag_days = F.datediff(arrival_day(), "date").alias("lag_days")
    lag_totals_df = aggregate_totals(
        facts, ["country", lag_days], F.count("*").alias("fact_rows")
    )
    country_window = Window.partitionBy("country")
    dated_count = F.sum(F.when(F.isnotnull("lag_days"), F.col("fact_rows")))
    share = dated_count.over(
        country_window.orderBy(F.asc_nulls_first("lag_days"))
    ) / dated_count.over(country_window)
    return lag_totals_df.select(
        "country",
        "lag_days",
        "fact_rows",
        "impressions",
        "spend",
        share.alias("arrived_share"),
    )


def daily_restatements(facts: DataFrame) -> DataFrame:
    """Return every version of each campaign's daily metrics, valid from one arrival date to the next (SCD Type 2)."""
    arrival_window = Window.partitionBy("date", "campaign_id").orderBy("partition_date")
    versions_df = aggregate_totals(
        facts, ["date", "campaign_id", "partition_date"]
    ).select(
        "date",
        "campaign_id",
        F.row_number().over(arrival_window).alias("version"),
        F.col("partition_date").alias("valid_from"),
        F.lead("partition_date").over(arrival_window).alias("valid_to"),
        *(F.sum(name).over(arrival_window).alias(name) for name in MEASURES),
    )
    return versions_df.withColumns(aggregate_rate_columns())
