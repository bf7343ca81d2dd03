"""Reporting queries over the delivery history."""

from pyspark.sql import DataFrame, SparkSession

from funnelmill.operators.cleaning import clean
from funnelmill.operators.imputation import spend_lookups
from funnelmill.plans.targets import resolve_work_dir
from funnelmill.reports import (
    budgets,
    campaigns,
    creatives,
    geography,
    performance,
    sketches,
    trends,
)
from funnelmill.sources import parquet
from funnelmill.sources.tables import (
    campaign_budgets,
    delivery_history,
    delivery_records,
)

# Default geo filters for the dashboard.
DASHBOARD_PLACES = {
    "country": ("XA", "XB"),
    "state": ("Velquor", "North Ombrel", "Tarnvesk"),
}


def campaign_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lifetime totals and rates for each campaign."""
    return performance.campaign_summary(delivery_history(spark, data_dir))


def daily_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals and rates by campaign and delivery date, including late-arriving rows."""
    return performance.daily_performance(delivery_history(spark, data_dir))


def creative_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most granular standard report: one row per ad, campaign, brand, zipcode and day.

    The CPM denominator is truncated to whole thousands of impressions.
    """
    return performance.creative_performance(delivery_history(spark, data_dir))


def campaign_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the creative report aggregated across each campaign's ads, for comparing locations.

    The CPM denominator is truncated to whole thousands of impressions.
    """
    return performance.campaign_performance(delivery_history(spark, data_dir))


def facts_in_places(
    spark: SparkSession, data_dir: str, **places: geography.AllowedValues
) -> DataFrame:
    """Filter fact rows by country, state, city or zipcode, defaulting to ``DASHBOARD_PLACES``."""
    return geography.filter_geo(
        delivery_history(spark, data_dir), **(places or DASHBOARD_PLACES)
    )


def geo_filtered_daily_performance(
    spark: SparkSession, data_dir: str, **places: geography.AllowedValues
) -> DataFrame:
    """Return the daily report with dashboard geo filters applied.

    Pass allowed values for any of ``country``, ``state``, ``city`` and ``zipcode``. A row must match every filter.
    """
    return performance.daily_performance(facts_in_places(spark, data_dir, **places))


def geo_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a geographic rollup with one row per location at each ``level``, plus a grand total."""
    return geography.geo_breakdown(delivery_history(spark, data_dir))


def campaign_geo_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a geographic rollup for each campaign, showing where it over- or underperforms.

    ``ctr_index`` is above 1 where the local CTR exceeds the campaign's overall CTR.
    """
    return geography.campaign_geo_breakdown(delivery_history(spark, data_dir))


def rank_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five and bottom five cities by click-through rate, excluding low-volume cities."""
    return geography.rank_regions(delivery_history(spark, data_dir))


def brand_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals, rates and distinct ad and campaign counts for each brand."""
    return performance.brand_performance(delivery_history(spark, data_dir))


def ad_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total spend, performance metrics and the distinct campaign count for each ad."""
    return performance.ad_spend(delivery_history(spark, data_dir))


def cpm_truncation_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much truncating impressions to whole thousands overstates each campaign's CPM.

    Check this before quoting a CPM from the creative report.
    """
    return performance.cpm_truncation_gap(delivery_history(spark, data_dir))


def dashboard_cube(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Materialize a cube over the four dashboard filters so that any combination needs only a lookup.

    The dimensions are campaign, brand, country and day. ``rolled_up`` identifies which ones a row aggregates over.
    """
    cube_df = performance.dashboard_cube(delivery_history(spark, data_dir))
    return parquet.create(
        cube_df, f"{resolve_work_dir(spark, work_dir)}/dashboard_cube"
    )


def top_creatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each brand's top three ads by click-through rate."""
    return creatives.top_creatives(delivery_history(spark, data_dir))


def creative_significance_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether each ad's CTR is significantly higher or lower than that of its campaign's control ad."""
    return creatives.creative_significance_test(delivery_history(spark, data_dir))


def creative_fatigue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ad's click-through rate by age in weeks, to show when it should be replaced."""
    return creatives.creative_fatigue(delivery_history(spark, data_dir))


def rolling_campaign_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rolling seven-day KPIs and cumulative spend for every day in each campaign's date range.

    Days without delivery are included, so the series can be charted without gap filling.
    """
    return trends.rolling_campaign_kpis(delivery_history(spark, data_dir))


def weekly_brand_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank brands by weekly conversions and report their week-over-week changes."""
    return trends.weekly_brand_change(delivery_history(spark, data_dir))


def daily_spend_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a campaign's spend deviated from its recent baseline, e.g. after a budget error or outage."""
    return trends.daily_spend_anomalies(delivery_history(spark, data_dir))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's cumulative share of rows by arrival lag in days, to show when a day's data is final."""
    return trends.late_arrival_profile(delivery_history(spark, data_dir))


def daily_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily report's history, with a new row version for each day that late-arriving facts changed it.

    Filter on ``valid_from`` and ``valid_to`` to reproduce a previously reported figure.
    """
    return trends.daily_restatements(delivery_history(spark, data_dir))


def campaign_ad_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return campaign pairs that share ads, and how often both ran those ads in the same country on the same day."""
    return campaigns.campaign_ad_overlap(delivery_history(spark, data_dir))


def campaign_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each campaign's connected component, linked by shared ads, with the component's size and spend."""
    return campaigns.campaign_families(delivery_history(spark, data_dir))


def allocate_unknown_campaign_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each campaign's total spend, including its estimated share of the spend with no campaign ID."""
    return campaigns.allocate_unknown_campaign_spend(delivery_history(spark, data_dir))


def reconcile_spend_with_budgets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare campaign spend with booked budgets, reporting when each overrun occurred and appeared in the data."""
    return budgets.reconcile_budgets(
        delivery_history(spark, data_dir), campaign_budgets(spark, data_dir)
    )


def approx_spend_medians(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write approximate median spend at all four levels, for imputing records with no donor in their own batch.

    See :func:`funnelmill.operators.imputation.impute_from_lookups` for how to use the table.
    """
    lookups_df = spend_lookups(clean(delivery_records(spark, data_dir)), exact=False)
    return parquet.create(
        lookups_df, f"{resolve_work_dir(spark, work_dir)}/spend_medians"
    )


def approx_cost_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate CPC and CPM quantiles, by country and overall."""
    return sketches.cost_quantiles(delivery_history(spark, data_dir))


def approx_brand_coverage(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Estimate the number of distinct locations and placements each brand reached, by week and overall.

    Distinct counts are not additive, so weekly sketches are stored and merged to produce all estimates.
    """
    weekly_df = sketches.weekly_coverage_sketches(delivery_history(spark, data_dir))
    return sketches.brand_coverage(
        parquet.create(
            weekly_df, f"{resolve_work_dir(spark, work_dir)}/coverage_sketches"
        )
    )


def approx_heavy_ad_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the (ad, country) heavy hitters by delivery volume without aggregating every combination."""
    return sketches.heavy_ad_markets(delivery_history(spark, data_dir))
