"""Delivery, cost and rate metrics by campaign, day, creative and brand."""

import itertools
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from funnelmill.functions.rates import (
    CpmForm,
    aggregate_rate_sql,
    aggregate_rate_columns,
    measure_sum_exprs,
)
from funnelmill.schema import MEASURES, GEO_COLUMNS


def filter_dated_facts(facts: DataFrame) -> DataFrame:
    """Keep facts with a non-null delivery date."""
    return facts.filter(F.isnotnull("date"))


def aggregate_totals(
    facts: DataFrame, keys: Sequence[Column | str], *extra_aggs: Column
) -> DataFrame:
    """Group by ``keys`` and compute ``extra_aggs`` and the sums of the four measures."""
    return facts.groupBy(*keys).agg(*extra_aggs, *measure_sum_exprs())


def aggregate_kpis(
    facts: DataFrame, keys: Sequence[Column | str], *extra_aggs: Column
) -> DataFrame:
    """Return :func:`aggregate_totals` plus the four rates, computed as ratios of sums, not averages of row rates."""
    return aggregate_totals(facts, keys, *extra_aggs).withColumns(
        aggregate_rate_columns()
    )


def with_decimal_spend(facts: DataFrame, scale: int = 2) -> DataFrame:
    """Cast spend to decimal so that report totals don't depend on row order."""
    return facts.withColumn("spend", F.col("spend").cast(DecimalType(28, scale)))


@dataclass(frozen=True)
class ReportSpec:
    """Definition of a standard report, used to generate both its DataFrame and its SQL view."""

    keys: Sequence[str]
    measures: Sequence[str] = MEASURES
    sum_prefix: str = ""
    rate_prefix: str = ""
    cpm: CpmForm = "exact"

    def of(self, facts: DataFrame) -> DataFrame:
        """Build the report from ``facts``."""
        return self.present(aggregate_totals(facts, self.keys))

    def present(self, totals: DataFrame, *extra_columns: str) -> DataFrame:
        """Select the report columns, then ``extra_columns``, from totals already aggregated by the report keys."""
        return totals.selectExpr(*self._select_list(), *extra_columns)

    def sql(self, table: str) -> str:
        """Return the report's SQL query over the given fact table."""
        keys = ", ".join(self.keys)
        sums = ", ".join(f"sum({name}) AS {name}" for name in MEASURES)
        return f"SELECT {', '.join(self._select_list())} FROM (SELECT {keys}, {sums} FROM {table} GROUP BY {keys})"

    def _select_list(self) -> list[str]:
        sums = [f"{name} AS {self.sum_prefix}{name}" for name in self.measures]
        rates = [
            f"{sql} AS {self.rate_prefix}{name}"
            for name, sql in aggregate_rate_sql(self.cpm).items()
        ]
        return [*self.keys, *sums, *rates]


_REPORT_MEASURE_ORDER = ("impressions", "clicks", "spend", "conversions")

CAMPAIGN_SUMMARY = ReportSpec(
    ("campaign_id",),
    _REPORT_MEASURE_ORDER,
    sum_prefix="total_",
    rate_prefix="campaign_",
)
DAILY_PERFORMANCE = ReportSpec(
    ("date", "campaign_id"),
    _REPORT_MEASURE_ORDER,
    sum_prefix="daily_",
    rate_prefix="daily_",
)
CAMPAIGN_PERFORMANCE = ReportSpec(
    ("campaign_id", "brand", *GEO_COLUMNS, "date"), cpm="truncated"
)
CREATIVE_PERFORMANCE = ReportSpec(
    ("ad_id", *CAMPAIGN_PERFORMANCE.keys), sum_prefix="total_", cpm="truncated"
)

VIEWS = {
    "campaign_summary": CAMPAIGN_SUMMARY,
    "daily_performance": DAILY_PERFORMANCE,
    "campaign_performance": CAMPAIGN_PERFORMANCE,
    "creative_performance": CREATIVE_PERFORMANCE,
}


def campaign_summary(facts: DataFrame) -> DataFrame:
    """Return totals and rates per campaign."""
    return CAMPAIGN_SUMMARY.of(facts)


def daily_performance(facts: DataFrame) -> DataFrame:
    """Return totals and rates per delivery date and campaign. Late-arriving rows count under their delivery date."""
    return DAILY_PERFORMANCE.of(facts)


def campaign_performance(facts: DataFrame, cpm: CpmForm = "truncated") -> DataFrame:
    """Return totals and rates per campaign, brand, location and day."""
    return replace(CAMPAIGN_PERFORMANCE, cpm=cpm).of(facts)


def creative_performance(facts: DataFrame, cpm: CpmForm = "truncated") -> DataFrame:
    """Return totals and rates per ad, campaign, brand, location and day."""
    return replace(CREATIVE_PERFORMANCE, cpm=cpm).of(facts)


def brand_performance(facts: DataFrame) -> DataFrame:
    """Return totals and rates per brand, with distinct ad and campaign counts."""
    # Two distinct counts expand the input threefold, so pre-aggregate it.
    ad_campaign_totals = aggregate_totals(facts, ["brand", "ad_id", "campaign_id"])
    ad_count = F.count_distinct("ad_id")
    campaign_count = F.count_distinct("campaign_id")
    return aggregate_kpis(
        ad_campaign_totals,
        ["brand"],
        ad_count.alias("ads"),
        campaign_count.alias("campaigns"),
    )


def ad_spend(facts: DataFrame) -> DataFrame:
    """Return totals and rates per ad, with the number of campaigns that ran it."""
    return aggregate_kpis(
        facts, ["ad_id"], F.count_distinct("campaign_id").alias("campaigns")
    )


def cpm_truncation_gap(facts: DataFrame) -> DataFrame:
    """Per campaign, compare exact CPM with the creative report's CPM, which truncates impressions to thousands."""
    truncated_cpm = aggregate_rate_columns("truncated")["cpm"]
    is_cpm_defined = F.col("impressions") >= 1000
    inflation_factor = F.try_divide(
        "impressions", F.col("impressions") - F.col("impressions") % 1000
    )
    return (
        aggregate_totals(facts, CREATIVE_PERFORMANCE.keys)
        .groupBy("campaign_id")
        .agg(
            F.count("*").alias("cells"),
            F.count_if(~is_cpm_defined).alias("undefined_cells"),
            F.avg(F.when(is_cpm_defined, aggregate_rate_columns()["cpm"])).alias(
                "mean_exact_cpm"
            ),
            F.avg(F.when(is_cpm_defined, truncated_cpm)).alias("mean_truncated_cpm"),
            F.max(F.when(is_cpm_defined, inflation_factor)).alias("max_factor"),
        )
    )


def dashboard_cube(
    facts: DataFrame, dimensions: Sequence[str] = ("campaign_id", "brand", "country")
) -> DataFrame:
    """Build a cube of totals, rates and exact distinct ad counts over ``dimensions`` and the date.

    ``rolled_up`` is a grouping ID with one bit set per rolled-up dimension. The first dimension is the highest bit
    and the date is the lowest. It distinguishes a null date from the subtotal across all dates.
    """
    keys = [*dimensions, "date"]
    expanded_totals = aggregate_totals(facts, keys).withColumn(
        "rolled_up", F.explode(F.lit(list(range(2 ** len(keys)))))
    )
    masked_keys = {
        key: F.when(F.bit_get("rolled_up", F.lit(bit)) == 0, F.col(key))
        for bit, key in enumerate(reversed(keys))
    }
    partial_aggregates = expanded_totals.withColumns(masked_keys).unionByName(
        _ad_counts(facts, dimensions), allowMissingColumns=True
    )
    return aggregate_kpis(
        partial_aggregates, ["rolled_up", *keys], F.sum("ads").alias("ads")
    )


def _ad_counts(facts: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Return one row per distinct ad in each cube group. Active days are shuffled as bitmaps, 64 days per row."""
    epoch_day = F.unix_date("date")
    with_day_bits = facts.withColumns(
        {
            "block": F.shiftright(epoch_day, 6),
            "days": F.expr("shiftleft(1L, unix_date(date) & 63)"),
        }
    )
    day_bitmap = F.bit_or("days").alias("days")
    ad_bitmaps = with_day_bits.groupBy(*dimensions, "block", "ad_id").agg(day_bitmap)
    keys = [*dimensions, "block"]
    grouping_sets = [
        [*subset, "ad_id"]
        for size in range(len(keys) + 1)
        for subset in itertools.combinations(keys, size)
    ]
    rolled_up = F.grouping_id().cast("int").alias("rolled_up")
    cube_by_ad = ad_bitmaps.groupingSets(grouping_sets, "ad_id", *keys).agg(
        rolled_up, day_bitmap
    )
    offsets = F.when(F.isnotnull("block"), F.sequence(F.lit(0), F.lit(63)))
    active_days = cube_by_ad.withColumn("offset", F.explode_outer(offsets)).filter(
        "offset IS NULL OR bit_get(days, offset) = 1"
    )
    date = F.date_from_unix_date(F.col("block") * 64 + F.col("offset")).alias("date")
    return active_days.select("rolled_up", *dimensions, date, F.lit(1).alias("ads"))
