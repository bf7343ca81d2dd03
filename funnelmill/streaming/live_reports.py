"""Materialized reports updated incrementally from a stream. Each takes the stream and a dedicated root directory.

Fact-based reports accept either new fact rows or a fact table's signed change feed, and stay in sync with that table.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelmill.functions.text import parse_date, parse_number
from funnelmill.functions.times import (
    arrival_minute,
    format_batch_label,
    batch_columns_from_path,
    batch_columns_from_timestamp,
)
from funnelmill.operators.changes import merge_deltas, aggregate_deltas
from funnelmill.operators.cleaning import fill_defaults, rejection_reason
from funnelmill.operators.feed import parse_notifications
from funnelmill.operators.ranking import top_k
from funnelmill.reports import flights
from funnelmill.reports.performance import (
    CAMPAIGN_SUMMARY,
    DAILY_PERFORMANCE,
    filter_dated_facts,
)
from funnelmill.schema import PLACEHOLDERS
from funnelmill.sources.keyed_table import by_day, partition_by_week
from funnelmill.streaming.report_sinks import (
    DerivedReport,
    LiveReport,
    RunningTotals,
    Transform,
)


def campaign_summary(facts: DataFrame, root: str) -> LiveReport:
    """Report totals and rates per campaign, with the latest batch that ever contributed a row to it."""
    last_batch = format_batch_label(F.max(arrival_minute())).alias("last_batch")

    def build_summary(totals_df: DataFrame) -> DataFrame:
        return CAMPAIGN_SUMMARY.present(totals_df.filter("fact_rows > 0"), "last_batch")

    return RunningTotals(
        aggregate_deltas(facts, CAMPAIGN_SUMMARY.keys, last_batch),
        root,
        CAMPAIGN_SUMMARY.keys,
        build_summary,
    )


def daily_performance(facts: DataFrame, root: str) -> LiveReport:
    """Report totals and rates per delivery date and campaign."""
    return _build_report_from_totals(
        facts,
        root,
        DAILY_PERFORMANCE.keys,
        [],
        DAILY_PERFORMANCE.present,
        partition_by_week("date"),
    )


def feed_health(records: DataFrame, root: str, window_hours: int = 3) -> LiveReport:
    """Report rejected records and missing spend per country, in sliding windows that start every UTC hour."""
    is_rejected = rejection_reason().isNotNull()
    flags_df = fill_defaults(records, {"country": PLACEHOLDERS["country"]}).select(
        F.timestamp_seconds(arrival_minute() * 60).alias("arrived_at"),
        "country",
        is_rejected.alias("is_rejected"),
        (~is_rejected & parse_number("spend").isNull()).alias("lacks_spend"),
    )
    counts_df = flags_df.groupBy(
        F.window("arrived_at", f"{window_hours} hours", "1 hour"), "country"
    ).agg(
        F.count("*").alias("records"),
        F.count_if("is_rejected").alias("rejected"),
        F.count_if("lacks_spend").alias("missing_spend"),
    )
    counts_df = counts_df.select(
        F.col("window.start").alias("window_start"), *counts_df.drop("window").columns
    )

    def add_rejected_share(totals_df: DataFrame) -> DataFrame:
        return totals_df.withColumn(
            "rejected_share", F.col("rejected") / F.col("records")
        )

    utc_date = batch_columns_from_timestamp("window_start")["partition_date"].cast(
        "date"
    )
    return RunningTotals(
        counts_df,
        root,
        ["window_start", "country"],
        add_rejected_share,
        partition_by_week(utc_date),
    )


def top_creatives(facts: DataFrame, root: str, k: int = 3) -> LiveReport:
    """Report the top ``k`` ads by conversions per date and country.

    Totals are retained for all ads, because negative conversions can move an ad back into the top ``k``.
    """
    group_keys = ["date", "country"]

    def select_top_ads(totals_df: DataFrame) -> DataFrame:
        top_ads_df = top_k(totals_df, group_keys, [F.desc("conversions"), "ad_id"], k)
        return top_ads_df.select(
            *group_keys, "rank", "ad_id", "conversions", "clicks", "spend"
        )

    return _build_report_from_totals(
        filter_dated_facts(facts),
        root,
        group_keys,
        ["ad_id"],
        select_top_ads,
        partition_by_week("date"),
    )


def ad_flights(
    facts: DataFrame, root: str, max_gap_days: int = flights.MAX_GAP_DAYS
) -> LiveReport:
    """Report each ad's flights (delivery periods) per campaign. A late row can extend a flight or merge two."""

    def sessionize(daily_totals_df: DataFrame) -> DataFrame:
        return flights.sessionize_flights(daily_totals_df, max_gap_days)

    return _build_report_from_totals(
        filter_dated_facts(facts), root, flights.CAMPAIGN_AD_KEYS, ["date"], sessionize
    )


def file_work_list(notices: DataFrame, root: str) -> LiveReport:
    """Report one row per notified file, with its batch, first notification time and distinct notification count."""
    batch_columns = batch_columns_from_path(F.col("object_key"))

    def parse_and_deduplicate(df: DataFrame) -> DataFrame:
        return parse_notifications(df).distinct()

    def aggregate_by_file(parsed_df: DataFrame) -> DataFrame:
        by_file = parsed_df.withColumns(batch_columns).groupBy(
            "object_key", *batch_columns
        )
        return by_file.agg(
            F.min("sent_at").alias("first_sent_at"),
            F.count_distinct("notice_id").alias("notices"),
        )

    partition_expr = by_day(parse_date(batch_columns["partition_date"]))
    return DerivedReport(
        notices,
        root,
        ["object_key"],
        parse_and_deduplicate,
        lambda df: df.distinct(),
        aggregate_by_file,
        partition_expr,
    )


def _build_report_from_totals(
    facts: DataFrame,
    root: str,
    keys: Sequence[str],
    detail_keys: Sequence[str],
    derive: Transform,
    folder: Column | None = None,
) -> LiveReport:
    """Build a report on ``keys`` from totals by ``keys`` and ``detail_keys``, excluding groups with no facts left."""
    return DerivedReport(
        facts,
        root,
        keys,
        summarize=lambda df: aggregate_deltas(df, [*keys, *detail_keys]),
        merge=lambda deltas_df: merge_deltas(deltas_df, [*keys, *detail_keys]),
        derive=lambda totals_df: derive(totals_df.filter("fact_rows > 0")),
        folder=folder,
    )
