"""Streaming jobs that replay the input tables in two batches, with a stop and restart in between."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from funnelmill.plans.targets import create_fact_table, resolve_work_dir
from funnelmill.reports.performance import daily_performance
from funnelmill.schema import BATCH_COLUMNS, MEASURES
from funnelmill.sources import objects, raw_zone, tables
from funnelmill.streaming import live_reports
from funnelmill.streaming.ingest import (
    start_pipeline,
    start_ingest,
    start_notice_ingest,
)
from funnelmill.streaming.replay import (
    append_and_read_stream,
    replay_report,
    split_replay_batches,
)

# Default processing date for storage notifications.
PROCESSING_DAY = datetime.date(2026, 3, 12)


def stream_ingest_raw_files(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Build the fact table with streaming ingestion and read it back by name.

    Most partitions receive files in both replay batches, and the result still matches a batch run.
    """
    root = resolve_work_dir(spark, work_dir)
    table = create_fact_table(spark, root, in_catalog=True)
    for files in split_replay_batches(tables.raw_files(spark, data_dir)):
        raw_zone.restore_files(files, f"{root}/raw")
        start_ingest(f"{root}/raw", table, f"{root}/ingest").awaitTermination()
    return table.read_by_name()


def stream_ingest_from_notices(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    processing_day: datetime.date = PROCESSING_DAY,
) -> DataFrame:
    """Build the fact table from the files referenced by a stream of storage notifications and return its rows.

    The raw files are first written under their object keys. Missing dates default to ``processing_day``.
    """
    root = resolve_work_dir(spark, work_dir)
    table = create_fact_table(spark, root)
    objects.write_objects(tables.raw_files(spark, data_dir), f"{root}/files")
    for replay_batch in split_replay_batches(tables.file_notices(spark, data_dir)):
        notices = append_and_read_stream(replay_batch, f"{root}/inbox")
        query = start_notice_ingest(
            notices,
            f"{root}/files",
            table,
            f"{root}/ingest",
            default_date=processing_day,
        )
        query.awaitTermination()
    return table.read()


def stream_feed_to_daily_performance(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream the feed payloads through the raw zone into the fact table and return the daily performance report."""
    root = resolve_work_dir(spark, work_dir)
    table = create_fact_table(spark, root)
    for payloads in split_replay_batches(tables.feed_payloads(spark, data_dir)):
        for query in start_pipeline(
            append_and_read_stream(payloads, f"{root}/inbox"), root, table
        ):
            query.awaitTermination()
    return daily_performance(table.read())


def stream_campaign_summary(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Maintain the campaign summary as running totals, reading only new facts on each trigger."""
    facts = tables.delivery_history(spark, data_dir).select(
        "campaign_id", *MEASURES, *BATCH_COLUMNS
    )
    return replay_report(
        facts, resolve_work_dir(spark, work_dir), live_reports.campaign_summary
    )


def stream_top_creatives(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Maintain the top three ads by conversions per country and day, reranking as new rows arrive."""
    facts = tables.delivery_history(spark, data_dir).select(
        "date", "country", "ad_id", *MEASURES
    )
    return replay_report(
        facts, resolve_work_dir(spark, work_dir), live_reports.top_creatives
    )


def stream_ad_flights(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Track flight dates and spend per campaign and ad, merging flights when late-arriving rows fill gaps."""
    facts = tables.delivery_history(spark, data_dir).select(
        "campaign_id", "ad_id", "date", *MEASURES
    )
    return replay_report(
        facts, resolve_work_dir(spark, work_dir), live_reports.ad_flights
    )


def stream_feed_health(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Count rejected and missing-spend records per country in three-hour sliding windows, for alerting."""
    records = tables.delivery_records(spark, data_dir).select(
        "country", *MEASURES, *BATCH_COLUMNS
    )
    return replay_report(
        records, resolve_work_dir(spark, work_dir), live_reports.feed_health
    )


def stream_new_file_notices(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Deduplicate storage notifications by object key to list the files to load."""
    notices = tables.file_notices(spark, data_dir)
    return replay_report(
        notices, resolve_work_dir(spark, work_dir), live_reports.file_work_list
    )
