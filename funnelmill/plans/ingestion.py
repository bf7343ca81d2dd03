"""Queries that land, load and maintain data, and return the stored results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelmill.jobs import loading, maintenance, publishing
from funnelmill.operators.batches import in_batches, get_latest_days, list_batches
from funnelmill.operators.cleaning import cast_spend
from funnelmill.plans.targets import (
    create_history_table,
    create_unique_database,
    create_fact_table,
    restore_raw_zone,
    seed_table,
    resolve_work_dir,
)
from funnelmill.reports.performance import aggregate_totals
from funnelmill.schema import BATCH_COLUMNS
from funnelmill.sources import raw_zone, tables
from funnelmill.sources.fact_table import FactTable
from funnelmill.streaming import live_reports


def land_feed_payloads(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Unpack the feed payloads into the raw zone and return the landed records.

    Records are written without cleaning, so any batch can later be rebuilt from the original values. The
    result has one row per landed JSON object, with spend cast to a number.
    """
    raw_root = f"{resolve_work_dir(spark, work_dir)}/raw"
    raw_zone.write_raw_payloads(tables.feed_payloads(spark, data_dir), raw_root)
    return cast_spend(raw_zone.read_raw(spark, raw_root))


def transform_raw_files(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Build the fact table from JSON Lines files and return its rows.

    The files are first restored to a raw zone, so this runs the same job as the ``transform`` command.
    """
    root = resolve_work_dir(spark, work_dir)
    table = create_fact_table(spark, root)
    loading.run_batch(restore_raw_zone(spark, data_dir, root), table)
    return table.read()


def transform_notified_files(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Build the fact table from only the files referenced by storage notifications and return its rows.

    Late or duplicate notifications, and notifications for missing files, do not produce extra rows.
    """
    table = create_fact_table(spark, work_dir)
    files = tables.repartition_if_few_splits(tables.raw_files(spark, data_dir))
    loading.load_notified_files(files, tables.file_notices(spark, data_dir), table)
    return table.read()


def backfill_delivery_records(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load all batches of parsed records in a single job and return the stored rows.

    Medians are computed per batch, so a backfill produces the same result as loading each batch on arrival.
    """
    table = create_fact_table(spark, work_dir)
    loading.resume_batches(tables.delivery_records(spark, data_dir), table)
    return table.read()


def register_fact_table(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Register the fact table in the catalog and read it back by name.

    The latest partition date is written after registration, so its rows appear only after partition discovery.
    """
    facts = tables.delivery_history(spark, data_dir)
    is_latest = F.col("partition_date").isin(get_latest_days(facts, 1))
    table = create_fact_table(spark, work_dir, in_catalog=True)
    seed_table(table, facts.filter(~is_latest))
    table.declare()
    seed_table(table, facts.filter(is_latest))
    table.discover()
    return table.read_by_name()


def resume_missing_batches(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load the batches missing from the fact table after an interrupted load, leaving existing batches unchanged.

    The table is seeded with the history. Returns totals per batch, with ``origin`` set to ``stored``
    or ``loaded``.
    """
    table = create_history_table(spark, data_dir, work_dir)
    loading.resume_batches(tables.delivery_records(spark, data_dir), table)
    return _batch_totals_with_origin(
        table, ~in_batches(list_batches(tables.delivery_history(spark, data_dir)))
    )


def replace_reprocessed_batches(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Overwrite each batch that the feed resent, so that corrections replace the original rows.

    The table is seeded with the history. Returns totals per batch, with ``origin`` set to ``stored``
    or ``loaded``.
    """
    table = create_history_table(spark, data_dir, work_dir)
    return _batch_totals_with_origin(
        table,
        in_batches(
            loading.replace_batches(tables.delivery_records(spark, data_dir), table)
        ),
    )


def publish_fact_changes(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Reload the records over the history and return the inserted and deleted fact rows.

    The stored campaign summary and daily report are updated from the change feed, without scanning the facts.
    """
    root = resolve_work_dir(spark, work_dir)
    table = create_fact_table(spark, root)
    if not table.has_change_feed():
        seed_table(table, tables.delivery_history(spark, data_dir))
    changes = table.stream_changes()
    summary_report = live_reports.campaign_summary(changes, f"{root}/campaign_summary")
    daily_report = live_reports.daily_performance(changes, f"{root}/daily_performance")

    def process_pending_changes() -> None:
        for query in [summary_report.start(), daily_report.start()]:
            query.awaitTermination()

    process_pending_changes()
    loading.replace_batches(tables.delivery_records(spark, data_dir), table)
    process_pending_changes()
    return table.read_changes()


def publish_report_views(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Create the four standard views in the catalog and reconcile their totals in SQL.

    The history is loaded after publishing, since views reflect the table's current contents. The result has one
    row per view and campaign, and a campaign's totals should match across all four views.
    """
    table = create_fact_table(spark, work_dir, in_catalog=True)
    table.declare()
    publishing.publish_views(table)
    seed_table(table, tables.delivery_history(spark, data_dir))
    table.discover()
    return publishing.reconcile_views(spark, table.database)


def feed_to_campaign_summary(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run the pipeline end to end, from the feed payloads to the campaign summary view.

    The raw zone and the fact table persist in the work directory, and all four views in a new database.
    """
    root = resolve_work_dir(spark, work_dir)
    table = loading.run_flow(
        tables.feed_payloads(spark, data_dir), root, create_unique_database(spark, root)
    )
    return spark.table(f"{table.database}.campaign_summary")


def undo_replayed_batches(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Remove the duplicate rows that retried appends left in the fact table.

    A batch is treated as loaded n times if every row in it occurs a multiple of n times, which preserves
    duplicates sent by the feed itself. Returns each batch's totals before and after deduplication.
    """
    return maintenance.undo_replays(create_history_table(spark, data_dir, work_dir))


def compact_facts_by_day(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compact the history into a table partitioned by delivery date and return its daily totals.

    The fact table is partitioned by arrival minute, so a filter on ``date`` cannot prune its partitions.
    """
    path = f"{resolve_work_dir(spark, work_dir)}/facts_by_day"
    compacted = maintenance.compact_by_day(
        tables.delivery_history(spark, data_dir), path
    )
    return aggregate_totals(
        compacted,
        ["date"],
        F.count("*").alias("fact_rows"),
        F.count_distinct(*BATCH_COLUMNS).alias("batches"),
    )


def upsert_daily_performance(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert one partition date at a time into the stored daily report, as a nightly job would, and return it.

    The report is seeded with all but the last three days, which are then merged in order. Merges never
    reread older facts.
    """
    facts = tables.delivery_history(spark, data_dir)
    recent_days = get_latest_days(facts, 3)
    report = maintenance.DailyReport(
        spark, f"{resolve_work_dir(spark, work_dir)}/daily_performance"
    )
    report.merge(facts.filter(~F.col("partition_date").isin(recent_days)))
    for day in recent_days:
        report.merge(facts.filter(F.col("partition_date") == day))
    return report.read()


def _batch_totals_with_origin(table: FactTable, is_loaded: Column) -> DataFrame:
    origin = F.when(is_loaded, "loaded").otherwise("stored")
    return aggregate_totals(
        table.read(),
        BATCH_COLUMNS,
        origin.alias("origin"),
        F.count("*").alias("fact_rows"),
    )
