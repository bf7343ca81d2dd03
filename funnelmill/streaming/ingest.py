"""Streaming ingestion into the raw zone and the fact table."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from funnelmill.jobs.loading import load_from_notifications
from funnelmill.operators.cleaning import DefaultDate, clean
from funnelmill.operators.transform import enrich
from funnelmill.schema import BATCH_COLUMNS
from funnelmill.sources.fact_table import FactTable
from funnelmill.sources.raw_zone import explode_payloads, stream_raw
from funnelmill.streaming.epoch_log import EpochLog
from funnelmill.streaming.triggers import configure_trigger
from funnelmill.workspace import releasing_stages

MAX_FILES_PER_TRIGGER = 100_000

_log = logging.getLogger(__name__)


def start_landing(
    payloads: DataFrame, raw_root: str, checkpoint_dir: str, every: str | None = None
) -> StreamingQuery:
    """Write a stream of feed responses to the raw zone with exactly-once semantics.

    Spark readers will only see the files committed by this stream, so use a dedicated ``raw_root``.
    """
    writer = (
        explode_payloads(payloads)
        .writeStream.format("text")
        .partitionBy(*BATCH_COLUMNS)
    )
    return configure_trigger(writer, checkpoint_dir, every).start(raw_root)


def start_ingest(
    raw_root: str,
    table: FactTable,
    state_dir: str,
    every: str | None = None,
    max_files_per_trigger: int = MAX_FILES_PER_TRIGGER,
    default_date: DefaultDate = None,
) -> StreamingQuery:
    """Stream the raw zone into the fact table, matching the result of a batch run over all files so far.

    A late-arriving file changes the medians of its entire batch. Cleaned records are therefore stored in
    ``state_dir``, and each batch that receives new records is fully rebuilt, while other batches are left untouched.
    Both writes overwrite partitions, so retrying after a failure does not duplicate rows.

    Every trigger lists the entire raw zone, and Spark tracks every file it has seen. For millions of files,
    use :func:`start_notice_ingest`.
    """
    epoch_log = EpochLog(table.spark, f"{state_dir}/received")

    @releasing_stages()
    def process_micro_batch(records_df: DataFrame, epoch_id: int) -> None:
        if changed_batches := epoch_log.put(clean(records_df, default_date), epoch_id):
            full_batches_df, batch_sizes = epoch_log.read(changed_batches)
            table.put_batches(
                enrich(full_batches_df, [size.kept for size in batch_sizes.values()]),
                changed_batches,
                rebalance=False,
            )
            table.announce(changed_batches)
        _log.info(
            "Trigger %d rebuilt %d batches in %s",
            epoch_id,
            len(changed_batches),
            table.path,
        )

    if table.database:
        table.declare()
    writer = stream_raw(
        table.spark, raw_root, max_files_per_trigger
    ).writeStream.foreachBatch(process_micro_batch)
    return configure_trigger(writer, f"{state_dir}/progress", every).start()


def start_notice_ingest(
    notifications: DataFrame,
    raw_root: str,
    table: FactTable,
    state_dir: str,
    every: str | None = None,
    default_date: DefaultDate = None,
) -> StreamingQuery:
    """Load the files under ``raw_root`` named in a notification stream, matching the result of a batch run over them.

    Each trigger reads only the notified files of batches that received a new file. Loaded files are tracked in a
    table and raw files are not copied, so the cost does not grow with the history of the raw zone.
    """

    def process_micro_batch(notifications_df: DataFrame, epoch_id: int) -> None:
        changed_batches = load_from_notifications(
            notifications_df, raw_root, table, default_date
        )
        _log.info(
            "Trigger %d rebuilt %d batches in %s",
            epoch_id,
            len(changed_batches),
            table.path,
        )

    if table.database:
        table.declare()
    return configure_trigger(
        notifications.writeStream.foreachBatch(process_micro_batch),
        f"{state_dir}/progress",
        every,
    ).start()


def start_pipeline(
    payloads: DataFrame, root: str, table: FactTable, every: str | None = None
) -> list[StreamingQuery]:
    """Start the landing and ingest streams, which load feed responses through ``root/raw`` into the fact table.

    If ``every`` is omitted, they run sequentially so that the ingest stream sees all landed files.
    """
    landing_query = start_landing(payloads, f"{root}/raw", f"{root}/landing", every)
    if every is None:
        landing_query.awaitTermination()
    return [landing_query, start_ingest(f"{root}/raw", table, f"{root}/ingest", every)]
