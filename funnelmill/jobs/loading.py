"""Load the fact table from records, landed files, storage notifications and feed responses."""

import logging
from collections.abc import Callable, Collection, Mapping
from typing import Literal, get_args

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelmill.functions.text import parse_number
from funnelmill.jobs.publishing import publish_views
from funnelmill.operators.batches import (
    Batch,
    BatchSize,
    compute_batch_sizes,
    in_batches,
    list_batches,
)
from funnelmill.operators.cleaning import DefaultDate, clean, rejection_reason
from funnelmill.operators.feed import (
    parse_notifications,
    explode_file_lines,
    parse_records,
    with_batch_from_timestamp,
    with_batch_from_path,
)
from funnelmill.operators.transform import enrich
from funnelmill.schema import FEED_FIELDS, LOADED_FILES_SCHEMA
from funnelmill.sources import objects
from funnelmill.sources.fact_table import FactTable
from funnelmill.sources.loaded_files import LoadedFiles
from funnelmill.sources.raw_zone import write_raw_payloads, read_batch_lines, read_lines
from funnelmill.workspace import releasing_stages, materialize

LoadMode = Literal["append", "resume", "replace"]

_log = logging.getLogger(__name__)


def append_batches(
    records: DataFrame, table: FactTable, default_date: DefaultDate = None
) -> list[Batch]:
    """Transform and append any number of batches in one run, and return them. Empty input writes nothing."""
    return load(records, table, "append", default_date)


def resume_batches(
    records: DataFrame, table: FactTable, default_date: DefaultDate = None
) -> list[Batch]:
    """Transform and write only the batches that are missing or were partially written by an interrupted job."""
    return load(records, table, "resume", default_date)


def replace_batches(
    records: DataFrame, table: FactTable, default_date: DefaultDate = None
) -> list[Batch]:
    """Transform the batches in ``records``, overwrite their stored versions, and return those batches.

    A stored batch is truncated if all of its new records are dropped. This operation is idempotent.
    """
    return load(records, table, "replace", default_date)


@releasing_stages()
def load(
    records: DataFrame,
    table: FactTable,
    mode: LoadMode = "append",
    default_date: DefaultDate = None,
) -> list[Batch]:
    """Load complete batches of ``records`` and return those written. ``mode`` controls handling of existing batches."""
    return _load_sized_batches(
        records, _compute_record_counts(records), table, mode, default_date
    )


@releasing_stages()
def run_batch(
    path: str,
    table: FactTable,
    mode: LoadMode = "append",
    default_date: DefaultDate = None,
) -> list[Batch]:
    """Load JSON-lines data from a file, directory or glob, skipping files with no records.

    Loaded files are tracked in a manifest. A batch that receives a new file is rebuilt from all of its files, which
    must still exist. Loading files incrementally therefore matches loading them together, and no file is appended
    twice. ``replace`` mode rebuilds every input batch from its remaining files.
    """
    records = _parse_and_stage(read_lines(table.spark, path))
    batch_sizes = _compute_record_counts(records)
    manifest = LoadedFiles(table)
    if not batch_sizes:
        _log.info("No records in %s", path)
        return []
    input_files = records.select(*LOADED_FILES_SCHEMA.names).distinct()
    tracked_files = manifest.of_batches(list(batch_sizes))
    tracked_batches = list_batches(tracked_files) if manifest.exists() else []
    # Record a new batch's files in the manifest before writing it, so a retry after a crash does not append duplicates.
    manifest.add(input_files.filter(~in_batches(tracked_batches)))
    loaded_batches = _load_sized_batches(
        records, batch_sizes, table, mode, default_date, skipped=tracked_batches
    )

    new_files = input_files.filter(in_batches(tracked_batches)).join(
        tracked_files, "path", "left_anti"
    )
    if tracked_batches and mode != "replace":
        tracked_batches = sorted(
            set(tracked_batches)
            .difference(table.whole_among(tracked_batches))
            .union(list_batches(new_files))
        )
    if tracked_batches:
        previous_files = tracked_files.filter(in_batches(tracked_batches)).join(
            input_files, "path", "left_anti"
        )
        lines = objects.read_lines(
            objects.filter_existing_files(previous_files)
            if mode == "replace"
            else previous_files
        )
        combined_records = records.filter(in_batches(tracked_batches)).unionByName(
            _parse_and_stage(with_batch_from_path(lines, "path"))
        )
        loaded_batches += replace_batches(combined_records, table, default_date)
        manifest.add(new_files)
    return sorted(loaded_batches)


def load_notified_files(
    files: DataFrame, notifications: DataFrame, table: FactTable
) -> list[Batch]:
    """Load each file referenced by ``notifications`` once, reading its contents from the ``files`` DataFrame."""
    file_contents = files.select(F.col("object_key").alias("path"), "body")
    notified_files = (
        parse_notifications(notifications)
        .select(F.col("object_key").alias("path"))
        .distinct()
    )

    def read_file_lines(requested_files: DataFrame) -> DataFrame:
        return explode_file_lines(
            file_contents.join(requested_files, "path", "left_semi")
        ).select("path", "line")

    return _load_new_files(
        notified_files.join(file_contents, "path", "left_semi"),
        read_file_lines,
        table,
        default_date=None,
    )


def load_from_notifications(
    notifications: DataFrame,
    raw_root: str,
    table: FactTable,
    default_date: DefaultDate = None,
) -> list[Batch]:
    """Load each file under ``raw_root`` referenced by ``notifications`` once, and return the changed batches.

    Only the notified files of those batches are read, with no directory listing. Entries that are null, cannot be
    decoded or do not refer to an existing file are skipped.
    """
    notified_files = objects.resolve_object_paths(
        raw_root, parse_notifications(notifications).select("object_key").distinct()
    )
    return _load_new_files(
        objects.filter_existing_files(notified_files),
        objects.read_lines,
        table,
        default_date,
    )


@releasing_stages()
def run_flow(
    payloads: DataFrame, root: str, database: str, default_date: DefaultDate = None
) -> FactTable:
    """Land feed responses under ``root``, rebuild the affected batches, and publish the reports.

    The raw zone is ``root/raw`` and the fact table is ``root/processed``. Later runs add to both, so pass
    each response only once.
    """
    spark = payloads.sparkSession
    raw_root = f"{root}/raw"
    table = FactTable(spark, f"{root}/processed", database)
    table.declare()
    write_raw_payloads(payloads, raw_root)
    affected_batches = list_batches(with_batch_from_timestamp(payloads))
    replace_batches(
        _parse_and_stage(read_batch_lines(spark, raw_root, affected_batches)),
        table,
        default_date,
    )
    publish_views(table)
    return table


@releasing_stages()
def _load_new_files(
    named: DataFrame,
    lines_of: Callable[[DataFrame], DataFrame],
    table: FactTable,
    default_date: DefaultDate,
) -> list[Batch]:
    """Rebuild each batch with a new file in ``named`` from all of its files. The manifest is updated only afterwards."""
    manifest = LoadedFiles(table)
    named = materialize(with_batch_from_path(named, "path").dropna(), "announced-files")
    tracked_files = manifest.of_batches(list_batches(named))
    new_files = named.join(tracked_files, "path", "left_anti")
    if affected_batches := list_batches(new_files):
        lines = lines_of(
            new_files.unionByName(tracked_files.filter(in_batches(affected_batches)))
        )
        replace_batches(
            _parse_and_stage(with_batch_from_path(lines, "path")), table, default_date
        )
        manifest.add(new_files)
    return affected_batches


def _parse_and_stage(lines: DataFrame) -> DataFrame:
    """Parse ``lines`` into records and materialize them.

    Rejected records keep only their source metadata, so their batch still counts as received.
    """
    is_valid = rejection_reason().isNull()
    return materialize(
        parse_records(lines).withColumns(
            {name: F.when(is_valid, F.col(name)) for name in FEED_FIELDS}
        ),
        "kept",
    )


def _compute_record_counts(records: DataFrame) -> dict[Batch, BatchSize]:
    return compute_batch_sizes(
        records,
        is_kept=rejection_reason().isNull(),
        has_spend=parse_number("spend").isNotNull(),
    )


def _load_sized_batches(
    records: DataFrame,
    batch_sizes: Mapping[Batch, BatchSize],
    table: FactTable,
    mode: LoadMode,
    default_date: DefaultDate,
    skipped: Collection[Batch] = (),
) -> list[Batch]:
    if mode not in get_args(LoadMode):
        raise ValueError(
            f"mode must be one of {', '.join(get_args(LoadMode))}, not {mode!r}"
        )
    complete_batches = table.whole_among(list(batch_sizes)) if mode == "resume" else ()
    if batches := sorted(set(batch_sizes).difference(skipped, complete_batches)):
        records_to_load = (
            records
            if len(batches) == len(batch_sizes)
            else records.filter(in_batches(batches))
        )
        facts = enrich(
            clean(records_to_load, default_date),
            [batch_sizes[batch].kept for batch in batches],
        )
        if mode == "append":
            table.append(facts, batches, rebalance=False)
        else:
            # A batch with no donor rows has no observed spend to impute from, so it ends up empty.
            empty_batches = [
                batch for batch in batches if not batch_sizes[batch].donors
            ]
            table.put_batches(facts, batches, empty_batches, rebalance=False)
    # Register all input batches, since an interrupted run may have written some without registering them.
    table.announce(list(batch_sizes))
    _log.info("Transformed %d batches into %s (%s)", len(batches), table.path, mode)
    return batches
