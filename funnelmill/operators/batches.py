"""Helpers for listing and filtering batches."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelmill.functions.conditions import is_in_values
from funnelmill.schema import BATCH_COLUMNS

Batch = tuple[str, str]


class BatchSize(NamedTuple):
    """Record counts for a batch: those retained (``kept``), and those retained that have spend (``donors``)."""

    kept: int
    donors: int


def compute_batch_sizes(
    df: DataFrame, is_kept: Column, has_spend: Column
) -> dict[Batch, BatchSize]:
    """Return the size of every batch in ``df``, oldest first, computed in a single pass."""
    counts = (
        df.groupBy(*BATCH_COLUMNS)
        .agg(F.count_if(is_kept), F.count_if(is_kept & has_spend))
        .collect()
    )
    return {(day, minute): BatchSize(*size) for day, minute, *size in sorted(counts)}


def list_batches(df: DataFrame) -> list[Batch]:
    """List the batches in ``df``, oldest first. There is at most one per arrival minute, regardless of row count."""
    return sorted(
        tuple(batch) for batch in df.select(*BATCH_COLUMNS).distinct().collect()
    )


def in_batches(batches: Sequence[Batch]) -> Column:
    """Return a predicate matching the rows in ``batches``, written so that scans can prune all other files."""
    return (
        is_in_values("partition_date", get_batch_days(batches))
        & is_in_values("partition_time", {minute for _, minute in batches})
        & is_in_values(
            "concat(partition_date, '/', partition_time)",
            {"/".join(batch) for batch in batches},
        )
    )


def get_batch_days(batches: Sequence[Batch]) -> set[str]:
    """Return the distinct arrival days of ``batches``."""
    return {day for day, _ in batches}


def get_latest_days(df: DataFrame, num_days: int) -> list[str]:
    """Return the latest ``num_days`` distinct arrival days in ``df``, oldest first."""
    days = df.select("partition_date").distinct().orderBy(F.desc("partition_date"))
    return sorted(day for (day,) in days.take(num_days))
