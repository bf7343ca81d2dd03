"""Maintenance jobs for the fact table and the stored daily report."""

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnelmill.operators.batches import list_batches
from funnelmill.quality.repairs import batch_loads, deduplicate_replayed_batches
from funnelmill.reports.performance import DAILY_PERFORMANCE, aggregate_totals
from funnelmill.schema import BATCH_COLUMNS, CLEANED_SCHEMA, MEASURES
from funnelmill.sources import parquet
from funnelmill.sources.fact_table import FactTable
from funnelmill.sources.folders import create_empty_df
from funnelmill.sources.keyed_table import KeyedTable, partition_by_week

_log = logging.getLogger(__name__)


def undo_replays(table: FactTable) -> DataFrame:
    """Deduplicate batches that were appended more than once, leaving other batches unchanged.

    Returns each batch's ``loads``, plus its row count and spend before and after. A crash causes no data loss:
    the next run completes the rewrite.
    """
    table.recover()
    stats_before = batch_loads(table.read())
    replayed_batches = list_batches(stats_before.filter("loads > 1"))
    if replayed_batches:
        table.rewrite(
            deduplicate_replayed_batches(
                table.read_batches(replayed_batches), stats_before
            ),
            replayed_batches,
        )
        table.announce(replayed_batches)
    _log.info("Restored %d replayed batches in %s", len(replayed_batches), table.path)
    stats_after = (
        table.read()
        .groupBy(*BATCH_COLUMNS)
        .agg(F.count("*").alias("rows_after"), F.sum("spend").alias("spend_after"))
    )
    return (
        stats_before.withColumnsRenamed(
            {"fact_rows": "rows_before", "spend": "spend_before"}
        )
        .join(stats_after, list(BATCH_COLUMNS))
        .select(
            *BATCH_COLUMNS,
            "loads",
            "rows_before",
            "rows_after",
            "spend_before",
            "spend_after"
        )
    )


def compact_by_day(
    facts: DataFrame, path: str, max_rows_per_file: int = parquet.MAX_ROWS_PER_FILE
) -> DataFrame:
    """Write and return a compacted copy of ``facts``, partitioned by delivery date, with bounded file sizes.

    This enables partition pruning on ``date``. A rerun overwrites the table and truncates stale partitions.
    """
    spark = facts.sparkSession
    existing_dates = parquet.read(spark, path, facts.schema).select("date")
    stale_partitions = [
        {"date": day and day.isoformat()}
        for (day,) in existing_dates.subtract(facts.select("date").distinct()).collect()
    ]
    parquet.replace_partitions(
        facts, path, ["date"], max_rows_per_file=max_rows_per_file
    )
    parquet.truncate_partitions(spark, path, facts.schema, stale_partitions)
    return parquet.read(spark, path, facts.schema)


class DailyReport:
    """A stored daily report, updated incrementally from complete arrival days without rescanning older facts.

    Each row tracks the arrival days it includes. That list is written together with the sums, so it stays
    consistent even if a merge is interrupted between partitions, and no day is double-counted.
    """

    KEYS = DAILY_PERFORMANCE.keys

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = self._combine(
            self._by_arrival_day(create_empty_df(spark, CLEANED_SCHEMA))
        ).schema
        self._table = KeyedTable(
            spark, path, schema, self.KEYS, partition_by_week("date")
        )

    def read(self) -> DataFrame:
        """Return the report, with each row's latest arrival day as ``last_arrival``."""
        return (
            self._table.read()
            .withColumn("last_arrival", F.array_max("arrival_days"))
            .drop("arrival_days")
        )

    def merged_days(self) -> list[str]:
        """Return the arrival days included in the report, oldest first."""
        return sorted(
            day
            for (day,) in self._table.read()
            .select(F.explode("arrival_days"))
            .distinct()
            .collect()
        )

    def merge(self, facts: DataFrame) -> None:
        """Merge the facts of one or more complete arrival days. Days that are already merged are ignored."""
        self._table.rewrite(
            self._table.folders_of(facts),
            lambda existing_df: self._with_new_days(existing_df, facts),
        )

    def _with_new_days(self, existing_df: DataFrame, facts: DataFrame) -> DataFrame:
        measure_cols = [
            F.col(DAILY_PERFORMANCE.sum_prefix + name).alias(name) for name in MEASURES
        ]
        existing_totals = existing_df.select(*self.KEYS, *measure_cols, "arrival_days")
        # Facts are pre-aggregated, so each key has only its existing row plus one row per arrival day.
        partial_totals = existing_totals.unionByName(
            self._by_arrival_day(facts), allowMissingColumns=True
        )
        is_existing = F.isnull("partition_date")
        existing_days = F.max(F.when(is_existing, F.col("arrival_days"))).over(
            Window.partitionBy(*self.KEYS)
        )
        flagged_df = partial_totals.withColumn(
            "repeated", F.array_contains(existing_days, F.col("partition_date"))
        )
        return self._combine(flagged_df.filter("repeated IS NOT TRUE"))

    def _by_arrival_day(self, facts: DataFrame) -> DataFrame:
        return aggregate_totals(facts, [*self.KEYS, "partition_date"]).withColumn(
            "arrival_days", F.array("partition_date")
        )

    def _combine(self, parts: DataFrame) -> DataFrame:
        arrival_days = F.sort_array(F.flatten(F.collect_list("arrival_days"))).alias(
            "arrival_days"
        )
        return DAILY_PERFORMANCE.present(
            aggregate_totals(parts, self.KEYS, arrival_days), "arrival_days"
        )
