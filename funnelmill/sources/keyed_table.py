"""Report tables that are updated incrementally by replacing the rows of changed keys."""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from funnelmill.functions.times import week_start
from funnelmill.operators.joins import null_safe_join
from funnelmill.sources import parquet
from funnelmill.sources.storage import Location
from funnelmill.workspace import cached

PARTITION_COLUMN = "folder"


def partition_by_week(date_col: Column | str) -> Column:
    """Return a weekly partition expression, so that unchanged weeks are not rewritten."""
    return F.coalesce(week_start(date_col).cast("string"), F.lit("undated"))


def by_day(date_col: Column) -> Column:
    """Return a daily partition expression, for reports with many rows per week."""
    return F.coalesce(date_col.cast("string"), F.lit("undated"))


@dataclass(frozen=True, eq=False)
class KeyedTable:
    """A Parquet table whose rows are replaced by ``keys``. Keys may be null and need not be unique.

    ``folder`` is the expression that derives a row's partition from its keys. An update collects the affected
    partition values to the driver and rewrites those partitions, so cardinality must be low, such as days or weeks.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]
    folder: Column

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the table, optionally restricted to ``partitions``."""
        return parquet.read(
            self.spark,
            self.path,
            self.schema,
            None if partitions is None else {PARTITION_COLUMN: partitions},
        )

    def folders_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values of ``df``."""
        return [
            partition for (partition,) in df.select(self.folder).distinct().collect()
        ]

    def rewrite(
        self, partitions: Collection[str], transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Overwrite ``partitions`` with the result of applying ``transform`` to their rows.

        Spark deletes a partition before moving its replacement in, so a crash in between would lose data. The new
        rows are therefore written to a staging table first, which Parquet readers skip because of its underscore
        prefix. A retry restores any missing partitions from the staging table.
        """
        if not partitions:
            return
        staging_table = replace(self, path=f"{self.path}/_spare")
        if missing_partitions := staging_table._stored_among(
            partitions
        ) - self._stored_among(partitions):
            self._put(staging_table.read(missing_partitions), rebalance=False)
        with cached(transform(self.read(partitions))) as updated_df:
            empty_partitions = set(partitions) - set(self.folders_of(updated_df))
            staging_table._put(updated_df, rebalance=True)
        staging_table._empty(empty_partitions)
        self._put(staging_table.read(partitions), rebalance=False)
        self._empty(empty_partitions)

    def replace_keys(self, changed_keys_df: DataFrame, updates_df: DataFrame) -> None:
        """Idempotently replace the rows whose keys are in ``changed_keys_df`` with ``updates_df``."""

        def apply_updates(existing_df: DataFrame) -> DataFrame:
            return null_safe_join(
                existing_df, changed_keys_df.select(*self.keys), self.keys, "left_anti"
            ).unionByName(updates_df)

        self.rewrite(self.folders_of(changed_keys_df), apply_updates)

    def _stored_among(self, partitions: Collection[str]) -> set[str]:
        return {
            name.removeprefix(f"{PARTITION_COLUMN}=")
            for name in Location(self.spark, self.path).names()
        } & set(partitions)

    def _empty(self, partitions: Collection[str]) -> None:
        partition_specs = [
            {PARTITION_COLUMN: partition}
            for partition in self._stored_among(partitions)
        ]
        parquet.truncate_partitions(
            self.spark,
            self.path,
            StructType([*self.schema]).add(PARTITION_COLUMN, "string"),
            partition_specs,
        )

    def _put(self, df: DataFrame, rebalance: bool) -> None:
        output_df = df.select(*self.schema.names, self.folder.alias(PARTITION_COLUMN))
        parquet.replace_partitions(output_df, self.path, [PARTITION_COLUMN], rebalance)
