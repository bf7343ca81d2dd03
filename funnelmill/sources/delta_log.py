"""Log-structured tables to which each streaming trigger writes only its delta.

Each trigger adds one run of rows. Compaction is tiered: every eighth trigger merges the previous seven runs into its
own, every 64th also merges the seven compacted runs, and so on. This keeps the number of runs small, and a row is
rewritten only once per eightfold growth of the history. A trigger never modifies a run that it reads, so it is safe
to retry after a failure at any point.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from funnelmill.functions.conditions import is_in_values
from funnelmill.operators.joins import null_safe_join
from funnelmill.sources import parquet
from funnelmill.sources.folders import create_empty_df
from funnelmill.sources.storage import Location

RUNS_PER_MERGE = 8

# Runs are sorted by key hash, so predicate pushdown can skip most Parquet pages for lookups of up to this many keys.
_MAX_PUSHDOWN_KEYS = 500
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "1000"}


def get_active_runs(trigger_count: int) -> dict[str, int]:
    """Return the runs active after ``trigger_count`` triggers, newest first, as slot -> trigger that wrote the run."""
    runs, run_size = {}, 1
    while trigger_count:
        if position := trigger_count // run_size % RUNS_PER_MERGE:
            runs[f"{run_size}x{position}"] = trigger_count
            trigger_count -= run_size
        else:
            run_size *= RUNS_PER_MERGE
    return runs


@dataclass(frozen=True, eq=False)
class DeltaLog:
    """A log of rows with ``schema``, looked up by ``keys``. ``merge`` must be associative and commutative."""

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]
    merge: Callable[[DataFrame], DataFrame]

    def put(self, df: DataFrame, epoch: int) -> None:
        """Write ``df`` as the complete delta for trigger ``epoch``. Epochs must be consecutive, starting at 0."""
        next_runs = get_active_runs(epoch + 1)
        if runs_to_compact := {
            slot: run
            for slot, run in get_active_runs(epoch).items()
            if slot not in next_runs
        }:
            df = self.merge(
                df.unionByName(self._runs(runs_to_compact).drop("key_hash"))
            )
        metadata = {
            "key_hash": self._hash,
            "run": F.lit(epoch + 1).cast("long"),
            "slot": F.lit(next(iter(next_runs))),
        }
        sorted_df = (
            df.select(*self.schema.names)
            .withColumns(metadata)
            .sortWithinPartitions("slot", "key_hash")
        )
        parquet.replace_partitions(
            sorted_df, self.path, ["slot"], rebalance=False, options=_SMALL_PAGE_OPTIONS
        )
        self._triggers.save(epoch + 1)

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Return the merged rows, optionally restricted to the keys in ``keys_df``."""
        df = self._runs(get_active_runs(self._triggers.load(0)))
        if keys_df is not None:
            key_hashes = (
                keys_df.select(self._hash)
                .distinct()
                .limit(_MAX_PUSHDOWN_KEYS + 1)
                .collect()
            )
            if len(key_hashes) <= _MAX_PUSHDOWN_KEYS:
                df = df.filter(
                    is_in_values("key_hash", [value for (value,) in key_hashes])
                )
            df = null_safe_join(df, keys_df.select(*self.keys), self.keys, "left_semi")
        return self.merge(df.drop("key_hash"))

    def _runs(self, runs: dict[str, int]) -> DataFrame:
        """Read ``runs``, filtering by run ID because slots are reused and an empty run leaves stale rows behind."""
        storage_schema = (
            StructType([*self.schema]).add("key_hash", "long").add("run", "long")
        )
        slots_df = parquet.read(
            self.spark, self.path, storage_schema, {"slot": list(runs)}
        )
        return slots_df.filter(is_in_values("run", runs.values())).drop("run")

    @property
    def _hash(self) -> Column:
        return F.xxhash64(*self.keys)

    @property
    def _triggers(self) -> Location:
        return Location(self.spark, self.path) / "_triggers.json"


@dataclass(frozen=True, eq=False)
class DeltaTable:
    """A report table whose ``keys`` have no date to partition by. Each key has few rows; its latest version wins."""

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]

    def read(self) -> DataFrame:
        """Return the current rows for each key."""
        return (
            self._log.read()
            .select(*self.keys, F.inline("rows"))
            .select(*self.schema.names)
        )

    def replace_keys(
        self, changed_keys_df: DataFrame, updates_df: DataFrame, epoch: int
    ) -> None:
        """Replace the rows whose keys are in ``changed_keys_df`` with ``updates_df``."""
        self._log.put(self._versions(changed_keys_df, updates_df, epoch), epoch)

    def _versions(
        self, changed_keys_df: DataFrame, updates_df: DataFrame, epoch: int
    ) -> DataFrame:
        row_struct = F.struct(
            *(name for name in self.schema.names if name not in self.keys)
        ).alias("row")
        combined_df = updates_df.select(*self.keys, row_struct).unionByName(
            changed_keys_df.select(*self.keys), allowMissingColumns=True
        )
        versions_df = combined_df.groupBy(*self.keys).agg(
            F.collect_list("row").alias("rows")
        )
        return versions_df.withColumn("epoch", F.lit(epoch).cast("long"))

    @cached_property
    def _log(self) -> DeltaLog:
        def get_latest_versions(versions_df: DataFrame) -> DataFrame:
            latest_rows = F.max_by("rows", "epoch").alias("rows")
            return versions_df.groupBy(*self.keys).agg(
                latest_rows, F.max("epoch").alias("epoch")
            )

        empty_df = create_empty_df(self.spark, self.schema)
        return DeltaLog(
            self.spark,
            self.path,
            self._versions(empty_df, empty_df, 0).schema,
            self.keys,
            get_latest_versions,
        )
