"""The fact table, stored as Parquet partitioned by batch and optionally registered in the catalog."""

import re
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession

from funnelmill.functions.conditions import sql_string_literal
from funnelmill.operators.batches import Batch, get_batch_days, in_batches, list_batches
from funnelmill.operators.changes import to_change_records, difference
from funnelmill.schema import (
    BATCH_COLUMNS,
    CHANGES_SCHEMA,
    CLEANED_SCHEMA,
    FACTS_SCHEMA,
)
from funnelmill.sources import parquet
from funnelmill.sources.folders import (
    read_or_empty,
    create_empty_df,
    build_partition_glob,
)
from funnelmill.sources.journal import JournalEntry, Journal
from funnelmill.sources.storage import Location

TABLE_NAME = "processed_campaign_data"

_PARTITIONS_PER_STATEMENT = 200
_SCHEME_AND_HOST = re.compile(r"\A[A-Za-z][\w+.-]*:(//[^/]*)?")


@dataclass(frozen=True)
class FactTable:
    """The fact table stored at ``path``. If ``database`` is set, it can also be queried through the catalog.

    Write methods only modify files; catalog readers see the changes after :meth:`announce` or :meth:`discover`.
    Concurrent writes to the same batch are not supported. Each write is tracked in a journal while in progress.
    Once the change feed is enabled, each write also publishes the rows that it inserts and deletes.
    """

    spark: SparkSession
    path: str
    database: str | None = None

    def __post_init__(self) -> None:
        if self.database is None:
            return
        if not re.fullmatch(r"\w+", self.database, re.ASCII):
            raise ValueError(
                f"A database name holds only letters, digits and underscores: {self.database!r}"
            )
        if not _folder(self.path).is_absolute():
            raise ValueError(
                f"A table in the catalog needs an absolute path or a URI: {self.path!r}"
            )

    @property
    def name(self) -> str:
        """The qualified table name in the catalog."""
        if self.database is None:
            raise ValueError(
                "This step goes through the catalog, so the fact table needs a database."
            )
        return f"{self.database}.{TABLE_NAME}"

    def read(self) -> DataFrame:
        """Read all rows directly from the table path."""
        return parquet.read(self.spark, self.path, FACTS_SCHEMA)

    def read_by_name(self) -> DataFrame:
        """Read the partitions that are registered in the catalog."""
        return self.spark.table(self.name)

    def read_days(self, days: Collection[str]) -> DataFrame:
        """Read the rows that arrived on ``days``, without listing other date partitions."""
        return parquet.read(
            self.spark, self.path, FACTS_SCHEMA, {"partition_date": days}
        )

    def read_batches(self, batches: Sequence[Batch]) -> DataFrame:
        """Read the rows in ``batches``, without opening the files of other batches."""
        return self.read_days(get_batch_days(batches)).filter(in_batches(batches))

    def stored_among(self, batches: Sequence[Batch]) -> list[Batch]:
        """Return the subset of ``batches`` that contain rows."""
        return (
            list_batches(self.read_batches(batches)) if self._may_hold(batches) else []
        )

    def whole_among(self, batches: Sequence[Batch]) -> list[Batch]:
        """Return the subset of ``batches`` that contain rows and were not left incomplete by an interrupted job."""
        self.recover(batches)
        incomplete_batches = {
            batch for entry in self._journal.unfinished() for batch in entry.batches
        }
        return [
            batch
            for batch in self.stored_among(batches)
            if batch not in incomplete_batches
        ]

    def append(
        self,
        facts: DataFrame,
        batches: Sequence[Batch] | None = None,
        rebalance: bool = True,
    ) -> None:
        """Append ``facts`` to their ``batches``. Rows coming directly from the transform need no ``rebalance``."""
        facts, batches = facts.select(*FACTS_SCHEMA.names), batches or list_batches(
            facts
        )
        self.recover(batches)
        if self.has_change_feed():
            self.rewrite(self.read_batches(batches).unionByName(facts), batches)
            return
        with self._journal.folder() as staging_dir:
            self._journal.note(JournalEntry(staging_dir, batches))
            parquet.append(facts, self.path, BATCH_COLUMNS, rebalance)

    def put_batches(
        self,
        facts: DataFrame,
        batches: Sequence[Batch] | None = None,
        empty_batches: Sequence[Batch] = (),
        rebalance: bool = True,
    ) -> None:
        """Idempotently overwrite ``batches`` with ``facts``, truncating those listed in ``empty_batches``."""
        facts, batches = facts.select(*FACTS_SCHEMA.names), batches or list_batches(
            facts
        )
        self.recover(batches)
        if self.has_change_feed():
            self.rewrite(facts, batches, rebalance)
            return
        with self._journal.folder() as staging_dir:
            self._journal.note(JournalEntry(staging_dir, batches))
            write_fn = (
                parquet.replace_partitions
                if self._may_hold(batches)
                else parquet.append
            )
            write_fn(facts, self.path, BATCH_COLUMNS, rebalance)
            self._empty(empty_batches)
        self._journal.settle(batches)

    def rewrite(
        self, facts: DataFrame, batches: Sequence[Batch], rebalance: bool = True
    ) -> None:
        """Overwrite ``batches`` with ``facts``, which may be derived from this table.

        The rows are staged first so that :meth:`recover` can complete the write after a crash at any point.
        """
        with self._journal.folder() as staging_dir:
            parquet.append(
                facts.select(*FACTS_SCHEMA.names),
                (staging_dir / "rows").path,
                BATCH_COLUMNS,
                rebalance,
            )
            if self.has_change_feed():
                snapshots = self.read_batches(batches), parquet.read(
                    self.spark, (staging_dir / "rows").path, FACTS_SCHEMA
                )
                changes_df = difference(
                    *(df.select(*CLEANED_SCHEMA.names) for df in snapshots)
                )
                parquet.create(changes_df, (staging_dir / "changes").path)
            self._journal.note(JournalEntry(staging_dir, batches))
            self._finish(JournalEntry(staging_dir, batches))
            self._journal.settle(batches)

    def recover(self, batches: Collection[Batch] | None = None) -> None:
        """Complete interrupted rewrites, optionally only those that affect ``batches``."""
        for entry in self._journal.unfinished():
            if (batches is None or set(batches) & set(entry.batches)) and (
                entry.folder / "rows"
            ).exists():
                self._finish(entry)
                self.announce(entry.batches)
                self._journal.settle(entry.batches)

    def has_change_feed(self) -> bool:
        """Return whether the change feed is enabled."""
        return self._feed.exists()

    def start_change_feed(self) -> None:
        """Enable the change feed, publishing existing rows as inserts. Must not run concurrently with a write."""
        if not self.has_change_feed():
            self.recover()
            with self._journal.folder() as staging_dir:
                parquet.create(
                    to_change_records(self.read().select(*CLEANED_SCHEMA.names)),
                    (staging_dir / "feed/initial").path,
                )
                (staging_dir / "feed").move_to(self._feed)

    def stream_changes(self) -> DataFrame:
        """Enable the change feed if needed and return it as a stream that reconstructs the table when replayed."""
        self.start_change_feed()
        reader = self.spark.readStream.schema(CHANGES_SCHEMA).options(
            recursiveFileLookup="true", maxFileAge="36500d"
        )
        return reader.parquet(self._feed.path)

    def read_changes(self) -> DataFrame:
        """Read the changes from all writes since the change feed was enabled, excluding the initial snapshot."""
        writes_glob = (self._feed / "write-*").path
        return read_or_empty(
            self.spark,
            CHANGES_SCHEMA,
            lambda: self.spark.read.schema(CHANGES_SCHEMA).parquet(writes_glob),
        )

    def declare(self) -> None:
        """Register the external table and its existing partitions in the catalog, unless already registered."""
        if self.spark.catalog.tableExists(self.name):
            self._check_location()
            return
        # Partition discovery fails on a missing directory, so create an empty one if needed.
        create_empty_df(self.spark, FACTS_SCHEMA).write.mode("ignore").partitionBy(
            *BATCH_COLUMNS
        ).parquet(self.path)
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database}")
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({FACTS_SCHEMA.toDDL()}) USING parquet "
            f"PARTITIONED BY ({', '.join(BATCH_COLUMNS)}) LOCATION {sql_string_literal(self.path)}"
        )
        self.discover()

    def discover(self) -> None:
        """List the table's directories and register every partition in the catalog. No files are rewritten."""
        self.spark.catalog.recoverPartitions(self.name)

    def announce(self, batches: Sequence[Batch]) -> None:
        """Register ``batches`` as catalog partitions without listing the whole table. No-op without a database."""
        if self.database is None or not batches:
            return
        self.declare()
        for start in range(0, len(batches), _PARTITIONS_PER_STATEMENT):
            clauses = " ".join(
                map(
                    _batch_partition_clause,
                    batches[start : start + _PARTITIONS_PER_STATEMENT],
                )
            )
            self.spark.sql(f"ALTER TABLE {self.name} ADD IF NOT EXISTS {clauses}")
        self.spark.catalog.refreshTable(self.name)

    @property
    def _journal(self) -> Journal:
        return Journal(Location(self.spark, self.path) / "_journal")

    @property
    def _feed(self) -> Location:
        return Location(self.spark, self.path) / "_changes"

    def _may_hold(self, batches: Sequence[Batch]) -> bool:
        """Return False only if the table has no date partition for any of ``batches``."""
        existing_dirs = {
            name
            for name in Location(self.spark, self.path).names()
            if name.startswith("partition_date=")
        }
        date_globs = {
            build_partition_glob({"partition_date": [day]})
            for day in get_batch_days(batches)
        }
        return bool(
            existing_dirs
            and "partition_date=*" in date_globs
            or existing_dirs & date_globs
        )

    def _finish(self, entry: JournalEntry) -> None:
        """Copy the staged rows into the table, then publish their changes. Both steps are idempotent."""
        staged_df = parquet.read(self.spark, (entry.folder / "rows").path, FACTS_SCHEMA)
        changes_dir = entry.folder / "changes"
        parquet.replace_partitions(staged_df, self.path, BATCH_COLUMNS, rebalance=False)
        self._empty(sorted(set(entry.batches) - set(list_batches(staged_df))))
        if changes_dir.exists():
            changes_dir.move_to(
                self._feed / f"write-{PurePosixPath(entry.folder.path).name}"
            )

    def _empty(self, batches: Sequence[Batch]) -> None:
        existing_batches = self.stored_among(batches) if batches else []
        for day in get_batch_days(existing_batches):
            date_glob = build_partition_glob({"partition_date": [day]})
            time_specs = [
                {"partition_time": minute}
                for date, minute in existing_batches
                if date == day
            ]
            if date_glob.endswith("*"):
                partition_specs = [
                    {"partition_date": day} | time_spec for time_spec in time_specs
                ]
                parquet.truncate_partitions(
                    self.spark, self.path, FACTS_SCHEMA, partition_specs
                )
            else:
                parquet.truncate_partitions(
                    self.spark, f"{self.path}/{date_glob}", FACTS_SCHEMA, time_specs
                )

    def _check_location(self) -> None:
        details = {
            row.col_name: row.data_type
            for row in self.spark.sql(f"DESCRIBE EXTENDED {self.name}").collect()
        }
        if _folder(details.get("Location", "")) != _folder(self.path):
            raise ValueError(
                f"{self.name} is already declared over {details.get('Location')}, not over {self.path}"
            )


def _folder(path: str) -> PurePosixPath:
    return PurePosixPath(_SCHEME_AND_HOST.sub("", path))


def _batch_partition_clause(batch: Batch) -> str:
    return parquet.build_partition_clause(dict(zip(BATCH_COLUMNS, batch, strict=True)))
