"""The manifest of raw files loaded into a fact table, stored alongside the table's data."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from funnelmill.operators.batches import Batch, get_batch_days, in_batches
from funnelmill.schema import LOADED_FILES_SCHEMA
from funnelmill.sources import parquet
from funnelmill.sources.fact_table import FactTable
from funnelmill.sources.storage import Location


@dataclass(frozen=True)
class LoadedFiles:
    """Tracks each file's ``path`` and batch. A late file changes its batch's medians, so earlier files are reread."""

    table: FactTable

    def exists(self) -> bool:
        """Return whether any file has been loaded."""
        return self._folder.exists()

    def of_batches(self, batches: Sequence[Batch]) -> DataFrame:
        """Return the files loaded for ``batches``, without reading other date partitions."""
        manifest_df = parquet.read(
            self.table.spark,
            self._folder.path,
            LOADED_FILES_SCHEMA,
            {"partition_date": get_batch_days(batches)},
        )
        return manifest_df.filter(in_batches(batches))

    def add(self, files: DataFrame) -> None:
        """Append ``files``, which must not already be in the manifest."""
        parquet.append(
            files.select(*LOADED_FILES_SCHEMA.names),
            self._folder.path,
            ["partition_date"],
        )

    @property
    def _folder(self) -> Location:
        return Location(self.table.spark, self.table.path) / "_loaded_files"
