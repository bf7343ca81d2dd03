"""A log of the records received in each streaming epoch, used to rebuild batches when a file arrives late."""

from collections.abc import Sequence
from dataclasses import dataclass
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelmill.operators.batches import (
    Batch,
    BatchSize,
    compute_batch_sizes,
    get_batch_days,
    in_batches,
)
from funnelmill.schema import CLEANED_SCHEMA
from funnelmill.sources import parquet
from funnelmill.sources.storage import Location


@dataclass(frozen=True)
class EpochLog:
    """Cleaned records partitioned by epoch and day, with an index of the epochs that contributed to each batch.

    Each epoch writes only its own partitions and index entries, so retrying one does not duplicate rows.
    """

    spark: SparkSession
    path: str

    def put(self, cleaned_df: DataFrame, epoch_id: int) -> list[Batch]:
        """Write ``cleaned_df`` as the complete input of ``epoch_id`` and return the batches it contains."""
        epoch_df = cleaned_df.select(
            *CLEANED_SCHEMA.names, F.lit(epoch_id).alias("epoch")
        )
        parquet.replace_partitions(
            epoch_df, self.path, ["epoch", "partition_date"], rebalance=False
        )
        stored_df = parquet.read(
            self.spark, self.path, CLEANED_SCHEMA, {"epoch": [str(epoch_id)]}
        )
        batch_sizes = compute_batch_sizes(
            stored_df, is_kept=F.lit(True), has_spend=F.isnotnull("spend")
        )
        indexes = {
            day: self._index(day).load({}) for day in get_batch_days(list(batch_sizes))
        }
        for (day, minute), size in batch_sizes.items():
            indexes[day].setdefault(minute, {})[str(epoch_id)] = size
        for day, index in indexes.items():
            self._index(day).save(index)
        return list(batch_sizes)

    def read(
        self, batches: Sequence[Batch]
    ) -> tuple[DataFrame, dict[Batch, BatchSize]]:
        """Return all records in ``batches`` and each batch's size, listing only the partitions of their epochs."""
        indexes = {day: self._index(day).load() for day in get_batch_days(batches)}
        index_entries = {(day, minute): indexes[day][minute] for day, minute in batches}
        partition_values = {
            "epoch": {
                epoch_id for entry in index_entries.values() for epoch_id in entry
            },
            "partition_date": list(indexes),
        }
        batch_sizes = {
            batch: BatchSize(*map(sum, zip(*entry.values())))
            for batch, entry in index_entries.items()
        }
        return (
            parquet.read(
                self.spark, self.path, CLEANED_SCHEMA, partition_values
            ).filter(in_batches(batches)),
            batch_sizes,
        )

    def _index(self, day: str) -> Location:
        return (
            Location(self.spark, self.path) / f"_index/day-{quote(day, safe='')}.json"
        )
