"""Two sinks that incrementally update a materialized report. Both are idempotent when a micro-batch is retried.

No watermark is used, because rows must be counted however late they arrive. Only reports with low key cardinality
can therefore keep their totals in Spark's state store. The others persist their state in Parquet.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from funnelmill.session import changed_settings
from funnelmill.sources.delta_log import DeltaLog, DeltaTable
from funnelmill.sources.folders import create_empty_df
from funnelmill.sources.keyed_table import KeyedTable
from funnelmill.streaming.triggers import configure_trigger
from funnelmill.workspace import cached

Transform = Callable[[DataFrame], DataFrame]


class LiveReport(ABC):
    """A report updated from ``stream_df`` and stored in ``root/report``, next to the stream's checkpoint.

    If a date can be derived from the keys, pass ``folder`` to partition by it. The report is then plain Parquet,
    and each micro-batch rewrites the affected partitions. Otherwise, each micro-batch appends only its changed
    keys, and the report must be read through :meth:`read`.
    """

    def __init__(
        self,
        stream_df: DataFrame,
        root: str,
        schema: StructType,
        keys: Sequence[str],
        folder: Column | None,
    ) -> None:
        self._stream = stream_df
        self._progress_dir = f"{root}/progress"
        table_args = stream_df.sparkSession, f"{root}/report", schema, keys
        self._table = (
            DeltaTable(*table_args)
            if folder is None
            else KeyedTable(*table_args, folder)
        )

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the query or resume it from its checkpoint. If ``every`` is omitted, stop once caught up."""
        writer = self._stream.writeStream.outputMode("update").foreachBatch(self._store)
        return configure_trigger(writer, self._progress_dir, every).start()

    def read(self) -> DataFrame:
        """Return the current contents of the report."""
        return self._table.read()

    @abstractmethod
    def _store(self, micro_batch_df: DataFrame, epoch_id: int) -> None:
        """Update the report with one micro-batch."""

    def _replace(
        self, changed_keys_df: DataFrame, replacement_df: DataFrame, epoch_id: int
    ) -> None:
        if isinstance(self._table, DeltaTable):
            self._table.replace_keys(changed_keys_df, replacement_df, epoch_id)
        else:
            self._table.replace_keys(changed_keys_df, replacement_df)


class RunningTotals(LiveReport):
    """A streaming aggregation by ``keys``. Each micro-batch applies ``derive`` to the changed totals and stores them."""

    def __init__(
        self,
        aggregated_df: DataFrame,
        root: str,
        keys: Sequence[str],
        derive: Transform,
        folder: Column | None = None,
    ) -> None:
        report_schema = derive(
            create_empty_df(aggregated_df.sparkSession, aggregated_df.schema)
        ).schema
        super().__init__(aggregated_df, root, report_schema, keys, folder)
        self._derive = derive

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the query with one state partition per core, since each costs a task and a file per micro-batch."""
        spark = self._stream.sparkSession
        with changed_settings(
            spark,
            {
                "spark.sql.shuffle.partitions": str(
                    spark.sparkContext.defaultParallelism
                )
            },
        ):
            return super().start(every)

    def _store(self, micro_batch_df: DataFrame, epoch_id: int) -> None:
        with cached(micro_batch_df):
            self._replace(micro_batch_df, self._derive(micro_batch_df), epoch_id)


class DerivedReport(LiveReport):
    """A report whose rows for each value of ``keys`` are derived from a summary of all input for that key.

    Each micro-batch logs the output of ``summarize``, and ``merge`` combines these partial summaries. ``derive`` is
    applied to the merged summaries of the changed keys, and its output replaces the existing rows for those keys.
    """

    def __init__(
        self,
        stream_df: DataFrame,
        root: str,
        keys: Sequence[str],
        summarize: Transform,
        merge: Transform,
        derive: Transform,
        folder: Column | None = None,
    ) -> None:
        empty_summary_df = summarize(
            create_empty_df(stream_df.sparkSession, stream_df.schema)
        )
        super().__init__(stream_df, root, derive(empty_summary_df).schema, keys, folder)
        self._log = DeltaLog(
            stream_df.sparkSession,
            f"{root}/summaries",
            empty_summary_df.schema,
            keys,
            merge,
        )
        self._summarize = summarize
        self._derive = derive

    def _store(self, micro_batch_df: DataFrame, epoch_id: int) -> None:
        with cached(self._summarize(micro_batch_df)) as summary_df:
            self._log.put(summary_df, epoch_id)
            changed_keys_df = summary_df.select(*self._log.keys).distinct()
            self._replace(
                changed_keys_df, self._derive(self._log.read(changed_keys_df)), epoch_id
            )
