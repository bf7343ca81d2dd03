"""Replay a stored table through a streaming job, to backfill history or test restart recovery."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelmill.streaming.report_sinks import LiveReport


def split_replay_batches(df: DataFrame) -> list[DataFrame]:
    """Split ``df`` in two by row hash, mixing days and batches so that the second part has many late rows."""
    is_first_part = F.xxhash64(*df.columns) < 0
    return [df.filter(is_first_part), df.filter(~is_first_part)]


def append_and_read_stream(df: DataFrame, source_dir: str) -> DataFrame:
    """Append ``df`` to ``source_dir`` as Parquet and return a stream over that directory with the same schema."""
    df.write.mode("append").parquet(source_dir)
    return df.sparkSession.readStream.schema(df.schema).parquet(source_dir)


def replay_report(
    df: DataFrame, root: str, report_factory: Callable[[DataFrame, str], LiveReport]
) -> DataFrame:
    """Stream ``df`` into a live report, restarting the query between replay batches, and return the report's rows."""
    for batch_df in split_replay_batches(df):
        report = report_factory(append_and_read_stream(batch_df, f"{root}/inbox"), root)
        report.start().awaitTermination()
    return report.read()
