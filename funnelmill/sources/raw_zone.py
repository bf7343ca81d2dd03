"""The raw zone: JSON Lines files whose last two directory levels identify their batch.

Files are read as text and then parsed with the declared raw schema, because Spark's JSON file reader would
expand a line containing an array into records and accept trailing garbage after an object. Like all Spark readers,
these skip files and directories whose names start with ``_`` or ``.``, which writers use for uncommitted output.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelmill.operators.batches import Batch, get_batch_days, in_batches
from funnelmill.operators.feed import (
    parse_records,
    explode_payload_lines,
    with_batch_from_timestamp,
    with_batch_from_path,
)
from funnelmill.schema import BATCH_COLUMNS, LINES_SCHEMA
from funnelmill.sources.folders import read_or_empty, build_partition_glob

# Batch directories can be nested at any depth, and line feed is the only line separator.
_TEXT_READ_OPTIONS = {"recursiveFileLookup": "true", "lineSep": "\n"}

# By default, a file stream ignores files more than a week older than the newest one, such as a moved-in backlog.
_UNLIMITED_FILE_AGE = "36500d"


def explode_payloads(payloads: DataFrame) -> DataFrame:
    """Explode each fetched array into one uncleaned JSON ``line`` per element, with the batch of its fetch time.

    Elements are re-serialized, so whitespace is dropped and numbers with a fraction or exponent are limited to
    double precision. Values that overflow a double become the string ``"Infinity"``, which is not a valid number either.
    """
    return explode_payload_lines(
        _rebalance_by_batch(with_batch_from_timestamp(payloads))
    )


def write_raw_payloads(payloads: DataFrame, root: str) -> None:
    """Append feed responses to the raw zone, partitioned by batch. Existing files are preserved."""
    _append_text(explode_payloads(payloads), root)


def restore_files(files_df: DataFrame, root: str) -> None:
    """Append the file bodies in ``files_df`` to the raw zone, deriving each batch from the object key."""
    _append_text(_rebalance_by_batch(with_batch_from_path(files_df)), root)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each ``line`` of a file, directory or glob, with its source ``path`` and the batch parsed from that path."""
    return _add_batch_columns(spark.read.options(**_TEXT_READ_OPTIONS).text(path))


def read_raw(spark: SparkSession, path: str) -> DataFrame:
    """Read records and their batch from a file, directory or glob. A malformed line does not affect other lines."""
    return parse_records(read_lines(spark, path).drop("path"))


def read_batch_lines(
    spark: SparkSession, root: str, batches: Sequence[Batch]
) -> DataFrame:
    """Read all lines that :func:`write_raw_payloads` has written to ``batches``, listing only their date partitions."""
    partition_glob = build_partition_glob({"partition_date": get_batch_days(batches)})
    return read_or_empty(
        spark, LINES_SCHEMA, lambda: read_lines(spark, f"{root}/{partition_glob}")
    ).filter(in_batches(batches))


def stream_raw(spark: SparkSession, root: str, max_files_per_trigger: int) -> DataFrame:
    """Streaming version of :func:`read_raw`. Each file under ``root`` is processed once and must be immutable."""
    reader = spark.readStream.options(
        **_TEXT_READ_OPTIONS,
        maxFilesPerTrigger=max_files_per_trigger,
        maxFileAge=_UNLIMITED_FILE_AGE,
    )
    return parse_records(_add_batch_columns(reader.text(root)).drop("path"))


def read_files(spark: SparkSession, root: str) -> DataFrame:
    """Read the raw zone as one row per file, for audits. Object keys are prefixed with the base name of ``root``."""
    root_name = root.rstrip("/").rsplit("/", 1)[-1]
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    )
    return files_df.select(
        F.concat(
            F.lit(f"{root_name}/"), F.substring_index("path", f"/{root_name}/", -1)
        ).alias("object_key"),
        F.col("modificationTime").alias("landed_at"),
        F.col("content").cast("string").alias("body"),
    )


def _add_batch_columns(text_df: DataFrame) -> DataFrame:
    # Spark URI-encodes file paths, so a plus sign is literal and must not be decoded as a space.
    decoded_path = F.url_decode(
        F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))
    )
    lines_df = text_df.select(
        F.col("value").alias("line"), decoded_path.alias("path"), "_metadata.file_path"
    )
    return with_batch_from_path(lines_df, "file_path").drop("file_path")


def _rebalance_by_batch(df: DataFrame) -> DataFrame:
    """Select ``body`` and the batch columns, rebalanced so small batches get one file and skewed ones many tasks."""
    return df.select("body", *BATCH_COLUMNS).hint("rebalance", *BATCH_COLUMNS)


def _append_text(text_df: DataFrame, root: str) -> None:
    text_df.write.mode("append").partitionBy(*BATCH_COLUMNS).text(root)
