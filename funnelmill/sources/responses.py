"""Reader for feed responses saved by a fetcher, one response per file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_response_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the files under ``path`` as payloads, using each file's modification time as its fetch time."""
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    )
    return files_df.select(
        F.xxhash64("path").alias("payload_id"),
        F.col("modificationTime").alias("fetched_at"),
        F.col("content").cast("string").alias("body"),
    )
