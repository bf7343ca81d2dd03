"""Readers that load each input table from ``<data_dir>/<name>.parquet`` with its declared schema."""

from pyspark.sql import DataFrame, SparkSession

from funnelmill import schema


def feed_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read feed payloads: one row per feed request, with the response body as text."""
    return spark.read.schema(schema.PAYLOADS_SCHEMA).parquet(
        f"{data_dir}/feed_payloads.parquet"
    )


def raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw files: one row per landed file, with its path and content."""
    return spark.read.schema(schema.FILES).parquet(f"{data_dir}/raw_files.parquet")


def file_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read storage notifications for landed files, which are delivered at least once and in any order."""
    return spark.read.schema(schema.NOTICES).parquet(f"{data_dir}/file_notices.parquet")


def delivery_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read parsed but uncleaned feed records, with their batch columns."""
    return spark.read.schema(schema.RECORDS_SCHEMA).parquet(
        f"{data_dir}/delivery_records.parquet"
    )


def delivery_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the fact rows used as report input, without the row-level rates."""
    return spark.read.schema(schema.CLEANED_SCHEMA).parquet(
        f"{data_dir}/delivery_history.parquet"
    )


def monitored_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read fact rows from a later period, which is monitored for incidents."""
    return spark.read.schema(schema.CLEANED_SCHEMA).parquet(
        f"{data_dir}/monitored_history.parquet"
    )


def campaign_budgets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read campaign budget bookings, each covering a 14-day period."""
    return spark.read.schema(schema.BUDGETS_SCHEMA).parquet(
        f"{data_dir}/campaign_budgets.parquet"
    )


def repartition_if_few_splits(df: DataFrame) -> DataFrame:
    """Repartition a scan that has too few input splits to use half of the cores; otherwise return it unchanged.

    Compressed JSON bodies are small on disk but expensive to parse, so splitting by file size yields too few tasks.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores) if 2 * df.rdd.getNumPartitions() < num_cores else df
    )
