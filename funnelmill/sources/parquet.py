"""Helpers for reading and writing Parquet tables."""

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from funnelmill.functions.conditions import all_of, is_in_values, sql_string_literal
from funnelmill.sources.folders import Partitions, read_or_empty, build_partition_glob

MAX_ROWS_PER_FILE = 5_000_000


def read(
    spark: SparkSession,
    path: str,
    schema: StructType,
    partitions: Partitions | None = None,
) -> DataFrame:
    """Read the table at ``path`` in the column order of ``schema``. Return an empty DataFrame if it does not exist.

    If ``partitions`` is given, only their directories are listed, so the cost does not grow with the table's history.
    """

    def scan() -> DataFrame:
        if partitions is None:
            return spark.read.schema(schema).parquet(path)
        partition_fields = [
            StructField(name, StringType())
            for name in partitions
            if name not in schema.names
        ]
        reader = spark.read.schema(StructType([*schema, *partition_fields])).option(
            "basePath", path
        )
        predicate = all_of(
            is_in_values(name, values)
            for name, values in partitions.items()
            if values is not None
        )
        return reader.parquet(f"{path}/{build_partition_glob(partitions)}").filter(
            predicate
        )

    return read_or_empty(spark, schema, scan).select(*schema.names)


def create(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as a new table and read it back. Fails if ``path`` already exists."""
    rows.write.option("maxRecordsPerFile", MAX_ROWS_PER_FILE).parquet(path)
    return read(rows.sparkSession, path, rows.schema)


def append(
    rows: DataFrame, path: str, partition_by: Sequence[str], rebalance: bool = True
) -> None:
    """Append ``rows`` to a partitioned table.

    Rebalancing writes each small partition as a single file and splits skewed partitions across tasks. Disable it
    to avoid a shuffle when the rows are already distributed that way.
    """
    _build_partitioned_writer(rows, partition_by, rebalance, MAX_ROWS_PER_FILE).parquet(
        path, "append"
    )


def replace_partitions(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str],
    rebalance: bool = True,
    max_rows_per_file: int = MAX_ROWS_PER_FILE,
    options: Mapping[str, str] | None = None,
) -> None:
    """Like :func:`append`, but replace the partitions present in ``rows`` using dynamic partition overwrite.

    Spark moves each partition into place as a whole, only after all tasks succeed. The write is therefore
    idempotent, and ``rows`` may be derived from the target table.
    """
    if not partition_by:
        raise ValueError("Only partitions can be replaced, never a whole folder.")
    writer = _build_partitioned_writer(rows, partition_by, rebalance, max_rows_per_file)
    writer.options(partitionOverwriteMode="dynamic", **(options or {})).parquet(
        path, "overwrite"
    )


def truncate_partitions(
    spark: SparkSession,
    path: str,
    schema: StructType,
    partitions: Sequence[Mapping[str, str | None]],
) -> None:
    """Delete all rows from existing ``partitions``, which :func:`replace_partitions` cannot do."""
    if not partitions:
        return
    view_name = f"table_{uuid.uuid4().hex}"
    null_columns = ", ".join(
        "NULL" for name in schema.names if name not in partitions[0]
    )
    spark.read.schema(schema).parquet(path).createTempView(view_name)
    try:
        for partition in partitions:
            spark.sql(
                f"INSERT OVERWRITE {view_name} {build_partition_clause(partition)} SELECT {null_columns} WHERE false"
            )
    finally:
        spark.catalog.dropTempView(view_name)


def build_partition_clause(partition: Mapping[str, str | None]) -> str:
    """Build the SQL ``PARTITION (...)`` clause for a single partition."""
    values = (
        f"{name} = {'NULL' if value is None else sql_string_literal(value)}"
        for name, value in partition.items()
    )
    return f"PARTITION ({', '.join(values)})"


def _build_partitioned_writer(
    rows: DataFrame,
    partition_by: Sequence[str],
    rebalance: bool,
    max_rows_per_file: int,
) -> DataFrameWriter:
    output_df = rows.hint("rebalance", *partition_by) if rebalance else rows
    return output_df.write.partitionBy(*partition_by).option(
        "maxRecordsPerFile", max_rows_per_file
    )
