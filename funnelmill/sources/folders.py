"""Helpers for building partition globs and reading paths that may not exist yet."""

import re
from collections.abc import Callable, Collection, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# The values to select for each leading partition column, outermost first. None selects all values.
Partitions = Mapping[str, Collection[str] | None]


def build_partition_glob(partitions: Partitions) -> str:
    """Build a directory glob for ``partitions``, using a wildcard for columns whose values would need escaping."""

    def build_value_pattern(values: Collection[str] | None) -> str:
        if values is None or not all(
            re.fullmatch(r"[\w-]+", value, re.ASCII) for value in values
        ):
            return "*"
        joined_values = ",".join(sorted(values))
        return joined_values if len(values) == 1 else f"{{{joined_values}}}"

    return "/".join(
        f"{column}={build_value_pattern(values)}"
        for column, values in partitions.items()
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as an empty relation."""
    return (
        spark.range(1)
        .select(F.lit(None).cast(schema).alias("row"))
        .select("row.*")
        .filter("false")
    )


def read_or_empty(
    spark: SparkSession, schema: StructType, read_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Return the result of ``read_fn``, or an empty DataFrame if its path does not exist yet."""
    try:
        return read_fn()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return create_empty_df(spark, schema)
