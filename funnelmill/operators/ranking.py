"""Ranking within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelmill.operators.joins import null_safe_join


def top_k(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group by ``order_by``, with a 1-based ``rank``.

    Spark keeps only ``k`` rows per group in each task before the shuffle, so skewed groups stay cheap.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", row_number).filter(F.col("rank") <= k)


def rank_by_count(df: DataFrame, keys: Sequence[str], count_col: str) -> DataFrame:
    """Add ``rank``: 1 plus the number of rows in the group with a higher integer ``count_col``.

    Only distinct counts are sorted. Integers that sum to T have fewer than 2 * sqrt(T) + 1 distinct
    values, so the sort stays small regardless of group size. ``df`` is scanned twice.
    """
    tie_counts_df = df.groupBy(*keys, count_col).agg(F.count("*").alias("tied"))
    cumulative_count = F.sum("tied").over(
        Window.partitionBy(*keys).orderBy(F.desc(count_col))
    )
    ranks_df = tie_counts_df.select(
        *keys,
        count_col,
        (cumulative_count - F.col("tied") + 1).cast("int").alias("rank")
    )
    return null_safe_join(df, ranks_df, [*keys, count_col])
