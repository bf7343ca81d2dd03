"""Deterministic, bounded-size samples for model fitting, independent of row order and partitioning."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def uniform(hash_col: Column) -> Column:
    """Map a 64-bit hash to a uniform value in [0, 1]."""
    return F.abs(hash_col.cast("double")) / 2.0**63


def sample_bottom_k(
    df: DataFrame, sample_key: Column, limit: int, row_count: int
) -> DataFrame:
    """Sample up to ``limit`` of the ``row_count`` rows, taking those with the smallest :func:`uniform` ``sample_key``.

    Rows are pre-filtered by a threshold. Otherwise every partition would send its own ``limit`` rows to a single task.
    """
    candidates = df.filter(sample_key <= (1.25 * limit + 100) / max(row_count, 1))
    return candidates.orderBy(sample_key, *df.columns).limit(limit)
