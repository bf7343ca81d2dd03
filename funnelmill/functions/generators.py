"""Generator expressions, which change the number of rows."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def explode_non_null(value: Column) -> Column:
    """Select ``value`` and drop the rows where it is null.

    A filter on a computed column is pushed below the projection, so the expression is evaluated twice.
    Using a generator evaluates it once, which matters when ``value`` parses text.
    """
    return F.explode(F.array_compact(F.array(value)))


def explode_range(count: Column) -> Column:
    """Generate one row for each integer from 0 to ``count`` - 1. ``count`` must be at least 1."""
    return F.explode(F.sequence(F.lit(0).cast("long"), count - 1))
