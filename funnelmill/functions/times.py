"""Batch label and date helpers. They use epoch arithmetic, so results do not depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTES_PER_DAY = 24 * 60


def batch_columns_from_minute(epoch_minute: Column) -> dict[str, Column]:
    """Derive the batch partition columns from minutes since the epoch."""
    day = F.date_from_unix_date(F.floor(epoch_minute / MINUTES_PER_DAY).cast("int"))
    hour = F.floor(F.pmod(epoch_minute, MINUTES_PER_DAY) / 60)
    return {
        "partition_date": day.cast("string"),
        "partition_time": F.format_string("%02d-%02d", hour, F.pmod(epoch_minute, 60)),
    }


def batch_columns_from_timestamp(timestamp: Column | str) -> dict[str, Column]:
    """Derive the batch partition columns from ``timestamp``, truncated to the minute in UTC."""
    return batch_columns_from_minute(F.floor(F.unix_seconds(timestamp) / 60))


def batch_columns_from_path(path: Column) -> dict[str, Column]:
    """Extract the batch partition columns from the last two directories in a file path.

    The values are not validated. Both are null if ``path`` has fewer than two directories.
    """

    def path_suffix(num_segments: int) -> Column:
        return F.substring_index(path, "/", -num_segments)

    has_partition_dirs = path_suffix(2) != path
    return {
        "partition_date": F.when(
            has_partition_dirs, F.substring_index(path_suffix(3), "/", 1)
        ),
        "partition_time": F.when(
            has_partition_dirs, F.substring_index(path_suffix(2), "/", 1)
        ),
    }


def arrival_day() -> Column:
    """Return the row's ``partition_date`` as a date."""
    return F.col("partition_date").try_cast("date")


def arrival_minute() -> Column:
    """Return the row's batch time as minutes since the epoch, which is cheaper to aggregate than strings."""
    hour = F.substring("partition_time", 1, 2).try_cast("long")
    minute = F.substring("partition_time", 4, 2).try_cast("long")
    return (
        F.unix_date(arrival_day()).cast("long") * MINUTES_PER_DAY + hour * 60 + minute
    )


def format_batch_label(epoch_minute: Column) -> Column:
    """Format minutes since the epoch as ``yyyy-MM-dd/HH-mm``."""
    return F.concat_ws("/", *batch_columns_from_minute(epoch_minute).values())


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before ``day``."""
    return F.trunc(day, "week")
