"""Row-level cleaning of feed records. None of these transformations shuffle."""

import datetime
import itertools
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelmill.functions.conditions import all_of
from funnelmill.functions.text import parse_date, parse_number
from funnelmill.functions.times import arrival_day
from funnelmill.schema import COUNTERS, PLACEHOLDERS

DefaultDate = datetime.date | Column | None

# Counters used as denominators in rate calculations.
DENOMINATORS = ("impressions", "clicks")


def all_present(columns: Sequence[str] = COUNTERS) -> Column:
    """Return a condition that is true when all ``columns`` are non-null."""
    return all_of([F.isnotnull(name) for name in columns])


def all_positive(columns: Sequence[str] = DENOMINATORS) -> Column:
    """Return a condition that is true when all ``columns`` are greater than 0."""
    return all_of([F.col(name) > 0 for name in columns])


def funnel_narrows(stages: Sequence[str] = COUNTERS) -> Column:
    """Return a condition that is true when no funnel stage's count exceeds the previous stage's."""
    return all_of(
        [
            F.col(next_stage) <= F.col(prev_stage)
            for prev_stage, next_stage in itertools.pairwise(stages)
        ]
    )


# Maps each rejection reason to its validation rule, in evaluation order.
COUNTER_RULES = {
    "null_counter": all_present,
    "not_positive": all_positive,
    "broken_funnel": funnel_narrows,
}


def rejection_reason() -> Column:
    """Return the reason for the first failed counter rule, or null for records that :func:`clean` keeps."""
    return F.coalesce(
        *(F.when(~rule(), reason) for reason, rule in COUNTER_RULES.items())
    )


def cast_ids(
    records: DataFrame, columns: Sequence[str] = ("campaign_id", "ad_id")
) -> DataFrame:
    """Cast ID columns to string, whether they arrived as numbers or strings."""
    return records.withColumns({name: F.col(name).cast("string") for name in columns})


def cast_spend(records: DataFrame) -> DataFrame:
    """Cast spend to double. Values that are not finite decimal numbers become null."""
    return records.withColumn("spend", parse_number("spend"))


def drop_incomplete(records: DataFrame, columns: Sequence[str] = COUNTERS) -> DataFrame:
    """Drop records with a null in any of ``columns``."""
    return records.filter(all_present(columns))


def fill_defaults(
    records: DataFrame, defaults: Mapping[str, str] = PLACEHOLDERS
) -> DataFrame:
    """Fill null dimensions with placeholders. Blank strings are left unchanged."""
    return records.withColumns(
        {name: F.coalesce(name, F.lit(value)) for name, value in defaults.items()}
    )


def resolve_date(records: DataFrame, default_date: DefaultDate = None) -> DataFrame:
    """Parse the delivery date. Nulls get the default, while unparseable strings become null.

    The default is the batch date, which keeps reruns deterministic. Pass
    ``F.current_date()`` to use the processing date instead.
    """
    default = (
        arrival_day() if default_date is None else F.lit(default_date).cast("date")
    )
    return records.withColumn(
        "date", F.when(F.isnull("date"), default).otherwise(parse_date("date"))
    )


def filter_positive(
    records: DataFrame, columns: Sequence[str] = DENOMINATORS
) -> DataFrame:
    """Keep records where all ``columns`` are greater than 0."""
    return records.filter(all_positive(columns))


def filter_funnel(records: DataFrame, stages: Sequence[str] = COUNTERS) -> DataFrame:
    """Keep records where no funnel stage's count exceeds the previous stage's."""
    return records.filter(funnel_narrows(stages))


def clean(records: DataFrame, default_date: DefaultDate = None) -> DataFrame:
    """Drop records with invalid counters, cast types and fill null dimensions. Spend may remain null."""
    return (
        records.transform(drop_incomplete)
        .transform(filter_positive)
        .transform(filter_funnel)
        .transform(cast_ids)
        .transform(cast_spend)
        .transform(fill_defaults)
        .transform(resolve_date, default_date)
    )
