"""Row-level and aggregate marketing rates: CTR, CPC, CPM and conversion rate."""

from typing import Literal, NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from funnelmill.schema import COUNTERS

CpmForm = Literal["exact", "truncated"]


class Rate(NamedTuple):
    """A rate defined as ``numerator / denominator * per``, rounded to ``decimals`` places on fact rows."""

    numerator: str
    denominator: str
    per: int
    decimals: int


RATES = {
    "ctr": Rate("clicks", "impressions", per=1, decimals=4),
    "cpc": Rate("spend", "clicks", per=1, decimals=2),
    "cpm": Rate("spend", "impressions", per=1000, decimals=2),
    "conversion_rate": Rate("conversions", "clicks", per=1, decimals=4),
}


def row_rates() -> dict[str, Column]:
    """Return the row-level rate columns, rounded half away from zero. A rate is null if its denominator is 0."""
    return {
        name: F.round(
            F.try_divide(rate.numerator, rate.denominator) * rate.per, rate.decimals
        )
        for name, rate in RATES.items()
    }


def measure_sum_exprs() -> list[Column]:
    """Return a sum expression for each measure, aliased to the measure's name."""
    return [
        *(F.sum(name).alias(name) for name in COUNTERS),
        F.sum("spend").cast("double").alias("spend"),
    ]


def aggregate_rate_sql(cpm: CpmForm = "exact") -> dict[str, str]:
    """Return SQL expressions for the rates over summed measures, shared by DataFrames and catalog views.

    Each rate is an unrounded ratio of sums, or 0 if its denominator is not positive. A ``truncated`` CPM
    divides by whole thousands of impressions, so it is null for 1 to 999 impressions.
    """
    if cpm not in ("exact", "truncated"):
        raise ValueError(f"cpm must be 'exact' or 'truncated', not {cpm!r}")
    ratios = {
        name: f"{rate.numerator} / {rate.denominator} * {rate.per}"
        for name, rate in RATES.items()
    }
    if cpm == "truncated":
        ratios["cpm"] = "try_divide(spend, impressions div 1000)"
    return {
        name: f"if({RATES[name].denominator} > 0, {ratio}, 0D)"
        for name, ratio in ratios.items()
    }


def aggregate_rate_columns(cpm: CpmForm = "exact") -> dict[str, Column]:
    """Return the expressions from :func:`aggregate_rate_sql` as columns."""
    return {
        name: F.expr(sql_expr) for name, sql_expr in aggregate_rate_sql(cpm).items()
    }
