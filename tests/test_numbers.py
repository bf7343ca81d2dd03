"""Tests for the numeric helpers and rate metrics (CTR, CPC, CPM and conversion rate)."""

import math

import pytest

from funnelmill.functions import numbers
from funnelmill.functions.rates import RATES, aggregate_rate_columns, row_rates
from funnelmill.reports import performance
from tests.support import evaluate_expression, make_fact, facts, values


def test_array_gcd_handles_worst_case_inputs(spark):
    consecutive_fibonacci = (4660046610375530309, 7540113804746346429)
    arrays = [(4, 6), (7,), (12, 18, 27), (2**62, 2**40), consecutive_fibonacci]
    assert evaluate_expression(spark, numbers.array_gcd, arrays, "array<long>") == {
        arr: math.gcd(*arr) for arr in arrays
    }


def test_array_lower_median(spark):
    expected = {(): None, (5,): 5, (40, 10, 30, 20): 20, (3, 1, 2): 2}
    assert (
        evaluate_expression(spark, numbers.array_lower_median, expected, "array<long>")
        == expected
    )


def test_log_scale_bin_is_monotonic(spark):
    sorted_values = [-1e300, -2.5, -1e-9, 0.0, 1e-300, 0.01, 0.02, 7.0, 1e300]
    bins = list(
        evaluate_expression(
            spark,
            lambda value: numbers.log_scale_bin(value, 1000),
            sorted_values,
            "double",
        ).values()
    )
    assert bins == sorted(bins)


def test_row_rates_round_half_away_from_zero(spark):
    df = facts(
        spark,
        *(
            make_fact(impressions=16_000, clicks=200, spend=spend)
            for spend in (201.0, -201.0)
        ),
    )
    rates = values(df.withColumns(row_rates()), *RATES)
    assert rates == [(0.0125, -1.01, -12.56, 0.005), (0.0125, 1.01, 12.56, 0.005)]


def test_zero_denominator_gives_null_row_rates_and_zero_aggregate_rates(spark):
    df = facts(spark, make_fact(impressions=0, clicks=0))
    assert values(df.withColumns(row_rates()), *RATES) == [(None,) * 4]
    assert values(performance.creative_performance(df), *RATES) == [(0.0,) * 4]


def test_aggregate_rates_are_ratios_of_sums(spark):
    df = facts(
        spark,
        make_fact(impressions=100, clicks=50),
        make_fact(impressions=900, clicks=50),
    )
    assert values(performance.campaign_summary(df), "campaign_ctr", "campaign_cpm") == [
        (0.1, 10.0)
    ]


@pytest.mark.parametrize(
    "report", [performance.creative_performance, performance.campaign_performance]
)
def test_geo_report_cpm_truncates_impressions_to_thousands_by_default(spark, report):
    df = facts(
        spark,
        make_fact(city="a", impressions=5999, spend=59.99),
        make_fact(city="b", impressions=500, spend=50.0),
    )
    assert values(report(df), "city", "cpm") == [("a", 59.99 / 5), ("b", None)]
    assert values(report(df, cpm="exact"), "cpm") == pytest.approx([10.0, 100.0])


def test_rejects_unknown_cpm_mode():
    with pytest.raises(ValueError, match="exact"):
        aggregate_rate_columns("rounded")


def test_decimal_spend_has_no_rounding_error(spark):
    df = facts(spark, *[make_fact(spend=0.1)] * 3)
    assert values(
        performance.campaign_summary(performance.with_decimal_spend(df)), "total_spend"
    ) == [0.3]
