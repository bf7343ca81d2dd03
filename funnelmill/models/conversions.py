"""Empirical Bayes smoothing of conversion rates, so that small samples don't dominate the rankings."""

import math
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelmill.functions.numbers import log_scale_bin
from funnelmill.reports.performance import aggregate_totals
from funnelmill.workspace import materialize

PARAMETER_BOUNDS = (0.01, 1_000_000.0)

# Counts up to this value get exact bins; larger ones are binned with a relative precision of 1 / this value.
_HISTOGRAM_RESOLUTION = 4096


def smoothed_conversion_rates(facts: DataFrame) -> DataFrame:
    """Return the posterior mean conversion rate per ad and country, under a shared beta prior."""
    markets = aggregate_totals(facts, ["ad_id", "country"]).filter(
        "clicks > 0 AND conversions BETWEEN 0 AND clicks"
    )
    markets = materialize(
        markets.select("ad_id", "country", "clicks", "conversions"), "markets"
    )
    alpha, beta = fit_beta_binomial(markets, trials="clicks", successes="conversions")
    smoothed_rate = (F.col("conversions") + alpha) / (F.col("clicks") + alpha + beta)
    return markets.withColumns(
        {"alpha": F.lit(alpha), "beta": F.lit(beta), "smoothed_rate": smoothed_rate}
    )


def fit_beta_binomial(
    df: DataFrame, trials: str, successes: str
) -> tuple[float, float]:
    """Return the maximum-likelihood alpha and beta of a beta-binomial distribution fitted to ``df``.

    The likelihood depends only on the histograms of the success, failure and trial counts. Spark
    computes them in one pass, and the number of bins is bounded regardless of the row count.
    """
    counts = F.array(successes, F.col(trials) - F.col(successes), trials)
    histograms = (
        df.select(F.posexplode(counts).alias("kind", "value"))
        .groupBy("kind", log_scale_bin(F.col("value"), _HISTOGRAM_RESOLUTION))
        .agg(F.avg("value").alias("value"), F.count("*").alias("times"))
        .select("kind", "value", "times")
    )
    kinds, values, frequencies = (
        np.array(histograms.collect(), dtype=float).reshape(-1, 3).T
    )
    success_term, failure_term, trial_term = (
        _make_digamma_sum(values[kinds == kind], frequencies[kinds == kind])
        for kind in range(3)
    )

    def optimize_beta(alpha: float) -> float:
        # The likelihood has a narrow ridge, so beta needs a much tighter tolerance than the outer search for alpha.
        return _maximize_by_bisection(
            lambda beta: failure_term(beta) - trial_term(alpha + beta), tolerance=1e-13
        )

    alpha = _maximize_by_bisection(
        lambda alpha: success_term(alpha) - trial_term(alpha + optimize_beta(alpha)),
        tolerance=1e-6,
    )
    return alpha, optimize_beta(alpha)


def _make_digamma_sum(
    values: np.ndarray, frequencies: np.ndarray
) -> Callable[[float], float]:
    """Return a function of ``a`` that sums digamma(value + a) - digamma(a) over a histogram."""

    def series_tail(x):
        return 1 / (2 * x) + (1 / 12 - (1 / 120 - 1 / (252 * x * x)) / (x * x)) / (
            x * x
        )

    def digamma_sum(a: float) -> float:
        # The asymptotic series needs an argument of at least 8, so shift it up using the digamma recurrence.
        shift = max(0, math.ceil(8 - a))
        recurrence = sum(
            1 / (a + step) - 1 / (values + a + step) for step in range(shift)
        )
        a += shift
        return float(
            np.sum(
                frequencies
                * (
                    recurrence
                    + np.log1p(values / a)
                    + series_tail(a)
                    - series_tail(values + a)
                )
            )
        )

    return digamma_sum


def _maximize_by_bisection(
    derivative: Callable[[float], float], tolerance: float
) -> float:
    """Find a function's argmax within ``PARAMETER_BOUNDS`` by bisecting on the sign of its ``derivative``."""
    low, high = PARAMETER_BOUNDS
    while high / low > 1 + tolerance:
        middle = math.sqrt(low * high)
        low, high = (middle, high) if derivative(middle) > 0 else (low, middle)
    return high if high == PARAMETER_BOUNDS[1] else low
