"""Anomaly detection: find the days on which a rate changed more than noise and seasonality explain."""

import datetime
import math
from collections.abc import Iterator, Mapping, Sequence
from statistics import median
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelmill.functions.rates import RATES
from funnelmill.functions.times import arrival_day
from funnelmill.reports.performance import filter_dated_facts

BASELINE_DAYS = 7

# A day is complete once its age reaches this quantile of the arrival lag, or once a later day has at least
# half the typical row count.
_COMPLETENESS_THRESHOLD = 0.9

# Converts a median absolute deviation (MAD) to a standard deviation, assuming a normal distribution.
_MAD_SCALE_FACTOR = 1.4826


class Shift(NamedTuple):
    """A day's rate and its previous-week baseline. ``z_score`` is the size of the change in standard deviations."""

    rate: str
    date: datetime.date
    baseline: float
    actual: float
    z_score: float
    baseline_volume: float
    day_volume: float


class _RateStats(NamedTuple):
    """A rate's numerator and denominator, with the sums of squares and cross products for its per-row variance."""

    rows: int
    amount: float
    volume: float
    amount_squares: float
    products: float
    volume_squares: float

    @property
    def rate(self) -> float:
        return self.amount / self.volume

    @property
    def row_variance(self) -> float:
        residual_sum_squares = (
            self.amount_squares
            - 2 * self.rate * self.products
            + self.rate**2 * self.volume_squares
        )
        return max(residual_sum_squares, 0.0) * self.rows / self.volume**2


def find_shifts(
    facts: DataFrame,
    rates: Sequence[str] = tuple(RATES),
    day: datetime.date | None = None,
    min_z_score: float = 4.0,
) -> list[Shift]:
    """Return the shifts in ``rates`` that reach ``min_z_score`` on complete days, or any change on ``day`` if given.

    Low-volume days are included, but they are noisier and need a larger change. Random variation alone is not a shift.
    """
    agg_exprs = []
    for name in rates:
        amount = F.col(RATES[name].numerator).cast("double") * RATES[name].per
        volume = F.col(RATES[name].denominator).cast("double")
        agg_exprs.append(
            F.array(
                *map(F.sum, (amount, volume, amount**2, amount * volume, volume**2))
            ).alias(name)
        )
    daily_totals = (
        filter_dated_facts(facts)
        .groupBy("date")
        .agg(F.count("*").alias("rows"), *agg_exprs)
        .collect()
    )
    if not daily_totals:
        return []
    arrival_lag = F.greatest(
        F.percentile_approx(F.datediff(arrival_day(), "date"), _COMPLETENESS_THRESHOLD),
        F.lit(0),
    )
    (watermark,) = facts.agg(F.date_sub(F.max(arrival_day()), arrival_lag)).first()
    median_row_count = _weighted_median([(row.rows, row.rows) for row in daily_totals])
    last_complete_day = max(
        watermark,
        *(row.date for row in daily_totals if 2 * row.rows >= median_row_count),
    )

    shifts = []
    for name in rates:
        daily_stats = {
            row.date: _RateStats(row.rows, *row[name]) for row in daily_totals
        }
        shifts += _score_daily_shifts(
            name,
            {date: stats for date, stats in daily_stats.items() if stats.volume > 0},
        )
    if day:
        return [
            shift
            for shift in shifts
            if shift.date == day and shift.actual != shift.baseline
        ]
    return [
        shift
        for shift in shifts
        if shift.date <= last_complete_day and shift.z_score >= min_z_score
    ]


def _score_daily_shifts(
    rate: str, daily_stats: Mapping[datetime.date, _RateStats]
) -> Iterator[Shift]:
    """Score each day by its smallest deviation from the previous week's pooled and median rates and the same weekday.

    All three must agree in sign, so neither weekly seasonality nor recovery after an incident counts as a shift.
    """
    prior_weeks = {
        date: [
            daily_stats.get(date - datetime.timedelta(offset + 1))
            for offset in range(BASELINE_DAYS)
        ]
        for date in daily_stats
    }
    baselines = {
        date: _RateStats(*map(sum, zip(*filter(None, week))))
        for date, week in prior_weeks.items()
        if any(week)
    }
    deviations = {}
    for date, baseline in sorted(baselines.items()):
        same_weekday = prior_weeks[date][-1] or daily_stats.get(
            date + datetime.timedelta(BASELINE_DAYS), baseline
        )
        median_rate = median(stats.rate for stats in prior_weeks[date] if stats)
        deviations[date] = [
            daily_stats[date].rate - reference
            for reference in (baseline.rate, median_rate, same_weekday.rate)
        ]
    daily_stddev = _MAD_SCALE_FACTOR * _weighted_median(
        [
            (min(map(abs, deviations[date])), daily_stats[date].rows)
            for date in deviations
        ]
    )
    median_variance = _weighted_median(
        [(stats.row_variance, stats.rows) for stats in daily_stats.values()]
    )
    for date in deviations:
        current, baseline, magnitude = (
            daily_stats[date],
            baselines[date],
            max(min(deviations[date]), -max(deviations[date]), 0.0),
        )
        sampling_variance = median_variance * (1 / current.rows + 1 / baseline.rows)
        total_stddev = max(
            math.sqrt(sampling_variance + daily_stddev**2),
            1e-9 * abs(baseline.rate),
            1e-12,
        )
        yield Shift(
            rate,
            date,
            baseline.rate,
            current.rate,
            magnitude / total_stddev,
            baseline.volume,
            current.volume,
        )


def _weighted_median(weighted_values: list[tuple[float, float]]) -> float:
    remaining_weight = sum(weight for _, weight in weighted_values) / 2
    for value, weight in sorted(weighted_values):
        if (remaining_weight := remaining_weight - weight) <= 0:
            return value
    return 0.0
