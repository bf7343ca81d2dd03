"""Root cause analysis: find the few segments that explain a sudden shift in a daily rate.

The difference between a day's rate and the previous week's decomposes exactly into per-row contributions, so
a segment's share of the shift is additive too. That share covers both the change in the segment's own rate
and the change in its weight in the mix. A segment is a cause to the extent that it exceeds its volume share.
A greedy search picks the best segment, excludes its rows and repeats, so no row is attributed twice.
"""

import datetime
import itertools
import json
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelmill.functions.conditions import all_of, any_of, is_in_values
from funnelmill.functions.rates import RATES
from funnelmill.models.shifts import BASELINE_DAYS, Shift
from funnelmill.operators.ranking import top_k
from funnelmill.schema import GEO_COLUMNS
from funnelmill.workspace import materialize

_ENTITY_DIMENSIONS = ("campaign_id", "ad_id", "brand")
DIMENSIONS = (*_ENTITY_DIMENSIONS, *GEO_COLUMNS)

# Every prefix of the geo hierarchy, plus city and zipcode alone to also cover rows with an unknown parent.
_GEO_GROUPING_SETS = [
    *(GEO_COLUMNS[:depth] for depth in range(len(GEO_COLUMNS) + 1)),
    ("city",),
    ("zipcode",),
]

_SHIFT_TYPE = """struct<rate: string, date: date, baseline: double, actual: double, z_score: double,
    baseline_volume: double, day_volume: double>"""

# Complexity penalty: each extra condition must add this much explained share, which favors simpler segments.
_COST_PER_CONDITION = 0.02


class Cause(NamedTuple):
    """A segment that explains the shift at index ``shift``. A dimension set to None matches any value."""

    shift: int
    rank: int
    segment: dict[str, str | None]

    def covers(self) -> Column:
        """Return a predicate matching the cells of this shift and segment."""
        filters = {"shift": self.shift, **self.segment}
        return all_of(
            F.col(name).eqNullSafe(value)
            for name, value in filters.items()
            if value is not None
        )


def explain_shifts(
    facts: DataFrame,
    shifts: Sequence[Shift],
    max_causes: int = 3,
    min_share: float = 0.1,
    target_share: float = 0.8,
) -> DataFrame:
    """Return up to ``max_causes`` ranked segments for each of ``shifts``, plus a row for the remainder.

    A null dimension matches any value, and the remainder has a null ``rank``. A shift's ``explained_share``
    values sum to 1. A cause's explained share must exceed its volume share by ``min_share``, so a uniform
    shift has no causes. The search stops once the causes explain ``target_share`` of the shift.
    """
    cells = materialize(_compute_contributions(facts, shifts), "shift-cells")
    cells = materialize(_pool_minor_values(cells, min_share), "shift-cells")

    causes = _find_causes(cells, len(shifts), max_causes, min_share, target_share)
    attributed = (
        cells.withColumn("cause", _first_matching_cause(causes))
        .drop(*DIMENSIONS)
        .select("*", "cause.*")
    )
    shift_cols = (
        _lookup_shift(shifts)[name].alias(name)
        for name in ("rate", "date", "baseline", "actual", "z_score")
    )
    return attributed.groupBy(*shift_cols, "rank", *DIMENSIONS).agg(
        F.try_divide(F.sum("amount_before"), F.sum("volume_before")).alias(
            "segment_baseline"
        ),
        F.try_divide(F.sum("amount_after"), F.sum("volume_after")).alias(
            "segment_actual"
        ),
        F.sum("volume_before").alias("baseline_volume_share"),
        F.sum("volume_after").alias("volume_share"),
        F.sum("share").alias("explained_share"),
    )


def _find_causes(
    cells: DataFrame,
    num_shifts: int,
    max_causes: int,
    min_share: float,
    target_share: float,
) -> list[Cause]:
    """Find the causes of all shifts in rank order. Each pass adds at most one per shift below ``target_share``."""
    causes = []
    pending_shares = dict.fromkeys(range(num_shifts), 0.0)
    for rank in range(1, max_causes + 1):
        if not pending_shares:
            break
        unattributed = cells.filter(
            is_in_values("shift", pending_shares)
            & ~any_of(cause.covers() for cause in causes)
        )
        candidates = _build_candidate_segments(unattributed).filter(
            F.col("merit") >= min_share
        )
        top_segments = top_k(
            candidates, ["shift"], [F.desc("merit"), *DIMENSIONS], 1
        ).collect()
        causes += [
            Cause(row.shift, rank, {name: row[name] for name in DIMENSIONS})
            for row in top_segments
        ]
        cumulative_shares = {
            row.shift: pending_shares[row.shift] + row.share for row in top_segments
        }
        pending_shares = {
            shift: share
            for shift, share in cumulative_shares.items()
            if share < target_share
        }
    return causes


def _first_matching_cause(causes: list[Cause]) -> Column:
    """Return a struct with the rank and segment of the first cause matching a cell, or null fields if none does."""

    def build_struct(rank: int | None, segment: dict[str, str | None]) -> Column:
        values = [
            F.lit(segment.get(name)).cast("string").alias(name) for name in DIMENSIONS
        ]
        return F.struct(F.lit(rank).cast("int").alias("rank"), *values)

    return F.coalesce(
        *(
            F.when(cause.covers(), build_struct(cause.rank, cause.segment))
            for cause in causes
        ),
        build_struct(None, {}),
    )


def _lookup_shift(shifts: Sequence[Shift]) -> Column:
    """Return the element of ``shifts`` indexed by the ``shift`` column, as a struct."""
    shifts_json = json.dumps([shift._asdict() for shift in shifts], default=str)
    return F.from_json(F.lit(shifts_json), f"array<{_SHIFT_TYPE}>")[F.col("shift")]


def _compute_contributions(facts: DataFrame, shifts: Sequence[Shift]) -> DataFrame:
    """Compute ``share``, and amounts and volumes normalized by period volume, per shift and finest-grained segment."""
    indices_by_date = {}
    for (index, shift), days_back in itertools.product(
        enumerate(shifts), range(BASELINE_DAYS + 1)
    ):
        indices_by_date.setdefault(
            str(shift.date - datetime.timedelta(days_back)), []
        ).append(index)
    shift_indices = F.from_json(
        F.lit(json.dumps(indices_by_date)), "map<string, array<int>>"
    )[F.col("date").cast("string")]
    relevant_facts = facts.filter(
        F.col("date").isin(*map(datetime.date.fromisoformat, indices_by_date))
    )

    shift = _lookup_shift(shifts)
    rate_cases = [(shift["rate"] == name, rate) for name, rate in RATES.items()]
    measures = {
        "amount": F.coalesce(
            *(
                F.when(condition, F.col(rate.numerator) * float(rate.per))
                for condition, rate in rate_cases
            )
        ),
        "volume": F.coalesce(
            *(
                F.when(condition, F.col(rate.denominator))
                for condition, rate in rate_cases
            )
        ),
    }
    is_before = F.col("date") < shift["date"]
    agg_exprs = [
        F.sum(F.when(in_period, measure / shift[volume_field]).otherwise(0.0)).alias(
            f"{name}_{period}"
        )
        for period, in_period, volume_field in (
            ("before", is_before, "baseline_volume"),
            ("after", ~is_before, "day_volume"),
        )
        for name, measure in measures.items()
    ]
    cells = (
        relevant_facts.withColumn("shift", F.explode(shift_indices))
        .groupBy("shift", *DIMENSIONS)
        .agg(*agg_exprs)
    )
    contribution = F.expr("amount_after - amount_before") - shift["baseline"] * F.expr(
        "volume_after - volume_before"
    )
    return cells.withColumn(
        "share", contribution / (shift["actual"] - shift["baseline"])
    )


def _pool_minor_values(cells: DataFrame, min_share: float) -> DataFrame:
    """Shrink the search space by collapsing to null the entities, cities and zipcodes too minor to be in a cause.

    For each of a segment's dimension values, the sum of that value's positive shares bounds the segment's share.
    """
    pooled_dimensions = [*_ENTITY_DIMENSIONS, "city", "zipcode"]
    unpivoted = cells.filter("share > 0").unpivot(
        ["shift", "share"], pooled_dimensions, "dimension", "value"
    )
    upper_bounds = unpivoted.groupBy("shift", "dimension", "value").agg(
        F.sum("share").alias("reach")
    )
    major_values = materialize(
        upper_bounds.filter(F.col("reach") >= min_share), "major-values"
    )
    for name in pooled_dimensions:
        lookup = major_values.filter(F.col("dimension") == name).select(
            "shift", F.col("value").alias(name), "value"
        )
        cells = (
            cells.join(lookup, ["shift", name], "left")
            .withColumn(name, F.col("value"))
            .drop("value")
        )
    keys = ["shift", *DIMENSIONS]
    return cells.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in cells.columns if name not in keys)
    )


def _build_candidate_segments(cells: DataFrame) -> DataFrame:
    """Compute ``share`` and the ``merit`` score for every combination of up to two entities and a geo level."""
    entity_sets = [
        subset
        for size in range(3)
        for subset in itertools.combinations(_ENTITY_DIMENSIONS, size)
    ]
    grouping_sets = [
        [*entity_keys, *geo_keys]
        for entity_keys in entity_sets
        for geo_keys in _GEO_GROUPING_SETS
    ]
    num_conditions = len(DIMENSIONS) - F.bit_count(F.grouping_id())
    volume_share = F.sum(F.col("volume_before") + F.col("volume_after")) / 2
    score = F.sum("share") - volume_share - _COST_PER_CONDITION * num_conditions
    segments = cells.groupingSets(
        [["shift", *keys] for keys in grouping_sets if keys], "shift", *DIMENSIONS
    )
    # Round so that segments covering the same rows tie, regardless of floating-point summation order.
    rounded_score = F.rint(score * 1e9) / 1e9
    scored = segments.agg(
        F.sum("share").alias("share"),
        rounded_score.alias("merit"),
        num_conditions.alias("conditions"),
    )
    has_no_pooled_values = F.array_size(F.array_compact(F.array(*DIMENSIONS))) == F.col(
        "conditions"
    )
    return scored.filter(has_no_pooled_values)
