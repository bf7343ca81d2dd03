"""Allocate each campaign's budget across its ads and regions to maximize conversions.

A *line item* is one ad of one campaign in one region. Its daily conversions are modelled as a Poisson count
with mean ``efficiency * spend ** elasticity``. An elasticity below 1 means diminishing returns, so the
optimal allocation equalizes the marginal return across the campaign's line items.

The model is fitted on observational data, not experiments. The plan therefore caps how far each line item
can move from its current spend, and the projected gains are estimates.
"""

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelmill.functions.numbers import safe_divide
from funnelmill.functions.text import has_known_values
from funnelmill.functions.times import arrival_day
from funnelmill.models.effects import fit_effects, log_rate_residual
from funnelmill.operators.joins import null_safe_join
from funnelmill.reports.performance import filter_dated_facts, aggregate_totals
from funnelmill.workspace import materialize

LINE_ITEM_KEYS = ("campaign_id", "ad_id", "country", "state")

# Candidate elasticities for an ad, and the standard deviation of the prior around the global best fit.
ELASTICITIES = (0.2, 0.35, 0.5, 0.6, 0.7, 0.8, 0.9, 0.95)
_ELASTICITY_SPREAD = 0.1

_EFFICIENCY_TERMS = (("country", "state"), ("ad_id",), ("ad_id", "country", "state"))
_PRIOR_CONVERSIONS = 10.0

# Each grid search pass narrows a campaign's marginal return to one of this many subintervals.
_SEARCH_STEPS = 24
_SEARCH_PASSES = 2


def plan_budgets(
    facts: DataFrame,
    as_of: datetime.date | None = None,
    budget_days: int = 14,
    max_change: float = 2.0,
) -> DataFrame:
    """Reallocate each known campaign's total spend over the ``budget_days`` ending on ``as_of``.

    ``as_of`` defaults to the latest arrival day. Returns one row per line item active in that window, with its
    current and planned spend and the expected conversions for each. No line item grows or shrinks by more than a
    factor of ``max_change``. Spend cannot be targeted at an unknown ad or region, or scaled from a non-positive
    net amount, so such line items keep their spend and conversions and have a null ``elasticity``.
    """
    as_of = as_of or facts.agg(F.max(arrival_day())).first()[0]
    history = line_history(facts, as_of, budget_days)
    is_adjustable = has_known_values(*LINE_ITEM_KEYS) & (F.col("current_spend") > 0)
    fixed = history.filter(F.isnotnull("current_spend") & ~is_adjustable).select(
        *LINE_ITEM_KEYS,
        *(
            F.col("current_spend").alias(name)
            for name in ("current_spend", "planned_spend")
        ),
        *(
            F.col("recently_won").cast("double").alias(name)
            for name in ("expected_conversions", "planned_conversions")
        ),
    )
    curves = materialize(
        response_curves(
            history.filter(has_known_values(*LINE_ITEM_KEYS) & F.isnotnull("won"))
        ),
        "response-curves",
    )
    conversion_multiplier = F.pow(
        F.col("planned_spend") / F.col("current_spend"), F.col("elasticity")
    )
    reallocated = split_budgets(curves, max_change).select(
        *LINE_ITEM_KEYS,
        "elasticity",
        "current_spend",
        "planned_spend",
        "expected_conversions",
        (F.col("expected_conversions") * conversion_multiplier).alias(
            "planned_conversions"
        ),
    )
    return reallocated.unionByName(fixed, allowMissingColumns=True)


def line_history(facts: DataFrame, as_of: datetime.date, budget_days: int) -> DataFrame:
    """Aggregate known campaigns per line item: net spend in the budget window, and sums over positive-spend days."""
    campaign_facts = filter_dated_facts(facts).filter(
        has_known_values("campaign_id") & (F.col("date") <= F.lit(as_of))
    )
    (mean_spend,) = campaign_facts.filter("spend > 0").agg(F.avg("spend")).first()
    is_recent = F.datediff(F.lit(as_of), "date") < budget_days
    is_paid = F.col("spend") > 0
    relative_spend = F.col("spend") / F.lit(mean_spend)
    paid_conversions = F.when(is_paid, F.greatest("conversions", F.lit(0)))

    def sum_exposures(condition: Column) -> Column:
        return F.array(
            *(
                F.sum(F.when(condition, F.pow(relative_spend, elasticity)))
                for elasticity in ELASTICITIES
            )
        )

    line_items = (
        aggregate_totals(campaign_facts, [*LINE_ITEM_KEYS, "date"])
        .groupBy(*LINE_ITEM_KEYS)
        .agg(
            F.sum(paid_conversions).alias("won"),
            F.sum(paid_conversions * F.log(relative_spend)).alias("won_by_size"),
            sum_exposures(is_paid).alias("exposures"),
            sum_exposures(is_paid & is_recent).alias("recent_exposures"),
            F.sum(F.when(is_recent, F.col("spend"))).alias("current_spend"),
            F.sum(F.when(is_recent, F.greatest("conversions", F.lit(0)))).alias(
                "recently_won"
            ),
        )
    )
    return materialize(line_items, "line-history")


def response_curves(history: DataFrame) -> DataFrame:
    """Estimate each active line item's ``elasticity`` and its ``expected_conversions`` at ``current_spend``."""
    line_items = history.join(
        materialize(_choose_elasticities(history), "elasticities"), "ad_id"
    )
    elasticity_index = F.col("choice")
    residual = log_rate_residual(
        F.col("won"), F.col("exposures")[elasticity_index], _PRIOR_CONVERSIONS
    )
    efficiency_model = fit_effects(line_items, _EFFICIENCY_TERMS, residual)
    return efficiency_model.score(line_items.filter("current_spend > 0")).select(
        *LINE_ITEM_KEYS,
        F.lit(list(ELASTICITIES))[elasticity_index].alias("elasticity"),
        "current_spend",
        (F.exp("score") * F.col("recent_exposures")[elasticity_index]).alias(
            "expected_conversions"
        ),
    )


def _choose_elasticities(history: DataFrame) -> DataFrame:
    """Return, per ad, the index of the elasticity that best fits the daily conversions of its line items.

    Conditional on a line item's total conversions, the likelihood does not depend on its efficiency.
    """
    log_likelihoods = [
        F.sum(
            elasticity * F.col("won_by_size")
            - F.col("won") * F.log(F.col("exposures")[index])
        )
        for index, elasticity in enumerate(ELASTICITIES)
    ]
    global_log_likelihoods = history.agg(*log_likelihoods).first()
    global_elasticity = max(
        zip(ELASTICITIES, global_log_likelihoods, strict=True),
        key=lambda pair: pair[1] or 0.0,
    )[0]
    penalties = [
        ((elasticity - global_elasticity) / _ELASTICITY_SPREAD) ** 2 / 2
        for elasticity in ELASTICITIES
    ]
    scores = F.array(
        *(
            log_likelihood - penalty
            for log_likelihood, penalty in zip(log_likelihoods, penalties, strict=True)
        )
    )
    return history.groupBy("ad_id").agg(
        (F.array_position(scores, F.array_max(scores)) - 1).alias("choice")
    )


def split_budgets(line_items: DataFrame, max_change: float) -> DataFrame:
    """Add ``planned_spend`` to the output of :func:`response_curves`, preserving each campaign's total.

    A grid search over all campaigns at once finds the marginal return at which each spends its budget.
    It needs only sums over line items, so a campaign can have any number of them.
    """
    log_return = F.log(
        F.col("elasticity") * F.col("expected_conversions") / F.col("current_spend")
    )
    curves = line_items.withColumn("log_return", log_return)
    intervals = curves.groupBy("campaign_id").agg(
        F.min("log_return").alias("low"), F.max("log_return").alias("high")
    )
    for _ in range(_SEARCH_PASSES):
        intervals = _narrow_search_interval(
            null_safe_join(curves, intervals, ["campaign_id"]), max_change
        )
    # One bound overspends and the other underspends; interpolating between them meets the budget exactly.
    planned_spend = F.expr(
        f"{_spend_at_return_sql('low', max_change)} * (1 - blend) + {_spend_at_return_sql('high', max_change)} * blend"
    )
    return null_safe_join(curves, intervals, ["campaign_id"]).select(
        *line_items.columns, planned_spend.alias("planned_spend")
    )


def _narrow_search_interval(curves: DataFrame, max_change: float) -> DataFrame:
    """Find each campaign's subinterval where spend crosses the budget, and the interpolation weight ``blend``."""

    def grid_point_sql(index: int | str) -> str:
        return f"(low + (high - low) * ({index}) / {_SEARCH_STEPS})"

    excess_exprs = [
        f"sum({_spend_at_return_sql(grid_point_sql(index), max_change)} - current_spend)"
        for index in range(_SEARCH_STEPS + 1)
    ]
    crossing_index = F.size(
        F.filter(F.slice("excess", 2, _SEARCH_STEPS - 1), lambda amount: amount >= 0)
    )
    return (
        curves.groupBy("campaign_id", "low", "high")
        .agg(F.array(*map(F.expr, excess_exprs)).alias("excess"))
        .withColumn("crossing", crossing_index)
        .select(
            "campaign_id",
            F.expr(grid_point_sql("crossing")).alias("low"),
            F.expr(grid_point_sql("crossing + 1")).alias("high"),
            safe_divide(
                F.expr("excess[crossing]"),
                F.expr("excess[crossing] - excess[crossing + 1]"),
            ).alias("blend"),
        )
    )


def _spend_at_return_sql(target_log_return: str, max_change: float) -> str:
    """Build SQL for a line item's spend at the given log marginal return, clamped by ``max_change``."""
    log_limit = f"ln({max_change})"
    return f"current_spend * exp(least(greatest((log_return - {target_log_return}) / (1 - elasticity), -{log_limit}), {log_limit}))"
