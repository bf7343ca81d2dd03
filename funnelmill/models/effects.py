"""Additive models with one effect per category, such as each ad or each city.

Effects are stored as DataFrames rather than a coefficient vector, so a term can have any cardinality.
Terms are fitted sequentially, each on the residuals of the previous ones.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelmill.operators.skew import HotKeys
from funnelmill.workspace import materialize


@dataclass(frozen=True)
class Effects:
    """An additive model: an intercept, and one lookup table per term with its key columns and ``effect``."""

    intercept: float = 0.0
    tables: tuple[DataFrame, ...] = ()

    def plus(self, other: "Effects") -> "Effects":
        """Return a model whose score is the sum of both models' scores."""
        return Effects(self.intercept + other.intercept, self.tables + other.tables)

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``score``: the intercept plus the row's effects. Unseen categories contribute 0."""
        scored = df.withColumn("score", F.lit(self.intercept))
        terms = [
            [name for name in table.columns if name != "effect"]
            for table in self.tables
        ]
        hot_keys = HotKeys.of(df, terms)
        for table, join_keys in zip(self.tables, terms):
            scored = hot_keys.look_up(scored, table, join_keys)
            scored = scored.select(
                *df.columns, (F.col("score") + F.zeroifnull("effect")).alias("score")
            )
        return scored


def fit_effects(
    df: DataFrame, terms: Sequence[Sequence[str]], residual: Column
) -> Effects:
    """Fit ``terms`` in order, with one pass over ``df`` each.

    ``residual`` is an aggregate expression for the adjustment to a group's ``score``. Put the
    highest-cardinality term last, since the last term is never joined during fitting.
    """
    model = Effects(Effects().score(df).agg(residual).first()[0] or 0.0)
    for keys in terms:
        table = materialize(
            model.score(df).groupBy(*keys).agg(residual.alias("effect")), "effects"
        )
        model = model.plus(Effects(tables=(table,)))
    return model


def mean_residual(target: Column, weight: Column, prior_weight: float) -> Column:
    """Return the weighted mean of ``target - score``, shrunk towards zero by ``prior_weight``."""
    return F.sum(weight * (target - F.col("score"))) / (F.sum(weight) + prior_weight)


def log_rate_residual(events: Column, exposure: Column, prior_events: float) -> Column:
    """Return the residual of a score that estimates log(events / exposure), shrunk towards zero by ``prior_events``."""
    return F.log(
        (F.sum(events) + prior_events)
        / (F.sum(exposure * F.exp("score")) + prior_events)
    )
