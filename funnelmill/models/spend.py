"""Predict a record's spend, as a more accurate alternative to median imputation.

Spend is impressions times a price. The log price is a sum of effects for location, click-through and
conversion rate bands, brand and ad. A second model, trained on all records with observed spend, predicts
the sign: whether such a record is usually paid, free or refunded.
"""

import datetime
import itertools
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelmill.models.effects import Effects, fit_effects, mean_residual
from funnelmill.workspace import materialize

# The terms in a block are fitted on the same small aggregate, so each block costs one pass over the records.
PRICE_TERM_BLOCKS = (
    (("country", "state", "city"), ("zipcode",)),
    (("click_band", "conversion_band"), ("brand",), ("ad_id",)),
)

SIGN_TERM_BLOCKS = (
    (("campaign_id",), ("brand",), ("country",), ("ad_id",), ("ad_id", "country")),
)

_PRIOR_RECORDS = 2.0


class SpendModel(NamedTuple):
    """Models for the log price per impression and the expected sign of the spend."""

    log_price: Effects
    sign: Effects


def fit_spend_model(cleaned: DataFrame) -> SpendModel:
    """Fit on all records with observed spend. If there are none, the sign defaults to positive (paid)."""
    observed = _with_rate_bands(cleaned.filter(F.isnotnull("spend")))
    log_price = _fit_term_blocks(
        observed.filter("spend != 0"),
        F.log(F.abs("spend") / F.col("impressions")),
        PRICE_TERM_BLOCKS,
    )
    return SpendModel(
        log_price,
        _fit_term_blocks(
            observed, F.signum("spend"), SIGN_TERM_BLOCKS, Effects(intercept=1.0)
        ),
    )


def predict_spend(model: SpendModel, cleaned: DataFrame) -> DataFrame:
    """Add ``predicted_spend``, which is never null, even for unseen ads or locations."""
    signed = (
        model.sign.score(_with_rate_bands(cleaned))
        .withColumn("sign", F.signum(F.rint("score")))
        .drop("score")
    )
    predicted_spend = F.col("sign") * F.col("impressions") * F.exp("score")
    return model.log_price.score(signed).select(
        *cleaned.columns, predicted_spend.alias("predicted_spend")
    )


def evaluate_spend_holdout(
    cleaned: DataFrame, first_holdout_day: datetime.date
) -> DataFrame:
    """Train on records that arrived before ``first_holdout_day``, and predict spend for those not used in training.

    ``role`` is ``holdout`` for later records with observed spend, and ``missing`` for any record with null spend.
    """
    is_before_holdout = F.col("partition_date") < first_holdout_day.isoformat()
    model = fit_spend_model(cleaned.filter(is_before_holdout))
    return predict_spend(
        model, cleaned.filter(~is_before_holdout | F.isnull("spend"))
    ).select(
        *(name for name in cleaned.columns if name not in ("date", "spend")),
        F.when(F.isnull("spend"), "missing").otherwise("holdout").alias("role"),
        F.col("spend").alias("observed_spend"),
        "predicted_spend",
    )


def _fit_term_blocks(
    df: DataFrame,
    target: Column,
    blocks: Sequence[Sequence],
    model: Effects = Effects(),
) -> Effects:
    group_residual = F.avg(target - F.col("score")).alias("unexplained")
    shrunk_residual = mean_residual(
        F.col("unexplained"), F.col("records"), _PRIOR_RECORDS
    )
    for terms in blocks:
        grouped = model.score(df).groupBy(*dict.fromkeys(itertools.chain(*terms)))
        summary = materialize(
            grouped.agg(group_residual, F.count("*").alias("records")),
            "spend-residuals",
        )
        model = model.plus(fit_effects(summary, terms, shrunk_residual))
    return model


def _with_rate_bands(cleaned: DataFrame) -> DataFrame:
    """Add bands for the click-through and conversion rates by rounding their base-2 logarithms."""
    ctr = F.col("clicks") / F.col("impressions")
    conversion_rate = F.greatest("conversions", F.lit(0.5)) / F.col("clicks")
    return cleaned.withColumns(
        {
            "click_band": F.rint(F.log2(ctr)),
            "conversion_band": F.rint(F.log2(conversion_rate)),
        }
    )
