"""Check that models beat their naive baselines on the holdout set and that holdout data never leaks into training."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from funnelmill.models import clicks, forecast, spend
from funnelmill.operators.cleaning import clean
from funnelmill.plans import common_sql, modelling
from funnelmill.plans.modelling import HISTORY_HOLDOUT, RECORDS_HOLDOUT
from funnelmill.sources import tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    database,
    day,
    make_fact,
    facts,
    values,
)


@pytest.fixture(params=["sf0.001", "sf0.01", "sf0.1"])
def scale_dir(request, data_root):
    return f"{data_root}/{request.param}"


def corrupt_holdout_measures(df, is_holdout, *measures):
    return df.withColumns(
        {name: F.when(is_holdout, 1).otherwise(F.col(name)) for name in measures}
    )


def test_spend_model_beats_median_baseline(spark, scale_dir):
    training_clause = (
        f"FROM {common_sql.CLEANED_RECORDS} WHERE partition_date < '{RECORDS_HOLDOUT}'"
    )
    [(median,)] = (
        database(scale_dir)
        .sql(f"SELECT quantile_disc(spend, 0.5) {training_clause}")
        .fetchall()
    )
    holdout_pdf = (
        modelling.learned_spend_imputation(spark, scale_dir)
        .filter("role = 'holdout'")
        .toPandas()
    )
    model_error = (
        (holdout_pdf.predicted_spend - holdout_pdf.observed_spend).abs().median()
    )
    assert model_error <= 0.6 * (median - holdout_pdf.observed_spend).abs().median()


def test_spend_model_scores_missing_and_holdout_records_without_leakage(spark, odd_dir):
    cleaned_df = clean(tables.delivery_records(spark, odd_dir))
    result_df = spend.evaluate_spend_holdout(cleaned_df, RECORDS_HOLDOUT)
    expected_sql = f"""
        SELECT * EXCLUDE (date, spend), if(spend IS NULL, 'missing', 'holdout') AS role, spend AS observed_spend
        FROM {common_sql.CLEANED_RECORDS} WHERE spend IS NULL OR partition_date >= '{RECORDS_HOLDOUT}'"""
    assert_matches_sql(
        result_df.drop("predicted_spend"), database(odd_dir), expected_sql
    )
    assert np.isfinite(result_df.toPandas().predicted_spend).all()

    is_holdout = (F.col("partition_date") >= str(RECORDS_HOLDOUT)) & F.isnotnull(
        "spend"
    )
    corrupted_result_df = spend.evaluate_spend_holdout(
        corrupt_holdout_measures(cleaned_df, is_holdout, "spend"), RECORDS_HOLDOUT
    )
    assert_same_rows(
        corrupted_result_df.drop("observed_spend"), result_df.drop("observed_spend")
    )


def test_spend_model_predicts_zero_and_negative_spend(spark):
    spend_by_ad = {"free": 0.0, "paid": 50.0, "refunded": -50.0}
    training_rows = [
        make_fact(ad_id=ad_id, spend=amount) for ad_id, amount in spend_by_ad.items()
    ] * 60
    predictions_df = spend.evaluate_spend_holdout(
        facts(
            spark,
            *training_rows,
            *(make_fact(ad_id=ad_id, spend=None) for ad_id in spend_by_ad),
        ),
        RECORDS_HOLDOUT,
    )
    assert dict(values(predictions_df, "ad_id", "predicted_spend")) == pytest.approx(
        spend_by_ad, rel=0.01
    )


def test_ctr_model_beats_global_ctr_baseline(spark, scale_dir):
    baseline_sql = f"SELECT sum(clicks) / sum(impressions) FROM delivery_history WHERE date < '{HISTORY_HOLDOUT}'"
    [(global_ctr,)] = database(scale_dir).sql(baseline_sql).fetchall()
    markets_pdf = modelling.learned_ctr_prediction(spark, scale_dir).toPandas()

    def weighted_mae(prediction):
        return np.average(
            (prediction - markets_pdf.actual_ctr).abs(), weights=markets_pdf.impressions
        )

    assert weighted_mae(markets_pdf.predicted_ctr) <= 0.85 * weighted_mae(global_ctr)


def test_ctr_model_scores_all_holdout_markets_without_leakage(spark, odd_dir):
    history_df = tables.delivery_history(spark, odd_dir)
    result_df = clicks.evaluate_ctr_holdout(history_df, HISTORY_HOLDOUT)
    expected_sql = f"""
        SELECT ad_id, country, {common_sql.sums(order="impressions clicks")},
               sum(clicks) / sum(impressions) AS actual_ctr
        FROM delivery_history WHERE date >= '{HISTORY_HOLDOUT}' GROUP BY ALL"""
    assert_matches_sql(result_df.drop("predicted_ctr"), database(odd_dir), expected_sql)
    assert result_df.toPandas().predicted_ctr.between(0, 1).all()

    corrupted_result_df = clicks.evaluate_ctr_holdout(
        corrupt_holdout_measures(
            history_df, F.col("date") >= HISTORY_HOLDOUT, "clicks", "spend"
        ),
        HISTORY_HOLDOUT,
    )
    assert_same_rows(
        corrupted_result_df.drop("clicks", "actual_ctr"),
        result_df.drop("clicks", "actual_ctr"),
    )


def test_unseen_ad_and_country_fall_back_to_global_ctr(spark):
    history_df = facts(
        spark,
        make_fact(date=day(-1), impressions=10**8, clicks=10**6),
        make_fact(ad_id="new", country="XZ"),
    )
    assert values(clicks.evaluate_ctr_holdout(history_df, day(0)), "predicted_ctr") == [
        pytest.approx(0.01, rel=0.01)
    ]


def test_forecast_beats_seasonal_naive_baseline(spark, scale_dir):
    forecast_pdf = modelling.campaign_spend_forecast(spark, scale_dir).toPandas()
    errors = (
        forecast_pdf[["forecast_spend", "last_week_spend"]]
        .sub(forecast_pdf.actual_spend, axis=0)
        .abs()
        .sum()
    )
    assert errors.forecast_spend / errors.last_week_spend < (
        0.95 if forecast_pdf.campaign_id.nunique() >= 30 else 1
    )


def test_forecast_covers_all_active_campaigns_without_leakage(spark, odd_dir):
    history_df = tables.delivery_history(spark, odd_dir)
    result_df = forecast.forecast_campaign_spend(history_df, HISTORY_HOLDOUT)
    expected_sql = f"""
        SELECT campaign_id, ahead AS date, sum(if(date = ahead, spend, 0)) AS actual_spend,
               sum(if(date = ahead - 7, spend, 0)) AS last_week_spend
        FROM (SELECT *, DATE '{HISTORY_HOLDOUT}' + unnest(range(7))::INT AS ahead FROM delivery_history)
        GROUP BY campaign_id, ahead HAVING bool_or(DATE '{HISTORY_HOLDOUT}' - date BETWEEN 1 AND 14)"""
    assert_matches_sql(
        result_df.drop("forecast_spend"), database(odd_dir), expected_sql
    )
    assert (
        result_df.toPandas().forecast_spend.between(0, np.inf, inclusive="left").all()
    )

    corrupted_history_df = corrupt_holdout_measures(
        history_df, F.col("date") >= HISTORY_HOLDOUT, "spend"
    )
    assert_same_rows(
        forecast.forecast_campaign_spend(corrupted_history_df, HISTORY_HOLDOUT).drop(
            "actual_spend"
        ),
        result_df.drop("actual_spend"),
    )


def test_forecast_captures_weekly_seasonality_and_ignores_outlier(spark):
    seasonal_rows = [
        make_fact(date=day(offset), spend=5.0 if day(offset).weekday() >= 5 else 10.0)
        for offset in range(-28, 0)
    ]
    forecast_df = forecast.forecast_campaign_spend(
        facts(spark, *seasonal_rows, make_fact(date=day(-3), spend=900.0)), day(0)
    )
    assert [
        amount for _, amount in values(forecast_df, "date", "forecast_spend")
    ] == pytest.approx([10.0] * 5 + [5.0] * 2)
