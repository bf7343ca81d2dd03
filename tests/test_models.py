"""Tests that check fitted models against brute-force results and synthetic data with known ground truth."""

import itertools
import math
import random

import numpy as np
import pytest

from funnelmill.models import budget, conversions, root_causes, segments, shifts
from funnelmill.plans import common_sql, modelling
from tests.support import assert_matches_sql, database, day, make_fact, facts, values


def log_beta(a, b):
    return math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)


def test_fitted_prior_maximizes_likelihood(spark, data_dir):
    result_df = modelling.smoothed_conversion_rates(spark, data_dir)
    totals_sql = f"SELECT ad_id, country, {common_sql.sums(order='clicks conversions')} FROM delivery_history GROUP BY ALL"
    expected_sql = f"FROM ({totals_sql}) WHERE conversions BETWEEN 0 AND clicks"
    assert_matches_sql(
        result_df.select("ad_id", "country", "clicks", "conversions"),
        database(data_dir),
        expected_sql,
    )

    rates_pdf = result_df.toPandas()
    ((alpha, beta),) = set(zip(rates_pdf.alpha, rates_pdf.beta, strict=True))
    outcomes = list(
        zip(
            rates_pdf.conversions, rates_pdf.clicks - rates_pdf.conversions, strict=True
        )
    )

    def log_likelihood(a, b):
        return math.fsum(
            log_beta(successes + a, failures + b) - log_beta(a, b)
            for successes, failures in outcomes
        )

    perturbations = itertools.product((0.996, 1, 1.004), repeat=2)
    assert max(
        perturbations,
        key=lambda factors: log_likelihood(alpha * factors[0], beta * factors[1]),
    ) == (1, 1)
    assert np.allclose(
        rates_pdf.smoothed_rate,
        (rates_pdf.conversions + alpha) / (rates_pdf.clicks + alpha + beta),
    )


@pytest.mark.parametrize(
    ("won", "expected"), [(0, (0.01, 1e6)), (50, (1e6, 0.01)), (10, (250_000, 1e6))]
)
def test_prior_stays_within_bounds_when_all_rates_are_equal(spark, won, expected):
    counts_df = spark.createDataFrame([(50, won)] * 20, "tried long, won long")
    assert conversions.fit_beta_binomial(counts_df, "tried", "won") == pytest.approx(
        expected, rel=0.005
    )


def compute_clustering_metrics(cities_pdf):
    """Return the within-cluster share of total variance and the share of cities assigned to their nearest centroid."""
    features = cities_pdf[list(segments.FEATURES)]
    points = ((features - features.mean()) / features.std(ddof=0)).to_numpy()
    labels = cities_pdf.segment.to_numpy() - 1
    centroids = np.array(
        [points[labels == segment].mean(axis=0) for segment in range(labels.max() + 1)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    return (
        distances[np.arange(len(labels)), labels].sum() / (points**2).sum(),
        (distances.argmin(axis=1) == labels).mean(),
    )


def test_segments_are_compact_and_numbered_by_ctr(spark, data_dir):
    result_df = modelling.city_performance_segments(spark, data_dir)
    known_city_filter = " AND ".join(map(common_sql.known, segments.CITY_KEYS))
    expected_sql = f"""
        SELECT * EXCLUDE (cpc) FROM (
            SELECT country, state, city, {common_sql.rates()}
            FROM delivery_history WHERE {known_city_filter} GROUP BY ALL HAVING sum(clicks) >= 100)"""
    assert_matches_sql(result_df.drop("segment"), database(data_dir), expected_sql)

    cities_pdf = result_df.toPandas()
    within_variance_ratio, nearest_centroid_ratio = compute_clustering_metrics(
        cities_pdf
    )
    assert list(cities_pdf.groupby("segment").ctr.mean().sort_values().index) == [
        1,
        2,
        3,
        4,
    ]
    assert within_variance_ratio <= 0.55
    assert nearest_centroid_ratio >= 0.98


@pytest.mark.parametrize(
    ("clicks", "expected"),
    [([100], [1]), ([100] * 3, [1] * 3), ([300, 100, 300], [2, 1, 2])],
)
def test_segment_count_does_not_exceed_distinct_feature_vectors(
    spark, clicks, expected
):
    history_df = facts(
        spark, *(make_fact(city=str(i), clicks=count) for i, count in enumerate(clicks))
    )
    assert [
        segment
        for _, segment in values(segments.cluster_cities(history_df), "city", "segment")
    ] == expected


def test_budget_allocation_matches_grid_search_optimum(spark):
    curves = [(0.5, 100.0, 10.0), (0.8, 50.0, 4.0), (0.35, 150.0, 30.0)]
    schema = "campaign_id string, elasticity double, current_spend double, expected_conversions double"
    curves_df = spark.createDataFrame(
        [*(("three", *curve) for curve in curves), ("single", 0.6, 7.0, 1.0)], schema
    )
    planned_spend = dict(
        values(
            budget.split_budgets(curves_df, max_change=2.0),
            "current_spend",
            "planned_spend",
        )
    )

    def predict_conversions(spends):
        return sum(
            base_conv * (spend / base_spend) ** elasticity
            for (elasticity, base_spend, base_conv), spend in zip(
                curves, spends, strict=True
            )
        )

    grid = [
        (a, b, 300 - a - b)
        for a in range(50, 201)
        for b in range(25, 101)
        if a + b <= 225
    ]
    allocation = [planned_spend[base_spend] for _, base_spend, _ in curves]
    assert sum(allocation) == pytest.approx(300)
    assert predict_conversions(allocation) == pytest.approx(
        max(map(predict_conversions, grid)), rel=1e-4
    )
    assert planned_spend[7.0] == pytest.approx(7.0)


def test_plan_recovers_response_curves_and_reallocates_spend_to_better_ad(spark):
    curves = {"saturated": (0.35, 200), "growing": (0.9, 100)}
    history_rows = [
        make_fact(
            ad_id=ad,
            date=day(n),
            spend=10.0 * n,
            conversions=round(efficiency * (10 * n) ** elasticity),
        )
        for ad, (elasticity, efficiency) in curves.items()
        for n in range(1, 15)
    ]
    plan = {
        row.ad_id: row
        for row in budget.plan_budgets(
            facts(spark, *history_rows), as_of=day(14)
        ).collect()
    }
    assert {ad: row.elasticity for ad, row in plan.items()} == {
        "saturated": 0.35,
        "growing": 0.9,
    }
    assert plan["growing"].planned_spend > plan["growing"].current_spend
    actual_conversions = sum(
        row["conversions"] for row in history_rows if row["ad_id"] == "growing"
    )
    assert plan["growing"].expected_conversions == pytest.approx(
        actual_conversions, rel=0.01
    )


def test_plan_preserves_campaign_budgets_and_never_reduces_conversions(spark, data_dir):
    plan_pdf = modelling.creative_budget_plan(spark, data_dir).toPandas()
    campaigns_pdf = plan_pdf.groupby("campaign_id").sum(numeric_only=True)
    fitted_pdf = plan_pdf.dropna()
    unfitted_pdf = plan_pdf[plan_pdf.elasticity.isna()]
    assert (
        (fitted_pdf.planned_spend / fitted_pdf.current_spend)
        .between(0.5 - 1e-9, 2 + 1e-9)
        .all()
    )
    assert (unfitted_pdf.planned_spend == unfitted_pdf.current_spend).all()
    spend_sql = f"""
        SELECT campaign_id, sum(spend) FROM delivery_history
        WHERE (SELECT max(partition_date)::DATE FROM delivery_history) - date BETWEEN 0 AND 13
        AND {common_sql.KNOWN_CAMPAIGN} GROUP BY ALL"""
    assert campaigns_pdf.planned_spend.to_dict() == pytest.approx(
        dict(database(data_dir).sql(spend_sql).fetchall())
    )
    assert np.allclose(campaigns_pdf.planned_spend, campaigns_pdf.current_spend)
    assert (
        campaigns_pdf.planned_conversions
        >= campaigns_pdf.expected_conversions * (1 - 1e-6)
    ).all()
    assert (
        campaigns_pdf.planned_conversions.sum()
        > campaigns_pdf.expected_conversions.sum()
    )


def test_plan_ignores_future_dated_rows(spark):
    history_rows = [
        make_fact(ad_id=ad, date=day(-n))
        for ad in ("a", "b", "unknown_ad")
        for n in range(20)
    ]
    plan_df = budget.plan_budgets(
        facts(spark, *history_rows, make_fact(ad_id="early", date=day(32)))
    )
    assert dict(values(plan_df, "ad_id", "planned_spend")) == pytest.approx(
        {"a": 70, "b": 70, "unknown_ad": 70}
    )


def get_ctr_shift_causes(spark, clicks_on_last_day):
    history_df = facts(
        spark,
        *(
            make_fact(
                date=day(n),
                ad_id=ad,
                country=country,
                clicks=clicks_on_last_day(ad, country) if n == 9 else 10,
            )
            for n, ad, country in itertools.product(
                range(10), "abcdefghijkl", ["XA", "XB", "XC", "XD"]
            )
        ),
    )
    causes_df = root_causes.explain_shifts(
        history_df, shifts.find_shifts(history_df, rates=["ctr"])
    )
    return values(causes_df, "date", "rank", "ad_id", "country", "explained_share")


def test_injected_root_causes_are_ranked_by_explained_share(spark):
    injected_clicks = {("a", "XA"): 80, ("b", "XC"): 40}
    assert get_ctr_shift_causes(spark, lambda *key: injected_clicks.get(key, 10)) == [
        (day(9), 1, "a", "XA", pytest.approx(0.7)),
        (day(9), 2, "b", "XC", pytest.approx(0.3)),
        (day(9), None, None, None, pytest.approx(0.0)),
    ]


def test_shift_across_many_small_ads_is_attributed_to_their_country(spark):
    causes = get_ctr_shift_causes(
        spark, lambda _, country: 2 if country == "XB" else 10
    )
    assert causes[0] == (day(9), 1, None, "XB", pytest.approx(1.0))


def test_uniform_shift_has_no_root_cause(spark):
    assert get_ctr_shift_causes(spark, lambda *_: 20) == [
        (day(9), None, None, None, pytest.approx(1.0))
    ]


def make_noisy_history(spark, transform_row=lambda row: row):
    """Build four weeks of facts with weekly seasonality, random noise and one day at a fifth of the usual row count."""
    rng = random.Random(5)
    rows = [
        make_fact(
            date=day(-n),
            ad_id=f"a{rng.randrange(40)}",
            zipcode=f"z{rng.randrange(8)}",
            clicks=rng.randrange(5, 15) + 3 * (n % 7 == 0),
            spend=rng.uniform(3, 7),
            conversions=rng.randrange(3),
        )
        for n in range(28)
        for _ in range(20 if n == 10 else 100)
    ]
    return facts(spark, *map(transform_row, rows), make_fact(date=day(1), clicks=900))


def test_find_shifts_ignores_noise_and_incomplete_days(spark):
    assert shifts.find_shifts(make_noisy_history(spark)) == []


def test_find_shifts_flags_low_volume_day_but_not_return_to_baseline(spark):
    history_df = make_noisy_history(
        spark,
        lambda row: row
        | {"clicks": row["clicks"] * (10 if row["date"] == day(-10) else 1)},
    )
    assert [shift.date for shift in shifts.find_shifts(history_df, ["ctr"])] == [
        day(-10)
    ]


def test_spend_spike_is_attributed_to_affected_zipcode(spark):
    def inject_spend_spike(row):
        return row | {
            "spend": row["spend"]
            * (10 if (row["date"], row["zipcode"]) == (day(-5), "z3") else 1)
        }

    history_df = make_noisy_history(spark, inject_spend_spike)
    causes_df = root_causes.explain_shifts(
        history_df, shifts.find_shifts(history_df)
    ).filter("rank IS NOT NULL")
    expected = [(rate, day(-5), "z3", None) for rate in ("cpc", "cpm")]
    assert values(causes_df, "rate", "date", "zipcode", "ad_id") == expected


def test_explained_shares_sum_to_one_per_rate(spark, data_dir):
    causes_pdf = modelling.kpi_shift_root_causes(spark, data_dir, day(-5)).toPandas()
    assert causes_pdf.groupby("rate").explained_share.sum().tolist() == pytest.approx(
        [1.0] * 4
    )


def test_monitored_incidents_include_all_large_deviations_and_no_normal_days(
    spark, data_root
):
    deviations_sql = """
        WITH days AS (
            SELECT date, sum(clicks) / sum(impressions) AS ctr
            FROM monitored_history GROUP BY date HAVING count(*) > 99)
        SELECT date, abs(ln(ctr / median(ctr) OVER ())) FROM days WHERE date IS NOT NULL"""
    deviations = dict(database(f"{data_root}/sf0.1").sql(deviations_sql).fetchall())
    incident_dates = set(
        values(
            modelling.monitored_incidents(spark, f"{data_root}/sf0.1").filter(
                "rate = 'ctr'"
            ),
            "date",
        )
    )
    assert (
        {date for date in deviations if deviations[date] > 0.4}
        <= incident_dates
        <= {date for date in deviations if deviations[date] > 0.15}
    )
    assert incident_dates
