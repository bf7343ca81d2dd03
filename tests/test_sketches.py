"""Check that approximate reports stay within their error bounds of the exact results."""

import bisect
import math
import random

import pytest

from funnelmill.operators.imputation import SPEND_LEVELS
from funnelmill.plans import common_sql, reporting
from funnelmill.reports.sketches import PRICE_QUANTILES
from tests.odd_tables import write_tables
from tests.support import database, day, make_fact, make_record


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write synthetic tables with groups large enough to force the sketches to discard values."""
    rng = random.Random(5)
    record_rows = [
        make_record(spend=str(rng.lognormvariate(0, 2)), country=rng.choice("AAAB"))
        for _ in range(120_000)
    ]
    history_rows = [
        make_fact(
            ad_id=str(int(rng.paretovariate(0.5))),
            zipcode=str(rng.randrange(40_000)),
            date=day(rng.randrange(21)),
            spend=rng.gauss(5, 9),
        )
        for _ in range(60_000)
    ]
    return write_tables(
        tmp_path_factory.mktemp("crowded"),
        {"delivery_records": record_rows, "delivery_history": history_rows},
    )


@pytest.fixture(params=["sample_dir", "odd_dir", "crowded_dir"])
def any_dir(request):
    return request.getfixturevalue(request.param)


def test_spend_medians_are_within_rank_error_bound(spark, any_dir):
    spends_by_group = {}
    for level, keys in SPEND_LEVELS.items():
        select_list = ", ".join(
            key if key in keys else "NULL" for key in ("ad_id", "brand", "country")
        )
        groups_sql = f"SELECT {select_list}, list(spend) FROM {common_sql.CLEANED_RECORDS} WHERE spend IS NOT NULL GROUP BY ALL"
        spends_by_group |= {
            (level, *row[:3]): sorted(row[3])
            for row in database(any_dir).sql(groups_sql).fetchall()
        }

    estimates = reporting.approx_spend_medians(spark, any_dir).collect()
    assert len(estimates) == len(spends_by_group)
    for *key, donor_count, median in estimates:
        spends = spends_by_group[tuple(key)]
        rank_tolerance = (
            0 if donor_count <= 1000 else 1 + math.ceil(donor_count / 10_000)
        )
        min_rank = bisect.bisect_left(spends, median) + 1
        max_rank = bisect.bisect_right(spends, median)
        assert donor_count == len(spends)
        assert min_rank <= max_rank
        assert (
            min_rank - rank_tolerance
            <= math.ceil(donor_count / 2)
            <= max_rank + rank_tolerance
        )


def test_cost_quantiles_are_within_rank_error_bound(spark, any_dir):
    prices_by_group = {}
    for metric, price_expr in {
        "cpc": "spend / clicks",
        "cpm": "spend / impressions * 1000",
    }.items():
        groups_sql = f"SELECT country, list({price_expr}) FROM delivery_history GROUP BY ROLLUP (country)"
        prices_by_group |= {
            (country, metric): sorted(prices)
            for country, prices in database(any_dir).sql(groups_sql).fetchall()
        }

    estimates = reporting.approx_cost_quantiles(spark, any_dir).collect()
    assert len(estimates) == len(prices_by_group)
    for row in estimates:
        prices = prices_by_group[row.country, row.metric]
        size = len(prices)
        rank_tolerance = 1 + math.ceil(len(prices) / 1000)
        assert row.fact_rows == size
        for name, quantile in PRICE_QUANTILES.items():
            rank = math.ceil(quantile * size)
            assert (
                prices[max(rank - rank_tolerance, 1) - 1]
                <= row[name]
                <= prices[min(rank + rank_tolerance, size) - 1]
            )


def test_brand_coverage_distinct_counts_are_within_tolerance(spark, any_dir):
    counts_sql = f"""
        SELECT brand, date_trunc('week', date)::DATE AS week_start, count(*),
               count(DISTINCT ({common_sql.GEO_COLUMNS})), count(DISTINCT ({common_sql.GEO_COLUMNS}, ad_id))
        FROM delivery_history WHERE date IS NOT NULL GROUP BY brand, ROLLUP (week_start)"""
    exact_counts = {
        row[:2]: row[2:] for row in database(any_dir).sql(counts_sql).fetchall()
    }

    estimates = reporting.approx_brand_coverage(spark, any_dir).collect()
    assert {row[:2]: row.fact_rows for row in estimates} == {
        key: counts[0] for key, counts in exact_counts.items()
    }
    for row in estimates:
        assert (row.places, row.placements) == pytest.approx(
            exact_counts[row[:2]][1:], rel=0.05, abs=2
        )


def test_heavy_ad_markets_match_exact_heavy_hitters(spark, any_dir):
    impressions_sql = (
        "SELECT (ad_id, country), sum(impressions) FROM delivery_history GROUP BY ALL"
    )
    impressions_by_market = dict(database(any_dir).sql(impressions_sql).fetchall())
    total = sum(impressions_by_market.values())
    heavy_hitters = [
        (*market, impressions, total)
        for market, impressions in impressions_by_market.items()
        if impressions >= 0.0015 * total
    ]
    assert sorted(
        reporting.approx_heavy_ad_markets(spark, any_dir).collect()
    ) == sorted(heavy_hitters)
