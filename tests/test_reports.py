"""Tests for report parameters and edge cases."""

import pytest

from funnelmill.reports import campaigns, creatives, geography, trends
from tests.support import day, make_fact, facts, values


@pytest.mark.parametrize(
    ("allowed", "expected"),
    [
        ({}, ["1", "2", "3"]),
        ({"country": "XA"}, ["1", "2"]),
        ({"country": ["XA", "XB"], "city": ["Hill"]}, ["2", "3"]),
        ({"state": "North", "zipcode": {"1", "3"}}, ["1", "3"]),
        ({"country": "xa"}, []),
        ({"city": []}, []),
    ],
)
def test_filter_geo_requires_all_filters_to_match(spark, allowed, expected):
    df = facts(
        spark,
        make_fact(zipcode="1"),
        make_fact(zipcode="2", city="Hill"),
        make_fact(zipcode="3", city="Hill", country="XB"),
    )
    assert values(geography.filter_geo(df, **allowed), "zipcode") == expected


def test_rank_regions_supports_custom_level_and_metric(spark):
    spend_by_country = {"XA": 1.0, "XB": 9.0, "XC": 9.0, "Unknown": 99.0}
    df = facts(
        spark,
        *(
            make_fact(country=country, spend=spend)
            for country, spend in spend_by_country.items()
        )
    )
    ranked_df = geography.rank_regions(
        df, level="country", metric="cpc", k=1, min_impressions=1000
    )
    assert values(ranked_df, "side", "country") == [("high", "XB"), ("low", "XA")]


def test_top_creatives_supports_ascending_order(spark):
    df = facts(
        spark,
        make_fact(ad_id="10", spend=1.0),
        make_fact(ad_id="9", spend=1.0),
        make_fact(ad_id="1", spend=2.0),
    )
    assert values(
        creatives.top_creatives(df, "cpc", k=2, ascending=True), "rank", "ad_id"
    ) == [(1, "10"), (2, "9")]


def test_rolling_kpis_fill_date_gaps_and_are_exactly_zero_for_empty_windows(spark):
    df = facts(
        spark,
        make_fact(spend=0.1),
        make_fact(date=day(1), spend=0.2),
        make_fact(date=day(4), spend=1.0),
        make_fact(date=None),
    )
    series = values(trends.rolling_campaign_kpis(df, days=2), "date", "spend_2d")
    assert series == [
        (day(0), 0.1),
        (day(1), 0.1 + 0.2),
        (day(2), 0.2),
        (day(3), 0.0),
        (day(4), 1.0),
    ]


def test_anomalies_require_large_deviation_and_sufficient_history(spark):
    spends = [10.0, 11.0, 9.0, 10.0, 12.0, 8.0, 500.0, 15.0, 15.01, 0.0]
    df = facts(
        spark,
        *(
            make_fact(date=day(offset), spend=spend)
            for offset, spend in enumerate(spends)
        )
    )
    assert values(trends.daily_spend_anomalies(df), "date", "direction") == [
        (day(8), "high"),
        (day(9), "low"),
    ]


def test_unknown_campaign_spend_is_allocated_to_same_day_campaigns_first(spark):
    df = facts(
        spark,
        make_fact(campaign_id="same day", impressions=100, spend=0.0),
        make_fact(campaign_id="other day", impressions=300, spend=0.0, date=day(1)),
        make_fact(campaign_id="unknown_campaign", spend=10.0),
        make_fact(campaign_id=" ", spend=4.0, date=None),
        make_fact(campaign_id="", spend=7.0, ad_id="never named"),
    )
    allocations = values(
        campaigns.allocate_unknown_campaign_spend(df), "campaign_id", "total_spend"
    )
    assert dict(allocations) == pytest.approx(
        {"same day": 11.0, "other day": 3.0, "unknown_campaign": 7.0}
    )
