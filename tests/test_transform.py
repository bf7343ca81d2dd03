"""Tests for the rules that transform feed records into fact rows."""

import pytest
from pyspark.sql import functions as F

from funnelmill.operators.cleaning import clean, rejection_reason
from funnelmill.operators.imputation import fill_nulls_with_medians, impute_hierarchical
from funnelmill.operators.transform import process
from funnelmill.quality.records import find_rejected_records
from funnelmill.schema import FACTS_SCHEMA, PLACEHOLDERS
from funnelmill.sources import tables
from tests.support import assert_same_rows, day, make_record, records, values


def test_computes_rate_metrics_for_complete_record(spark):
    result_df = process(
        records(
            spark,
            make_record(impressions=10_000, clicks=350, spend="275.50", conversions=20),
        )
    )
    assert result_df.dtypes == [
        (field.name, field.dataType.simpleString()) for field in FACTS_SCHEMA
    ]
    assert values(result_df, "spend", "ctr", "cpc", "cpm", "conversion_rate") == [
        (275.5, 0.035, 0.79, 27.55, 0.0571)
    ]


def test_rejects_null_non_positive_and_broken_funnel_counters(spark):
    expected_reasons = {
        (500, 500, 500): None,
        (2**40, 20, -1): None,
        (None, 0, 1): "null_counter",
        (100, None, 1): "null_counter",
        (100, 101, None): "null_counter",
        (100, 0, 0): "not_positive",
        (-1, 5, 0): "not_positive",
        (100, 101, 1): "broken_funnel",
        (100, 10, 11): "broken_funnel",
    }
    records_df = records(
        spark,
        *(
            make_record(impressions=i, clicks=c, conversions=v)
            for i, c, v in expected_reasons
        ),
    )
    result_rows = records_df.select(
        "impressions", "clicks", "conversions", rejection_reason()
    ).collect()
    assert {row[:3]: row[3] for row in result_rows} == expected_reasons
    assert values(clean(records_df), "impressions") == [500, 2**40]


def test_fills_null_dimensions_with_placeholders_and_preserves_blanks(spark):
    records_df = records(
        spark,
        make_record(**dict.fromkeys(PLACEHOLDERS)),
        make_record(**dict.fromkeys(PLACEHOLDERS, "")),
    )
    assert values(clean(records_df), *PLACEHOLDERS) == [
        ("",) * 7,
        (
            "unknown_campaign",
            "unknown_ad",
            "Unknown",
            "Unknown",
            "Unknown",
            "Unknown",
            "000000",
        ),
    ]


@pytest.mark.parametrize(
    ("default_date", "expected"), [(None, day(0)), (day(30), day(30))]
)
def test_default_date_applies_only_to_null_dates(spark, default_date, expected):
    records_df = records(
        spark,
        make_record(ad_id="null", date=None),
        make_record(ad_id="unreadable", date="soon"),
    )
    assert values(clean(records_df, default_date), "ad_id", "date") == [
        ("null", expected),
        ("unreadable", None),
    ]


def test_imputes_spend_from_first_level_with_donors(spark):
    donors = [
        make_record(ad_id="1", country="XA", spend="100"),
        make_record(ad_id="1", country="XA", spend="300"),
        make_record(ad_id="1", country="XB", spend="201"),
        make_record(ad_id="2", country="XA", spend="400"),
        make_record(ad_id="2", country="XB", spend="250"),
        make_record(ad_id=None, brand=None, country=None, spend="120"),
        make_record(ad_id="4", brand="Calm", clicks=0, conversions=0, spend="150"),
    ]
    missing_spend_records = [
        make_record(
            campaign_id="same ad and country", ad_id="1", country="XA", spend=None
        ),
        make_record(campaign_id="same ad", ad_id="1", country="XC", spend="n/a"),
        make_record(
            campaign_id="same brand and country", ad_id="3", country="XA", spend=""
        ),
        make_record(campaign_id="same brand", ad_id="3", country="XC", spend=None),
        make_record(
            campaign_id="placeholders",
            ad_id="unknown_ad",
            brand=None,
            country=None,
            spend=None,
        ),
        make_record(
            campaign_id="only a rejected donor", ad_id="4", brand="Calm", spend=None
        ),
        make_record(
            campaign_id="another batch",
            ad_id="1",
            country="XA",
            spend=None,
            partition_time="11-00",
        ),
    ]
    imputed_df = fill_nulls_with_medians(
        clean(records(spark, *donors, *missing_spend_records))
    ).filter("campaign_id != 'c1'")
    assert {
        row.campaign_id: (row.spend, row.spend_source, row.donors)
        for row in imputed_df.collect()
    } == {
        "same ad and country": (100.0, "ad_country", 2),
        "same ad": (201.0, "ad", 3),
        "same brand and country": (300.0, "brand_country", 3),
        "same brand": (250.0, "brand", 5),
        "placeholders": (120.0, "ad_country", 1),
        "only a rejected donor": (None, None, None),
        "another batch": (None, None, None),
    }


def test_imputation_supports_custom_column_and_levels(spark):
    df = spark.createDataFrame(
        [("a", 1.0), ("a", 9.0), ("a", None), ("b", None)], "shop string, price double"
    )
    imputed_df = impute_hierarchical(df, "price", {"by_shop": ["shop"]}, scope=())
    assert values(imputed_df, *imputed_df.columns) == [
        ("a", 1.0),
        ("a", 1.0),
        ("a", 9.0),
    ]


def test_processing_batches_together_matches_processing_separately(spark, odd_dir):
    records_df = tables.delivery_records(spark, odd_dir)
    is_on_the_hour = F.col("partition_time").endswith("00")
    assert_same_rows(
        process(records_df),
        process(records_df.filter(is_on_the_hour)).union(
            process(records_df.filter(~is_on_the_hour))
        ),
    )


def test_every_record_is_either_loaded_or_quarantined(spark, odd_dir):
    records_df = tables.delivery_records(spark, odd_dir)
    assert (
        process(records_df).count() + find_rejected_records(records_df).count()
        == records_df.count()
    )
