"""Tests for physical plan properties that affect scalability: shuffles, skew joins, pushdown and pruning."""

import re

import pytest
from pyspark.sql import functions as F

from funnelmill.jobs.maintenance import compact_by_day
from funnelmill.models.effects import Effects
from funnelmill.operators.imputation import (
    impute_hierarchical,
    resolve_imputation_levels,
)
from funnelmill.plans import reporting, steps
from funnelmill.session import changed_settings
from tests.support import (
    SMALL_TASK_SETTINGS,
    day,
    make_fact,
    fact_rows,
    facts,
    get_physical_plan,
)


def count_shuffles(df):
    return len(re.findall(r"^\(\d+\) Exchange", get_physical_plan(df), re.MULTILINE))


def get_scan_detail(df, name):
    return re.search(f"^{name}: (.*)", get_physical_plan(df), re.MULTILINE)[1]


@pytest.mark.parametrize(
    "query",
    [
        reporting.campaign_summary,
        reporting.daily_performance,
        reporting.campaign_performance,
        reporting.creative_performance,
        steps.process,
    ],
)
def test_query_uses_one_shuffle(spark, sample_dir, query):
    assert count_shuffles(query(spark, sample_dir)) == 1


def test_cleaning_needs_no_shuffle(spark, sample_dir):
    assert count_shuffles(steps.clean(spark, sample_dir)) == 0


def test_imputing_large_skewed_batches_uses_two_shuffles(spark, sample_dir):
    assert (
        count_shuffles(
            impute_hierarchical(steps.clean(spark, sample_dir), max_group_rows=20)
        )
        == 2
    )


def test_donor_lookup_uses_skew_join_for_hot_key(spark):
    df = spark.range(60_000).withColumn(
        "ad_id", F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 500)
    )
    shuffle_join_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with changed_settings(spark, {**SMALL_TASK_SETTINGS, **shuffle_join_settings}):
        matched_df = resolve_imputation_levels(
            df, F.col("id") < 1000, {"ad": ["ad_id"]}, scope=()
        )
        assert matched_df.toArrow().num_rows == 59_000
        assert "SortMergeJoin(skew=true)" in get_physical_plan(matched_df)


def test_scoring_followed_by_aggregation_uses_skew_join_for_hot_key(spark):
    df = spark.range(60_000).withColumn(
        "ad_id", F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 500)
    )
    model = Effects(
        tables=(spark.range(500).selectExpr("id AS ad_id", "1.0D AS effect"),)
    )
    shuffle_join_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with changed_settings(spark, {**SMALL_TASK_SETTINGS, **shuffle_join_settings}):
        totals_df = (
            model.score(df).groupBy("ad_id").agg(F.sum(F.col("id") * F.col("score")))
        )
        assert totals_df.toArrow().num_rows == 500
        assert "SortMergeJoin(skew=true)" in get_physical_plan(totals_df)


def test_report_prunes_unused_columns(spark, sample_dir):
    columns = re.findall(
        r"(\w+):",
        get_scan_detail(reporting.campaign_summary(spark, sample_dir), "ReadSchema"),
    )
    assert columns == ["campaign_id", "impressions", "clicks", "spend", "conversions"]


def test_geo_and_counter_filters_are_pushed_down(spark, sample_dir):
    assert "In(country" in get_scan_detail(
        reporting.geo_filtered_daily_performance(spark, sample_dir), "PushedFilters"
    )
    assert "GreaterThan(clicks,0)" in get_scan_detail(
        steps.process(spark, sample_dir), "PushedFilters"
    )


def test_top_k_applies_partial_limit_before_shuffle(spark, sample_dir):
    assert re.search(
        r"row_number\(\), 3, Partial",
        get_physical_plan(reporting.top_creatives(spark, sample_dir)),
    )


def test_batch_and_date_filters_prune_partitions(spark, table, tmp_path):
    table.append(fact_rows(spark, make_fact()))
    compacted_df = compact_by_day(facts(spark, make_fact()), f"{tmp_path}/by_day")
    assert "10-00" in get_scan_detail(
        table.read_batches([("2026-03-02", "10-00")]), "PartitionFilters"
    )
    assert "2026-03-02" in get_scan_detail(
        compacted_df.filter(F.col("date") == day(0)), "PartitionFilters"
    )
