"""Check that medians match a pure-Python reference, whether or not a group fits in one task."""

import random
import statistics

import pytest
from pyspark.sql import functions as F

from funnelmill.operators.groupings import build_prefix_chains
from funnelmill.operators.imputation import (
    SPEND_LEVELS,
    fill_nulls_with_medians,
    impute_hierarchical,
)
from funnelmill.operators.order_statistics import MEDIAN, compute_lower_medians
from funnelmill.operators.selection import select_order_statistics
from funnelmill.operators.skew import SkewLimits, limits_for, estimate_group_sizes
from funnelmill.quality.estimates import leave_one_out_estimates
from funnelmill.schema import BATCH_COLUMNS
from funnelmill.session import changed_settings
from tests.support import (
    SMALL_TASK_SETTINGS,
    make_fact,
    facts,
    measure_shuffle_bytes,
    values,
)

# These limits cover no oversized groups, an oversized batch, oversized coarse groups, and oversized groups at every level.
LIMITS = [None, 250, 60, 3]


@pytest.fixture(scope="module")
def rows():
    """Return skewed facts: one ad has half the rows and another has only null spend. ``impressions`` is the row ID."""
    rng = random.Random(1)

    def make_random_fact(row_id):
        ad_id = rng.choice(
            [
                "hot",
                "hot",
                "hot",
                "silent",
                *rng.sample("abcdefghijklmnopqrstuvwxyz", 2),
            ]
        )
        spend = rng.choice(
            [
                None,
                0.0,
                -0.0,
                -4.5,
                7.0,
                rng.random(),
                rng.random() * 1e9,
                1 + rng.random() * 1e-9,
            ]
        )
        return make_fact(
            impressions=row_id,
            ad_id=ad_id,
            brand=rng.choice(["Brisk"] * 8 + ["brisk", f"rare{rng.randrange(20)}"]),
            country=rng.choice(["XA"] * 5 + ["XB", "", f"X{rng.randrange(30)}"]),
            spend=None if ad_id == "silent" else spend,
            partition_time=rng.choice(["10-00"] * 6 + ["11-00", "12-00"]),
        )

    return [make_random_fact(row_id) for row_id in range(400)]


def estimate(row, donors, scope=BATCH_COLUMNS):
    for level, keys in SPEND_LEVELS.items():
        spends = [
            donor["spend"]
            for donor in donors
            if all(donor[key] == row[key] for key in (*scope, *keys))
        ]
        if spends:
            return statistics.median_low(spends), level, len(spends)
    return None, None, None


def observed(rows):
    return [row for row in rows if row["spend"] is not None]


@pytest.mark.parametrize("scope", [BATCH_COLUMNS, ()])
@pytest.mark.parametrize("limit", LIMITS)
def test_imputed_spend_matches_reference(spark, rows, scope, limit):
    donors = observed(rows)
    expected = [
        (
            row["impressions"],
            *(
                (row["spend"], "observed", None)
                if row in donors
                else estimate(row, donors, scope)
            ),
        )
        for row in rows
    ]
    imputed_df = fill_nulls_with_medians(
        facts(spark, *rows), scope=scope, max_group_rows=limit
    )
    assert (
        values(imputed_df, "impressions", "spend", "spend_source", "donors") == expected
    )


@pytest.mark.parametrize("limit", LIMITS)
def test_leave_one_out_estimates_match_reference(spark, rows, limit):
    donors = observed(rows)
    expected = [
        (row["impressions"], *estimate(row, [d for d in donors if d is not row])[:2])
        for row in donors
    ]
    assert (
        values(
            leave_one_out_estimates(facts(spark, *rows), limit),
            "impressions",
            "estimate",
            "level",
        )
        == expected
    )


@pytest.mark.parametrize("limit", [None, 20])
def test_group_medians_match_reference(spark, rows, limit):
    spends_by_ad = {row["ad_id"]: [] for row in observed(rows)}
    for row in observed(rows):
        spends_by_ad[row["ad_id"]].append(row["spend"])
    expected = sorted(
        (ad_id, len(spends), statistics.median_low(spends))
        for ad_id, spends in spends_by_ad.items()
    )
    assert (
        values(
            compute_lower_medians(facts(spark, *rows), ["ad_id"], "spend", limit),
            "ad_id",
            "size",
            "median",
        )
        == expected
    )


def test_selection_distinguishes_nearly_equal_values(spark):
    groups = {
        "close": [1 + step * 2**-40 for step in range(101)],
        "wide": [-1e308, 5e-324, 1e308],
        None: [2.0] * 9,
    }
    pairs = [(key, value) for key, group in groups.items() for value in [*group, None]]
    positions = {
        **MEDIAN,
        "second": lambda size: F.lit(2),
        "beyond": lambda size: size + 1,
    }
    result_df = select_order_statistics(
        spark.createDataFrame(pairs, "key string, value double"),
        ["key"],
        "value",
        positions,
        8,
    )
    assert {
        row.key: (row.median, row.second, row.beyond) for row in result_df.collect()
    } == {
        key: (statistics.median_low(group), group[1], None)
        for key, group in groups.items()
    }


@pytest.mark.parametrize("broadcast_limit", ["10MB", "-1"])
def test_skewed_group_is_split_across_tasks(spark, broadcast_limit):
    is_hot = F.col("id") % 3 == 0
    skewed_key = F.when(is_hot, "hot").otherwise((F.col("id") % 500).cast("string"))
    spend = F.when(F.col("id") % 7 > 0, F.col("id") / 100)
    key_columns = {
        "ad_id": skewed_key,
        "brand": skewed_key,
        **{name: F.lit("same") for name in ("country", *BATCH_COLUMNS)},
    }
    batch_df = spark.range(30_000).withColumns({**key_columns, "spend": spend})
    with changed_settings(
        spark,
        {
            **SMALL_TASK_SETTINGS,
            "spark.sql.autoBroadcastJoinThreshold": broadcast_limit,
        },
    ):
        imputed_df = impute_hierarchical(batch_df, max_group_rows=2000).withColumn(
            "task", F.spark_partition_id()
        )
        rows_per_task = values(imputed_df.groupBy("task").count(), "count")
    assert sum(rows_per_task) == 30_000
    assert max(rows_per_task) < 7000


@pytest.mark.parametrize("limit", [100, 45])
def test_large_batch_does_not_reshuffle_small_batches(spark, rows, limit):
    large_batch = [row | {"partition_time": "09-00"} for row in rows[:120]]
    input_rows = large_batch + [
        row | {"partition_time": f"1{row['impressions'] % 7}-00"} for row in rows[120:]
    ]
    expected_spends = [
        estimate(row, observed(input_rows))[0] if row["spend"] is None else row["spend"]
        for row in input_rows
    ]
    imputed_df = impute_hierarchical(facts(spark, *input_rows), max_group_rows=limit)
    assert values(imputed_df, "impressions", "spend") == [
        pair for pair in enumerate(expected_spends) if pair[1] is not None
    ]
    assert measure_shuffle_bytes(imputed_df) < 2 * measure_shuffle_bytes(
        impute_hierarchical(facts(spark, *input_rows))
    )


def test_detects_skewed_groups(spark):
    df = spark.range(60_000).withColumn(
        "key", F.when(F.col("id") < 20_000, -1).otherwise(F.col("id") % 20)
    )
    group_sizes = estimate_group_sizes(
        df,
        {"by_key": ["key"], "by_id": ["id"]},
        SkewLimits(group_rows=5000, slice_rows=1000),
    )
    assert group_sizes.skewed == ["by_key"]
    assert group_sizes.rows.count() == 60_000
    large_groups_df = (
        group_sizes.rows.filter(group_sizes.is_large("by_key"))
        .select("key", group_sizes.slices("by_key"))
        .distinct()
    )
    assert large_groups_df.collect() == [(-1, pytest.approx(20, abs=2))]


def test_skew_limits_are_bounded_for_any_input_size(spark):
    assert limits_for(spark, 0).group_rows == 250_000
    assert limits_for(spark, 10**13) == SkewLimits(2_000_000, 2_000_000)


def test_only_nested_groupings_share_a_prefix_chain():
    groupings = {"ab": ["b", "a"], "a": ["a"], "ac": ["a", "c"]}
    assert build_prefix_chains(groupings) == [
        {"a": ["a"], "ab": ["a", "b"]},
        {"ac": ["a", "c"]},
    ]
