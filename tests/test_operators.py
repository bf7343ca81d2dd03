"""Tests that check joins, ranking, connected components and batch selection against brute-force results."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from funnelmill.operators.batches import in_batches, get_latest_days, list_batches
from funnelmill.operators.graph import find_component_roots
from funnelmill.operators.joins import null_safe_join, self_join_pairs
from funnelmill.operators.ranking import rank_by_count
from funnelmill.operators.skew import HotKeys, look_up
from funnelmill.session import changed_settings
from tests.support import assert_same_rows, make_record, records, values


def test_null_safe_join_matches_null_keys(spark):
    df = spark.createDataFrame([("a",), (None,), ("b",)], "key string")
    lookup_df = spark.createDataFrame([("a", 1), (None, 2)], "key string, found int")
    assert values(null_safe_join(df, lookup_df, ["key"], "left"), "key", "found") == [
        ("a", 1),
        ("b", None),
        (None, 2),
    ]


@pytest.mark.parametrize("hot", [0, 1, None], ids=["listed", "unlisted", "null"])
def test_lookup_join_distributes_hot_key_without_aqe_or_auto_broadcast(spark, hot):
    df = spark.range(30_000).withColumn(
        "key", F.when(F.col("id") % 3 == 0, hot).otherwise(F.col("id") % 500)
    )
    lookup_df = spark.range(0, 500, 2).selectExpr("id AS key", "-id AS found")
    with changed_settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        joined_df = look_up(df, lookup_df, ["key"], max_group_rows=2000)
        assert_same_rows(
            joined_df, df.join(lookup_df, "key", "left").select("id", "key", "found")
        )
        partition_ids = values(
            joined_df.withColumn("task", F.spark_partition_id()), "task"
        )
    assert max(map(partition_ids.count, set(partition_ids))) < 6000


def test_hot_keys_are_reusable_across_chained_lookup_joins(spark):
    df = spark.range(9000).selectExpr(
        "id", "nullif(id % 3, 0) AS hot", "id % 900 AS even"
    )
    lookups = {
        ("hot",): spark.createDataFrame(
            [(None, "none"), (1, "one")], "hot long, name string"
        ),
        ("even",): spark.range(450).selectExpr("id AS even", "-id AS negated"),
    }
    hot_keys = HotKeys.of(df, lookups, max_group_rows=500)
    joined_df = expected_df = df
    for join_keys, lookup_df in lookups.items():
        joined_df = hot_keys.look_up(joined_df, lookup_df, join_keys)
        expected_df = null_safe_join(expected_df, lookup_df, join_keys, "left")
    assert hot_keys.skewed == ["hot"]
    assert_same_rows(joined_df, expected_df)


@pytest.mark.parametrize("tile_size", [3, 256])
def test_tiled_self_join_emits_each_pair_once(spark, tile_size):
    groups = {"hot": range(25), "two": [3, 40], "alone": [1]}
    members_df = spark.createDataFrame(
        [(key, n) for key, group in groups.items() for n in group], "key string, n int"
    )
    expected = sorted(
        (key, *pair)
        for key, group in groups.items()
        for pair in itertools.combinations(group, 2)
    )
    assert (
        values(self_join_pairs(members_df, "key", "n", tile_size), "key", "a.n", "b.n")
        == expected
    )


def test_ties_share_a_rank(spark):
    counts = [("x", 5), ("x", 5), ("x", -1), ("x", 9), ("y", 0)]
    ranked_df = rank_by_count(
        spark.createDataFrame(counts, "week string, won long"), ["week"], "won"
    )
    expected = sorted(
        (week, count, 1 + sum(w == week and n > count for w, n in counts))
        for week, count in counts
    )
    assert values(ranked_df, "week", "won", "rank") == expected


def test_connected_components_with_salted_high_degree_nodes(spark):
    edges = [
        *((99, leaf) for leaf in range(1, 40)),
        *((50, leaf) for leaf in range(51, 90)),
        (39, 89),
        (95, 96),
    ]
    roots_df = find_component_roots(
        spark.createDataFrame(edges, "a long, b long"), "a", "b", max_group_rows=10
    )
    expected = dict.fromkeys([*range(2, 40), *range(50, 90), 99], 1) | {96: 95}
    assert values(roots_df, "node", "root") == sorted(expected.items())


def test_connected_components_of_chain_star_and_random_edges(spark):
    rng = random.Random(3)
    chain_edges = list(itertools.pairwise(rng.sample(range(100), 100)))
    star_edges = [(199, leaf) for leaf in range(100, 150)]
    random_edges = [
        (rng.randrange(200, 280), rng.randrange(200, 280)) for _ in range(50)
    ]
    edges = [*chain_edges, *star_edges, *random_edges, *chain_edges[:3], (300, 300)]

    component_by_node = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = component_by_node[src] | component_by_node[dst]
        component_by_node.update(dict.fromkeys(merged, merged))

    roots_df = find_component_roots(
        spark.createDataFrame(edges, "one int, other int"), "one", "other"
    )
    assert values(roots_df, "node", "root") == sorted(
        (n, min(nodes)) for n, nodes in component_by_node.items() if n != min(nodes)
    )


def test_batch_filter_matches_exact_date_time_pairs(spark):
    all_batches = list(
        itertools.product(
            ["2026-03-01", "2026-03-02", "2026-03-03"], ["10-00", "11-00"]
        )
    )
    input_df = records(
        spark,
        *(
            make_record(partition_date=date, partition_time=time)
            for date, time in all_batches
        ),
    )
    selected_batches = [all_batches[0], all_batches[3]]
    assert (
        list_batches(input_df.filter(in_batches(selected_batches))) == selected_batches
    )
    assert list_batches(input_df.filter(in_batches([]))) == []
    assert get_latest_days(input_df, 2) == ["2026-03-02", "2026-03-03"]
