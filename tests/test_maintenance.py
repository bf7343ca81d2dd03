"""Tests for fact table deduplication, compaction and repair, and for incremental daily report merges."""

from funnelmill.jobs import maintenance
from funnelmill.quality import repairs
from funnelmill.reports.performance import daily_performance
from funnelmill.sources import parquet, tables
from tests.support import (
    assert_same_rows,
    crashing,
    list_data_files,
    day,
    make_fact,
    fact_rows,
    facts,
    simulate_partition_loss,
    values,
)


def test_undo_replays_removes_replayed_rows_and_keeps_source_duplicates(spark, table):
    single_load_df = fact_rows(
        spark,
        make_fact(partition_time="11-00"),
        *[make_fact(ad_id="a2", partition_time="11-00")] * 2,
    )
    replayed_df = fact_rows(spark, make_fact(), make_fact(), make_fact(date=None))
    table.append(single_load_df)
    untouched_files = list_data_files(table.path)
    table.append(replayed_df.union(replayed_df).union(replayed_df))
    table.declare()

    report = maintenance.undo_replays(table)
    assert values(report, "partition_time", "loads", "rows_before", "rows_after") == [
        ("10-00", 3, 9, 3),
        ("11-00", 1, 3, 3),
    ]
    assert_same_rows(table.read_by_name(), single_load_df.union(replayed_df))
    assert untouched_files < list_data_files(table.path)
    assert values(maintenance.undo_replays(table), "loads") == [1, 1]


def test_undo_replays_recovers_from_crash_between_partition_delete_and_move(
    spark, table, tmp_path
):
    single_load_df = fact_rows(spark, make_fact(), make_fact(ad_id="a2"))
    table.append(single_load_df.union(single_load_df))
    with crashing(parquet, "replace_partitions"):
        maintenance.undo_replays(table)
    simulate_partition_loss(tmp_path / "processed")
    maintenance.undo_replays(table)
    assert_same_rows(table.read_by_name(), single_load_df)


def test_compaction_drops_days_no_longer_in_source(spark, tmp_path):
    maintenance.compact_by_day(
        facts(spark, make_fact(), make_fact(date=day(1)), make_fact(date=None)),
        str(tmp_path),
    )
    assert (
        values(
            maintenance.compact_by_day(
                facts(spark, make_fact(), make_fact()), str(tmp_path)
            ),
            "date",
        )
        == [day(0)] * 2
    )


def test_deduplication_keeps_large_number_of_source_duplicates(spark):
    replayed_df = facts(spark, *([make_fact()] * 25_001 + [make_fact(ad_id="a2")]) * 2)
    deduplicated_df = repairs.deduplicate_replayed_batches(
        replayed_df, repairs.batch_loads(replayed_df)
    )
    assert values(deduplicated_df.groupBy("ad_id").count(), "ad_id", "count") == [
        ("a1", 25_001),
        ("a2", 1),
    ]


def test_compaction_is_idempotent_and_writes_one_file_per_day(spark, odd_dir, tmp_path):
    history_df = tables.delivery_history(spark, odd_dir)
    maintenance.compact_by_day(history_df, str(tmp_path))
    assert_same_rows(maintenance.compact_by_day(history_df, str(tmp_path)), history_df)
    assert (
        len(list_data_files(tmp_path)) == history_df.select("date").distinct().count()
    )


def test_compaction_respects_max_rows_per_file(spark, tmp_path):
    maintenance.compact_by_day(
        facts(spark, *[make_fact()] * 10), str(tmp_path), max_rows_per_file=4
    )
    assert len(list_data_files(tmp_path)) == 3


def test_merge_applies_each_arrival_date_once_in_any_order(spark, tmp_path):
    rows_by_arrival_date = {
        arrival_date: [
            make_fact(date=event_date, partition_date=arrival_date)
            for event_date in (day(0), day(-i * 10), None)
        ]
        for i, arrival_date in enumerate(["2026-03-02", "2026-03-03", "2026-03-04"])
    }
    first, second, third = rows_by_arrival_date.values()
    for rows in (first, third, third, first + second):
        report = maintenance.DailyReport(spark, str(tmp_path / "daily"))
        report.merge(facts(spark, *rows))
    assert report.merged_days() == list(rows_by_arrival_date)
    assert_same_rows(
        report.read().drop("last_arrival"),
        daily_performance(facts(spark, *first, *second, *third)),
    )


def test_merge_can_be_retried_after_crash_during_partition_overwrite(spark, tmp_path):
    report = maintenance.DailyReport(spark, str(tmp_path))
    next_day_df = facts(spark, make_fact(partition_date="2026-03-03"))
    report.merge(facts(spark, make_fact(), make_fact(campaign_id="c2")))
    report.merge(next_day_df)
    simulate_partition_loss(tmp_path)
    report.merge(next_day_df)
    assert values(report.read(), "campaign_id", "daily_spend") == [
        ("c1", 10.0),
        ("c2", 5.0),
    ]


def test_merge_does_not_rewrite_unaffected_weeks(spark, tmp_path):
    report = maintenance.DailyReport(spark, str(tmp_path))
    report.merge(facts(spark, make_fact(date=day(-30))))
    untouched_files = list_data_files(tmp_path)
    report.merge(facts(spark, make_fact(partition_date="2026-03-03")))
    assert untouched_files < list_data_files(tmp_path)


def test_brand_repair_is_idempotent(spark, odd_dir):
    repaired_df = repairs.repair_unknown_brands(
        tables.delivery_history(spark, odd_dir)
    ).drop("brand_repaired")
    assert repairs.repair_unknown_brands(repaired_df).filter("brand_repaired").isEmpty()
