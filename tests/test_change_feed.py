"""Tests for the fact table's change feed and the reports maintained incrementally from it."""

import duckdb
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from funnelmill.jobs import loading
from funnelmill.operators import changes
from funnelmill.reports import performance
from funnelmill.sources.delta_log import DeltaLog, get_active_runs
from funnelmill.sources.storage import Location
from funnelmill.streaming import live_reports
from funnelmill.streaming.ingest import start_ingest
from tests.support import (
    assert_same_rows,
    crashing,
    list_data_files,
    day,
    make_fact,
    facts,
    line,
    make_record,
    records,
    measure_shuffle_bytes,
    values,
    write_lines,
)


def refresh_and_read_reports(table, root, *report_names):
    reports = [
        getattr(live_reports, name)(table.stream_changes(), f"{root}/{name}")
        for name in report_names
    ]
    for stream in [report.start() for report in reports]:
        stream.awaitTermination()
    return [report.read() for report in reports]


def test_late_file_that_changes_median_is_counted_once(table, tmp_path):
    for name, lines in {
        "a": [line(spend=8), line(spend=None)],
        "b": [line(spend=2, date="2026-03-04")],
    }.items():
        write_lines(tmp_path / "raw/2026-03-02/10-00" / name, *lines)
        start_ingest(f"{tmp_path}/raw", table, f"{tmp_path}/ingest").awaitTermination()
        summary, leaderboard, flights = refresh_and_read_reports(
            table, tmp_path, "campaign_summary", "top_creatives", "ad_flights"
        )
    assert_same_rows(
        summary.drop("last_batch"), performance.campaign_summary(table.read())
    )
    assert values(leaderboard, "date", "conversions", "spend") == [
        (day(0), 2, 10.0),
        (day(2), 1, 2.0),
    ]
    assert values(flights, "start_date", "end_date", "impressions", "spend") == [
        (day(0), day(2), 3000, 12.0)
    ]


def test_deletes_split_flights_and_remove_report_rows(spark, table, tmp_path):
    retained = [make_record(date="2026-03-02"), make_record(date="2026-03-08")]
    deleted = [
        make_record(date="2026-03-05"),
        make_record(campaign_id="gone", date="2026-01-01"),
    ]
    for input_rows in (retained + deleted, retained):
        loading.replace_batches(records(spark, *input_rows), table)
        summary, daily, flights = refresh_and_read_reports(
            table, tmp_path, "campaign_summary", "daily_performance", "ad_flights"
        )
    assert_same_rows(
        summary.drop("last_batch"), performance.campaign_summary(table.read())
    )
    assert_same_rows(daily, performance.daily_performance(table.read()))
    assert values(flights, "start_date", "end_date") == [
        (day(0), day(0)),
        (day(6), day(6)),
    ]


@pytest.mark.parametrize(
    "step, done",
    [("save", False), ("save", True), ("move_to", False), ("move_to", True)],
)
def test_reload_retried_after_crash_publishes_each_change_once(
    spark, table, step, done
):
    loading.append_batches(
        records(
            spark,
            make_record(),
            make_record(),
            make_record(spend="1", partition_time="11-00"),
        ),
        table,
    )
    table.start_change_feed()
    input_df = records(
        spark,
        make_record(),
        make_record(spend="7"),
        make_record(clicks=0, partition_time="11-00"),
    )
    with crashing(Location, step, after_effect=done):
        loading.replace_batches(input_df, table)
    loading.replace_batches(input_df, table)
    assert values(table.read_changes(), "spend", "change") == [
        (1.0, -1),
        (5.0, -1),
        (7.0, 1),
    ]
    assert values(table.read_by_name(), "spend") == [5.0, 7.0]


def test_difference_does_not_shuffle_unique_rows(spark):
    snapshots = range(1000), [*range(990, 2000), 1500]
    before_df, after_df = (
        facts(spark, *(make_fact(impressions=n) for n in snapshot))
        for snapshot in snapshots
    )
    diff_df = changes.difference(before_df, after_df)
    added = [(n, 2 if n == 1500 else 1) for n in range(1000, 2000)]
    assert (
        values(diff_df, "impressions", "change")
        == [(n, -1) for n in range(990)] + added
    )
    assert (
        measure_shuffle_bytes(diff_df)
        < measure_shuffle_bytes(before_df.union(after_df).repartition("impressions"))
        / 4
    )


@pytest.mark.parametrize("bitmap_bits", [1, 20])
def test_difference_is_exact_despite_hash_and_bitmap_collisions(
    spark, monkeypatch, bitmap_bits
):
    monkeypatch.setattr(changes, "_BITMAP_INDEX_BITS", bitmap_bits)
    # Spark's hash skips nulls, so ("x", null) and (null, "x") collide.
    unchanged = [("same", None, float(n)) for n in range(300)] + [
        (None, None, float("nan"))
    ]
    old = [("x", None, 1.0), ("z", "z", 0.0)]
    new = [(None, "x", 1.0), ("z", "z", -0.0), ("y", "y", 2.0)]
    before_df, after_df = (
        spark.createDataFrame(unchanged + rows, "a string, b string, c double")
        for rows in (old, new)
    )
    expected = [("x", None, 1.0, -1), ("y", "y", 2.0, 1), (None, "x", 1.0, 1)]
    assert (
        values(changes.difference(before_df, after_df), "a", "b", "c", "change")
        == expected
    )


def test_active_runs_are_never_overwritten_and_their_count_is_bounded():
    for trigger_count in range(1, 5000):
        previous_runs, (new_run, *other_runs) = (
            get_active_runs(trigger_count - 1),
            get_active_runs(trigger_count).items(),
        )
        assert new_run[0] not in previous_runs and new_run[1] == trigger_count
        assert set(other_runs) <= set(previous_runs.items()) and len(other_runs) < 32


def count_scanned_rows(plan):
    """Return the total number of rows output by the Parquet scans in a physical plan."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        return count_scanned_rows(plan.executedPlan())
    if plan.nodeName().endswith("QueryStage"):
        return count_scanned_rows(plan.plan())
    if plan.nodeName().startswith("Scan parquet"):
        return plan.metrics().apply("numOutputRows").value()
    return sum(
        count_scanned_rows(plan.children().apply(i))
        for i in range(plan.children().size())
    )


def test_small_micro_batches_do_not_scan_or_rewrite_full_history(spark, tmp_path):
    def sum_totals(df):
        return df.groupBy("id").agg(F.sum("total").alias("total"))

    log = DeltaLog(
        spark,
        str(tmp_path),
        StructType.fromDDL("id long, total long"),
        ["id"],
        sum_totals,
    )
    history_df, batch_df = (
        spark.range(size).withColumn("total", F.lit(1).cast("long"))
        for size in (400_000, 1)
    )
    for epoch in range(8):
        log.put(history_df if epoch == 0 else batch_df, epoch)
    for epoch in range(8, 19):
        files_before = list_data_files(tmp_path)
        log.put(batch_df.limit(0) if epoch == 9 else batch_df, epoch)
        new_files = [str(path) for path in list_data_files(tmp_path) - files_before]
        assert not new_files or duckdb.execute(
            "SELECT count(*) FROM read_parquet(?)", [new_files]
        ).fetchall() == [(1,)]
    result_df = log.read(batch_df)
    assert result_df.collect() == [(0, 18)]
    assert (
        0 < count_scanned_rows(result_df._jdf.queryExecution().executedPlan()) < 10_000
    )
    assert log.read().agg(F.sum("total")).first()[0] == 400_000 + 17
