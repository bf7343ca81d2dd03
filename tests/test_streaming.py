"""Tests for streaming queries across stops, restarts, micro-batch replays and late-arriving data."""

import os
import shutil

import pytest

from funnelmill.session import changed_settings
from funnelmill.sources import raw_zone, tables
from funnelmill.streaming import live_reports
from funnelmill.streaming.ingest import (
    start_pipeline,
    start_ingest,
    start_landing,
    start_notice_ingest,
)
from funnelmill.streaming.replay import append_and_read_stream, split_replay_batches
from funnelmill.workspace import materialize
from tests.support import (
    assert_same_rows,
    list_data_files,
    day,
    make_fact,
    facts,
    line,
    simulate_partition_loss,
    notices,
    payloads,
    values,
    write_lines,
)


def drop_last_checkpoint_commit(checkpoint_dir):
    """Simulate a crash after the last micro-batch wrote its output but before it was committed to the checkpoint."""
    commits_dir = checkpoint_dir / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def follow(report_factory, df, root):
    report = report_factory(append_and_read_stream(df, f"{root}/inbox"), str(root))
    report.start().awaitTermination()
    return report


def test_late_file_reprocesses_its_batch_idempotently(table, tmp_path):
    def run_ingest():
        start_ingest(f"{tmp_path}/raw", table, f"{tmp_path}/ingest").awaitTermination()
        return values(table.read_by_name(), "partition_time", "spend")

    write_lines(tmp_path / "raw/2026-03-02/10-00/a.json", line(spend=None))
    write_lines(tmp_path / "raw/2026-03-02/11-00/a.json", line(spend=3))
    assert run_ingest() == [("11-00", 3.0)]
    existing_files = list_data_files(table.path)

    write_lines(
        tmp_path / "raw/partner/2026-03-02/10-00/b.json", line(spend=8), line(spend=9)
    )
    expected = [("10-00", 8.0), ("10-00", 8.0), ("10-00", 9.0), ("11-00", 3.0)]
    assert run_ingest() == expected

    drop_last_checkpoint_commit(tmp_path / "ingest/progress")
    assert run_ingest() == expected
    assert existing_files < list_data_files(table.path)


def test_late_file_notification_reprocesses_its_batch_idempotently(
    spark, table, tmp_path
):
    def run_ingest(*keys):
        notice_stream = append_and_read_stream(
            notices(spark, *keys), f"{tmp_path}/inbox"
        )
        start_notice_ingest(
            notice_stream, f"{tmp_path}/raw", table, f"{tmp_path}/ingest"
        ).awaitTermination()
        return values(table.read_by_name(), "spend")

    spend_by_key = {
        "2026-03-02/10-00/a": None,
        "2026-03-02/11-00/a": 3,
        "partner/2026-03-02/10-00/b": 8,
    }
    for key, spend in spend_by_key.items():
        write_lines(tmp_path / "raw" / key, line(spend=spend))
    first_key, other_batch_key, late_key = spend_by_key
    assert run_ingest(first_key, other_batch_key) == [3.0]
    write_lines(tmp_path / "raw" / other_batch_key, line(spend=999))
    drop_last_checkpoint_commit(tmp_path / "ingest/progress")
    assert run_ingest(late_key, other_batch_key) == [3.0, 8.0, 8.0]


def test_ingests_late_file_with_old_modification_time(table, tmp_path):
    recent_path, old_path = (
        tmp_path / "raw/2026-03-02/10-00" / name for name in ("recent.json", "old.json")
    )
    write_lines(recent_path, line())
    start_ingest(f"{tmp_path}/raw", table, f"{tmp_path}/ingest").awaitTermination()
    write_lines(old_path, line())
    os.utime(old_path, (1e9, 1e9))
    start_ingest(f"{tmp_path}/raw", table, f"{tmp_path}/ingest").awaitTermination()
    assert table.read_by_name().count() == 2


def test_landing_replay_does_not_duplicate_records(spark, table, tmp_path):
    response_stream = append_and_read_stream(
        payloads(spark, f"[{line()}]"), f"{tmp_path}/inbox"
    )
    start_pipeline(response_stream, str(tmp_path), table)[-1].awaitTermination()
    drop_last_checkpoint_commit(tmp_path / "landing")
    start_pipeline(response_stream, str(tmp_path), table)[-1].awaitTermination()
    assert raw_zone.read_raw(spark, f"{tmp_path}/raw").count() == 1
    assert table.read_by_name().count() == 1


def test_landing_splits_hot_partition_across_tasks(spark, tmp_path):
    payloads_df = payloads(
        spark, *(f"[{line(ad_id=ad_id)}]" for ad_id in range(400))
    ).repartition(4)
    response_stream = append_and_read_stream(payloads_df, f"{tmp_path}/inbox")
    with changed_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1KB"}
    ):
        start_landing(
            response_stream, f"{tmp_path}/raw", f"{tmp_path}/landing"
        ).awaitTermination()
    assert len(list(tmp_path.glob("raw/*/*/part-*"))) > 1


def test_pipeline_keeps_running_with_processing_time_trigger(spark, table, tmp_path):
    queries = start_pipeline(
        append_and_read_stream(payloads(spark), f"{tmp_path}/inbox"),
        str(tmp_path),
        table,
        every="200 milliseconds",
    )
    try:
        for spend in (None, 4):
            append_and_read_stream(
                payloads(spark, f"[{line(spend=spend)}]"), f"{tmp_path}/inbox"
            )
            for query in queries:
                query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    assert values(table.read_by_name(), "spend") == [4.0, 4.0]


@pytest.mark.parametrize(
    ("define", "source"),
    [
        (live_reports.campaign_summary, tables.delivery_history),
        (live_reports.top_creatives, tables.delivery_history),
        (live_reports.ad_flights, tables.delivery_history),
        (live_reports.feed_health, tables.delivery_records),
        (live_reports.file_work_list, tables.file_notices),
    ],
)
def test_report_is_idempotent_on_micro_batch_replay(
    spark, odd_dir, tmp_path, define, source
):
    for batch_df in split_replay_batches(source(spark, odd_dir)):
        report = follow(define, batch_df, tmp_path)
    expected_df = materialize(report.read(), "report")
    drop_last_checkpoint_commit(tmp_path / "progress")
    replay_query = report.start()
    replay_query.awaitTermination()
    assert replay_query.recentProgress[0]["numInputRows"] > 0
    assert_same_rows(report.read(), expected_df)


@pytest.mark.parametrize(
    "define",
    [
        live_reports.campaign_summary,
        live_reports.top_creatives,
        live_reports.ad_flights,
    ],
)
def test_crash_during_partition_overwrite_preserves_unchanged_rows(
    spark, tmp_path, define
):
    rows = [
        make_fact(campaign_id=name, ad_id=name, country=name)
        for name in map(str, range(100))
    ]
    follow(define, facts(spark, *rows), tmp_path)
    report = follow(define, facts(spark, *rows[:60]), tmp_path)
    expected_df = materialize(report.read(), "report")
    if define is live_reports.top_creatives:
        simulate_partition_loss(tmp_path / "report")
    for last_written_dir in tmp_path.glob("*/slot=1x2"):
        shutil.rmtree(last_written_dir)
    drop_last_checkpoint_commit(tmp_path / "progress")
    report.start().awaitTermination()
    assert_same_rows(report.read(), expected_df)


def test_state_partition_count_uses_default_parallelism_not_shuffle_partitions(
    spark, tmp_path
):
    with changed_settings(spark, {"spark.sql.shuffle.partitions": "500"}):
        follow(live_reports.campaign_summary, facts(spark, make_fact()), tmp_path)
        assert spark.conf.get("spark.sql.shuffle.partitions") == "500"
    assert (
        len(list(tmp_path.glob("progress/state/0/[0-9]*")))
        == spark.sparkContext.defaultParallelism
    )


def test_late_rows_extend_and_merge_flights(spark, tmp_path):
    def update_flights(*day_offsets):
        report = follow(
            live_reports.ad_flights,
            facts(spark, *(make_fact(date=day(n)) for n in day_offsets)),
            tmp_path,
        )
        return values(report.read(), "start_date", "end_date", "active_days", "spend")

    assert update_flights(0, 3, 6, 10) == [
        (day(0), day(6), 3, 15.0),
        (day(10), day(10), 1, 5.0),
    ]
    assert update_flights(1, 3, 9, -4) == [
        (day(-4), day(-4), 1, 5.0),
        (day(0), day(10), 6, 35.0),
    ]


def test_negative_conversions_promote_unranked_ad_into_top_k(spark, tmp_path):
    def update_top_creatives(*rows):
        ranking_df = follow(
            live_reports.top_creatives, facts(spark, *rows), tmp_path
        ).read()
        return values(ranking_df, "country", "rank", "ad_id")

    ad_rows = [
        make_fact(ad_id=ad_id, conversions=conversions)
        for ad_id, conversions in {"a": 9, "b": 8, "c": 7, "d": 7}.items()
    ]
    other_country_row = ("XB", 1, "a1")
    assert update_top_creatives(*ad_rows, make_fact(country="XB")) == [
        ("XA", 1, "a"),
        ("XA", 2, "b"),
        ("XA", 3, "c"),
        other_country_row,
    ]
    assert update_top_creatives(make_fact(ad_id="a", conversions=-5)) == [
        ("XA", 1, "b"),
        ("XA", 2, "c"),
        ("XA", 3, "d"),
        other_country_row,
    ]
