"""Tests for loading batches in append, resume and replace modes and from file notifications."""

from pathlib import Path

import pytest

from funnelmill import schema
from funnelmill.jobs import loading
from funnelmill.operators.transform import process
from funnelmill.plans import ingestion
from funnelmill.session import changed_settings
from funnelmill.sources import parquet
from funnelmill.workspace import new_temp_path, materialize
from tests.support import (
    assert_same_rows,
    crashing,
    list_data_files,
    day,
    make_df,
    line,
    notices,
    payloads,
    make_record,
    records,
    parse_utc,
    values,
    write_lines,
)

TEN = ("2026-03-02", "10-00")
ELEVEN = ("2026-03-02", "11-00")


def make_record_at_11am(**overrides):
    return make_record(partition_time="11-00", **overrides)


def get_spend_by_batch(table):
    return values(table.read_by_name(), "partition_time", "spend")


@pytest.mark.parametrize("mode", ["append", "resume", "replace"])
def test_empty_input_writes_nothing(table, tmp_path, mode):
    write_lines(tmp_path / "raw/2026-03-02/10-00/empty.json")
    assert loading.run_batch(f"{tmp_path}/raw", table, mode) == []
    assert not Path(table.path).exists()


def test_rejects_unknown_load_mode(spark, table):
    with pytest.raises(ValueError, match="append, resume, replace"):
        loading.load(records(spark), table, "merge")


def test_files_in_same_batch_share_imputation_medians_and_output_file(table, tmp_path):
    write_lines(tmp_path / "raw/2026-03-02/10-00/a.json", line(spend=8))
    write_lines(tmp_path / "raw/other/2026-03-02/10-00/b.json", line(spend=None))
    assert loading.run_batch(f"{tmp_path}/raw", table) == [TEN]
    assert get_spend_by_batch(table) == [("10-00", 8.0)] * 2
    assert len(table.read().inputFiles()) == 1


def test_appending_twice_duplicates_rows(spark, table):
    for _ in range(2):
        loading.append_batches(records(spark, make_record()), table)
    assert get_spend_by_batch(table) == [("10-00", 5.0)] * 2


def test_resume_skips_existing_batches(spark, table):
    loading.append_batches(records(spark, make_record()), table)
    files_before = list_data_files(table.path)
    input_df = records(spark, make_record(spend="6"), make_record_at_11am(spend="7"))
    assert loading.resume_batches(input_df, table) == [ELEVEN]
    assert loading.resume_batches(input_df, table) == []
    assert get_spend_by_batch(table) == [("10-00", 5.0), ("11-00", 7.0)]
    assert files_before < list_data_files(table.path)


def test_resume_completes_run_interrupted_before_partition_registration(spark, table):
    table.declare()
    table.put_batches(process(records(spark, make_record())))
    loading.resume_batches(records(spark, make_record(), make_record_at_11am()), table)
    assert get_spend_by_batch(table) == [("10-00", 5.0), ("11-00", 5.0)]


def test_replace_is_idempotent_and_preserves_other_batches(spark, table):
    loading.append_batches(records(spark, make_record()), table)
    untouched_files = list_data_files(table.path)
    loading.append_batches(
        records(spark, make_record_at_11am(), make_record_at_11am()), table
    )
    for _ in range(2):
        loading.replace_batches(records(spark, make_record_at_11am(spend="9")), table)
        assert get_spend_by_batch(table) == [("10-00", 5.0), ("11-00", 9.0)]
    assert untouched_files < list_data_files(table.path)


@pytest.mark.parametrize("session_mode", ["static", "dynamic"])
def test_replace_clears_batch_with_no_valid_rows(spark, table, session_mode):
    loading.append_batches(records(spark, make_record(), make_record_at_11am()), table)
    with changed_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": session_mode}
    ):
        loading.replace_batches(
            records(
                spark, make_record_at_11am(spend=None), make_record_at_11am(clicks=0)
            ),
            table,
        )
    assert get_spend_by_batch(table) == [("10-00", 5.0)]
    assert table.stored_among([TEN, ELEVEN]) == [TEN]


def test_duplicate_notifications_load_file_once(spark, table):
    landed_at = parse_utc("2026-03-02 10:00:00")
    file_rows = [
        {
            "object_key": f"2026-03-02/10-00/{name}",
            "landed_at": landed_at,
            "body": line(),
        }
        for name in ("a b", "c")
    ]
    notifications_df = notices(
        spark, "2026-03-02/10-00/a+b", "2026-03-02%2F10-00/a%20b", "no/such/file"
    )
    for _ in range(2):
        loading.load_notified_files(
            make_df(spark, file_rows, schema.FILES),
            notifications_df.union(notifications_df),
            table,
        )
    assert get_spend_by_batch(table) == [("10-00", 5.0)]


def test_later_flow_run_completes_existing_batch(spark, table, tmp_path):
    for spend, total_spend in ((None, []), (8, [16.0])):
        loading.run_flow(
            payloads(spark, f"[{line(spend=spend)}]"), str(tmp_path), table.database
        )
        assert (
            values(spark.table(f"{table.database}.campaign_summary"), "total_spend")
            == total_spend
        )


def test_late_notification_adds_file_to_existing_batch(spark, table):
    bodies = {
        "2026-03-02/10-00/a": f"{line(spend=8)}\n{line(spend=None)}",
        "2026-03-02/10-00/b": line(spend=2),
    }
    files_df = make_df(
        spark,
        [{"object_key": key, "body": body} for key, body in bodies.items()],
        schema.FILES,
    )
    loaded_batches = [
        loading.load_notified_files(files_df, notices(spark, key), table)
        for key in [*bodies, *bodies]
    ]
    assert loaded_batches == [[TEN], [TEN], [], []]
    assert values(table.read_by_name(), "spend") == [2.0, 2.0, 8.0]


@pytest.mark.parametrize("mode", ["append", "resume", "replace"])
def test_loading_files_individually_matches_single_load(table, tmp_path, mode):
    first = tmp_path / "raw/2026-03-02/10-00/é a+1%20.json"
    second = tmp_path / "raw/other/2026-03-02/10-00/b.json"
    write_lines(first, line(spend=8), line(spend=None))
    write_lines(second, line(spend=2))
    for path in (first, second, first):
        loading.run_batch(str(path), table, mode)
    assert values(table.read_by_name(), "spend") == [2.0, 2.0, 8.0]


def test_notifications_load_only_referenced_files_under_root(spark, table, tmp_path):
    for name in (
        "raw/2026-03-02/10-00/_a [1]*",
        "raw/2026-03-02/10-00/unannounced",
        "2026-03-02/10-00/outside",
    ):
        write_lines(tmp_path / name, line(ad_id=name[-7:], date=None), "broken")
    keys = [
        "2026-03-02/10-00/_a+%5B1]*",
        "../2026-03-02/10-00/outside",
        "2026-03-02/10-00",
        "a/b/%00",
        "%zz",
        None,
    ]
    assert loading.load_from_notifications(
        notices(spark, *keys), f"{tmp_path}/raw", table, day(9)
    ) == [TEN]
    assert values(table.read_by_name(), "ad_id", "date") == [("_a [1]*", day(9))]


def test_resume_completes_partially_written_batch_after_crash(spark, table):
    input_rows = [make_record(spend="1"), make_record(spend="2")]
    with crashing(parquet, "append", after_effect=True):
        loading.append_batches(records(spark, input_rows[0]), table)
    assert [
        loading.resume_batches(records(spark, *input_rows), table) for _ in range(2)
    ] == [[TEN], []]
    assert values(table.read_by_name(), "spend") == [1.0, 2.0]


@pytest.mark.parametrize(
    "query",
    [
        ingestion.resume_missing_batches,
        ingestion.replace_reprocessed_batches,
        ingestion.register_fact_table,
        ingestion.transform_raw_files,
    ],
)
def test_rerun_in_same_directory_is_idempotent(spark, odd_dir, tmp_path, query):
    first_run_df = materialize(query(spark, odd_dir, str(tmp_path)), "first-run")
    assert_same_rows(query(spark, odd_dir, str(tmp_path)), first_run_df)


def test_loads_clean_up_shared_temp_directory(spark, table, tmp_path):
    temp_root = Path(new_temp_path(spark, "any").removeprefix("file:")).parent
    paths_before = set(temp_root.glob("*"))
    write_lines(tmp_path / "raw/2026-03-02/10-00/a.json", line())
    write_lines(tmp_path / "noticed/2026-03-02/11-00/b.json", line())
    loading.run_batch(f"{tmp_path}/raw", table)
    loading.load_from_notifications(
        notices(spark, "2026-03-02/11-00/b.json"), f"{tmp_path}/noticed", table
    )
    assert table.read().count() == 2 and set(temp_root.glob("*")) == paths_before
