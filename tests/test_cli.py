"""End-to-end tests for the CLI commands, from argument parsing to output."""

import os

import pytest

from funnelmill import cli
from funnelmill.plans.catalog import QUERIES
from tests.support import (
    make_fact,
    fact_rows,
    line,
    notices,
    payloads,
    make_record,
    records,
    parse_utc,
    values,
    write_lines,
)


@pytest.fixture
def run(spark, table, tmp_path):
    def run_command(command):
        argv = [
            arg.format(tmp=tmp_path, table=table.path, database=table.database)
            for arg in command.split()
        ]
        cli.main(argv, spark)

    return run_command


@pytest.fixture
def stored(spark, tmp_path):
    return lambda subdir, *columns: values(
        spark.read.parquet(f"{tmp_path}/{subdir}"), *columns
    )


@pytest.fixture
def responses(spark, tmp_path):
    payloads(spark, f"[{line()}, {line(country='XB', spend=None)}, 7]").write.parquet(
        f"{tmp_path}/responses"
    )


@pytest.mark.usefixtures("responses")
def test_individual_commands_build_reports_from_responses(spark, run, stored, table):
    run("land --input {tmp}/responses --raw {tmp}/raw")
    run("check-raw --raw {tmp}/raw --output {tmp}/broken")
    run("transform --input {tmp}/raw --table {table}")
    run("publish {database} --table {table}")
    run(
        "report daily_performance --table {table} --country XB XC --whole-cents --output {tmp}/daily"
    )
    assert stored("broken", "line") == ["7"]
    assert values(spark.table(f"{table.database}.campaign_summary"), "total_spend") == [
        10.0
    ]
    assert stored("daily", "daily_spend") == [5.0]


@pytest.mark.usefixtures("responses")
def test_flow_and_streaming_ingest_build_same_table(run, stored):
    run("flow {database} --input {tmp}/responses --root {tmp}")
    run("ingest --raw {tmp}/raw --table {tmp}/streamed --root {tmp}/ingest")
    assert (
        stored("processed", "country", "spend")
        == stored("streamed", "country", "spend")
        == [("XA", 5), ("XB", 5)]
    )


def test_response_file_is_partitioned_by_modification_time(run, stored, tmp_path):
    response_path = tmp_path / "saved/response.json"
    mtime = parse_utc("2026-03-05 07:08:09").timestamp()
    write_lines(response_path, "[", line(), "]")
    os.utime(response_path, (mtime, mtime))
    run("flow {database} --input {tmp}/saved --files --root {tmp}")
    assert stored("processed", "ad_id", "partition_time") == [("a1", "07-08")]


def test_maintenance_commands_after_duplicate_backfill(spark, run, stored, tmp_path):
    records(spark, make_record()).write.parquet(f"{tmp_path}/records")
    for _ in range(2):
        run("backfill --input {tmp}/records --table {table} --database {database}")
    run("undo-replays --table {table} --database {database}")
    run("compact --table {table} --root {tmp}/by_day")
    run("merge-daily --table {table} --root {tmp}/daily --days 2026-03-02")
    assert stored("by_day", "spend") == stored("daily", "daily_spend") == [5.0]


def test_live_report_reflects_fact_table_appends(spark, run, stored, table):
    for partition_time in ("10-00", "11-00"):
        table.append(fact_rows(spark, make_fact(partition_time=partition_time)))
        run(
            "follow campaign_summary --input {table} --root {tmp}/live --output {tmp}/"
            + partition_time
        )
    assert stored("11-00", "total_spend", "last_batch") == [(10.0, "2026-03-02/11-00")]


def test_ingest_notices_defaults_missing_date_to_processing_date(
    spark, run, stored, tmp_path
):
    write_lines(tmp_path / "raw/2026-03-02/10-00/a.json", line(date=None))
    notices(spark, "2026-03-02/10-00/a.json").write.parquet(f"{tmp_path}/notices")
    run(
        "ingest-notices --input {tmp}/notices --raw {tmp}/raw --table {table} --root {tmp}/state --default-date today"
    )
    assert stored("processed", "date") == values(
        spark.sql("SELECT current_date() AS today"), "today"
    )


def test_publish_warns_without_metastore(run, caplog):
    run("publish {database} --table {table}")
    assert "no metastore" in caplog.text


@pytest.mark.parametrize(
    "command",
    ["report campaign_summary", "undo-replays", "compact --root {tmp}/by_day"],
)
def test_nonexistent_table_exits_with_error(run, command):
    with pytest.raises(SystemExit, match="no facts"):
        run(command + " --table {tmp}/mistyped")


def test_query_prints_first_rows(spark, odd_dir, capsys):
    cli.main(["query", "brand_performance", "--input", odd_dir], spark)
    assert "Brisk" in capsys.readouterr().out


def test_list_prints_every_query_with_description(capsys):
    cli.main(["list"])
    descriptions = dict(
        text.split(": ", 1) for text in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(QUERIES)
    assert all(description.endswith(".") for description in descriptions.values())
