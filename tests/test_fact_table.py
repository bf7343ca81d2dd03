"""Tests for fact table storage, catalog registration and published views."""

from dataclasses import replace

import pytest

from funnelmill.jobs.publishing import publish_views
from funnelmill.reports.performance import VIEWS
from funnelmill.schema import BATCH_COLUMNS
from funnelmill.sources import parquet
from funnelmill.sources.fact_table import FactTable
from tests.support import (
    assert_same_rows,
    list_data_files,
    make_fact,
    fact_rows,
    values,
)


def test_rows_round_trip_by_path_and_by_table_name(spark, table):
    df = fact_rows(
        spark,
        make_fact(),
        make_fact(),
        make_fact(date=None, zipcode="007", impressions=2**40, partition_time="00-05"),
    )
    table.append(df)
    table.declare()
    assert_same_rows(table.read(), df)
    assert_same_rows(table.read_by_name(), df)


def test_unwritten_table_is_empty(table):
    assert table.read().isEmpty()
    assert table.stored_among([("2026-03-02", "10-00")]) == []


def test_discovery_registers_new_partitions_without_rewriting_files(spark, table):
    table.declare()
    table.append(fact_rows(spark, make_fact()))
    files_before = list_data_files(table.path)
    assert table.read_by_name().count() == 0
    for _ in range(2):
        table.declare()
        table.discover()
    assert table.read_by_name().count() == 1
    assert list_data_files(table.path) == files_before


def test_read_days_lists_only_requested_partitions(spark, table):
    table.append(fact_rows(spark, make_fact(), make_fact(partition_date="2026-03-03")))
    assert [
        "2026-03-03" in path
        for path in table.read_days(["2026-03-03", "2026-03-04"]).inputFiles()
    ] == [True]
    assert table.read_days([]).isEmpty()


def test_partition_values_may_contain_special_characters(spark, table):
    batch = ("it's {a,b}", "50% *")
    table.declare()
    table.append(
        fact_rows(
            spark,
            make_fact(),
            make_fact(**dict(zip(BATCH_COLUMNS, batch, strict=True))),
        )
    )
    table.announce([batch])
    assert table.stored_among([batch]) == [batch]
    assert values(table.read_by_name(), *BATCH_COLUMNS) == [batch]


def test_rejects_table_name_registered_at_another_location(table, tmp_path):
    table.declare()
    with pytest.raises(ValueError, match="already declared"):
        replace(table, path=f"{tmp_path}/elsewhere").declare()


@pytest.mark.parametrize(
    ("path", "database"), [("/facts", "two words"), ("relative/facts", "ads")]
)
def test_rejects_invalid_database_name_or_relative_path(spark, path, database):
    with pytest.raises(ValueError):
        FactTable(spark, path, database)


def test_replace_partitions_rejects_full_table_overwrite(spark, tmp_path):
    with pytest.raises(ValueError, match="Only partitions"):
        parquet.replace_partitions(spark.range(1), str(tmp_path), [])


def test_published_views_match_reports_after_append(spark, table):
    table.append(fact_rows(spark, make_fact(impressions=5999)))
    table.declare()
    publish_views(table)
    publish_views(table)
    table.append(
        fact_rows(
            spark,
            make_fact(
                campaign_id="later", impressions=999, date=None, partition_time="11-00"
            ),
        )
    )
    table.discover()
    for name, view in VIEWS.items():
        assert_same_rows(
            spark.sql(f"SELECT * FROM {table.database}.{name}"), view.of(table.read())
        )
