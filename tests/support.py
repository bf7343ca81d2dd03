"""Test data builders and result assertions. All values are synthetic."""

import datetime
import importlib
import io
import json
import math
import shutil
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from funnelmill import schema
from funnelmill.operators.transform import with_row_rates
from funnelmill.plans.catalog import QUERIES

TABLE_SCHEMAS = {
    "delivery_records": schema.RECORDS_SCHEMA,
    "delivery_history": schema.CLEANED_SCHEMA,
    "feed_payloads": schema.PAYLOADS_SCHEMA,
    "raw_files": schema.FILES,
    "file_notices": schema.NOTICES,
    "campaign_budgets": schema.BUDGETS_SCHEMA,
    "monitored_history": schema.CLEANED_SCHEMA,
}

DEFAULT_SOURCE_RECORD = {
    "campaign_id": "c1",
    "ad_id": "a1",
    "brand": "Brisk",
    "date": "2026-03-02",
    "country": "XA",
    "state": "North",
    "city": "Harbour",
    "zipcode": "00100",
    "impressions": 1000,
    "clicks": 10,
    "spend": "5",
    "conversions": 1,
}
DEFAULT_BATCH = {"partition_date": "2026-03-02", "partition_time": "10-00"}

# AQE settings that make Spark partition a few thousand rows as it would many millions.
SMALL_TASK_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50KB",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50KB",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


def day(offset):
    """Return the date ``offset`` days after Monday, 2 March 2026."""
    return datetime.date(2026, 3, 2) + datetime.timedelta(offset)


def parse_utc(text):
    return datetime.datetime.fromisoformat(text).replace(tzinfo=datetime.timezone.utc)


def make_record(**overrides):
    return {**DEFAULT_SOURCE_RECORD, **DEFAULT_BATCH, **overrides}


def make_fact(**overrides):
    return {**make_record(date=day(0), spend=5.0), **overrides}


def line(**overrides):
    return json.dumps({**DEFAULT_SOURCE_RECORD, **overrides})


def make_arrow_table(rows, spark_schema):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(spark_schema))


def make_df(spark, rows, spark_schema):
    return spark.createDataFrame(make_arrow_table(rows, spark_schema), spark_schema)


def records(spark, *rows):
    return make_df(spark, rows, schema.RECORDS_SCHEMA)


def facts(spark, *rows):
    return make_df(spark, rows, schema.CLEANED_SCHEMA)


def fact_rows(spark, *rows):
    return with_row_rates(facts(spark, *rows))


def payloads(spark, *bodies, fetched_at="2026-03-02 10:00:30"):
    rows = [
        {"payload_id": payload_id, "fetched_at": parse_utc(fetched_at), "body": body}
        for payload_id, body in enumerate(bodies)
    ]
    return make_df(spark, rows, schema.PAYLOADS_SCHEMA)


def notices(spark, *keys):
    """Build a DataFrame with a single file notice listing the URL-encoded object ``keys``."""
    entries = [{"bucket": "store", "object_key": key} for key in keys]
    return make_df(
        spark,
        [
            {
                "notice_id": 1,
                "sent_at": parse_utc("2026-03-02 10:01:00"),
                "entries": entries,
            }
        ],
        schema.NOTICES,
    )


def evaluate_expression(spark, build_expression, inputs, data_type="string"):
    """Evaluate a column expression on each of ``inputs`` and return a mapping of input to result."""
    df = make_df(
        spark,
        ({"value": value} for value in inputs),
        StructType.fromDDL(f"value {data_type}"),
    )
    results = df.select(build_expression(df.value)).collect()
    return {value: result for value, (result,) in zip(inputs, results, strict=True)}


def get_physical_plan(df):
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def measure_shuffle_bytes(df):
    """Execute ``df`` and return the total number of bytes shuffled, before compression."""

    def sum_exchange_bytes(plan):
        if plan.nodeName() == "AdaptiveSparkPlan":
            return sum_exchange_bytes(plan.executedPlan())
        if plan.nodeName().endswith("QueryStage"):
            return sum_exchange_bytes(plan.plan())
        node_bytes = (
            plan.metrics().apply("dataSize").value()
            if plan.nodeName() == "Exchange"
            else 0
        )
        return node_bytes + sum(
            sum_exchange_bytes(plan.children().apply(i))
            for i in range(plan.children().size())
        )

    df.collect()
    return sum_exchange_bytes(df._jdf.queryExecution().executedPlan())


def write_lines(path, *lines):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join(lines), encoding="utf-8")


def list_data_files(root):
    """Return the Parquet files under ``root``. Spark names each file uniquely, so a rewrite changes the result."""
    return set(Path(root).rglob("*.parquet"))


def simulate_partition_loss(table_dir):
    """Simulate a crash mid-overwrite, after Spark deletes the old partitions but before it moves the new ones in."""
    partitions = list(table_dir.glob("*=*"))
    assert partitions
    for partition in partitions:
        shutil.rmtree(partition)


class SimulatedCrash(Exception):
    """A failure injected by a test."""


@contextmanager
def crashing(owner, name, after_effect=False):
    """Raise and expect ``SimulatedCrash`` on the first call to ``owner.name``, after running it if ``after_effect``."""
    original = getattr(owner, name)

    def crash(*args, **kwargs):
        if after_effect:
            original(*args, **kwargs)
        raise SimulatedCrash

    with mock.patch.object(owner, name, crash), pytest.raises(SimulatedCrash):
        yield


def values(df, *columns):
    """Collect ``columns`` as a sorted list of tuples, or of scalars for a single column."""
    sorted_rows = sorted(map(tuple, df.select(*columns).collect()), key=_sort_key)
    return [row[0] for row in sorted_rows] if len(columns) == 1 else sorted_rows


def database(data_dir):
    """Return a DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for name in TABLE_SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def get_reference_sql(name):
    """Return the reference SQL for a catalog query, or ``None`` if it has no exact SQL equivalent."""
    return getattr(
        importlib.import_module(f"{QUERIES[name].__module__}_sql"), name.upper(), None
    )


def assert_matches_sql(result_df, connection, sql):
    actual = result_df.toArrow()
    expected = connection.sql(sql).to_arrow_table()
    assert _get_column_types(actual) == _get_column_types(expected)
    _assert_equal_rows(_rows(actual), _rows(expected))


def assert_same_rows(actual_df, expected_df):
    assert actual_df.dtypes == expected_df.dtypes
    _assert_equal_rows(_rows(actual_df.toArrow()), _rows(expected_df.toArrow()))


def _get_column_types(table):
    return [
        (field.name, str(field.type).removeprefix("large_").split("[")[0])
        for field in table.schema
    ]


def _rows(table):
    return sorted(
        zip(*(column.to_pylist() for column in table.columns), strict=True),
        key=_sort_key,
    )


def _sort_key(row):
    """Sort by non-float values first, so floating-point error in sums doesn't change the row order."""
    exact_key = [
        (value is None, None if isinstance(value, float) else value) for value in row
    ]
    return exact_key, [
        float(f"{value:.9g}") for value in row if isinstance(value, float)
    ]


def _assert_equal_rows(actual, expected):
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _is_close(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right
