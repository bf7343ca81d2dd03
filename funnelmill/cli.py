"""Ingest, clean and report on ad-delivery data with Apache Spark."""

import datetime
import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from typing import get_args

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from funnelmill import schema
from funnelmill.jobs import loading, maintenance, publishing
from funnelmill.operators.cleaning import DefaultDate
from funnelmill.plans.catalog import QUERIES
from funnelmill.quality import arrivals
from funnelmill.reports.geography import filter_geo
from funnelmill.reports.performance import VIEWS, with_decimal_spend
from funnelmill.session import build_session
from funnelmill.sources import parquet, raw_zone
from funnelmill.sources.fact_table import FactTable
from funnelmill.sources.responses import read_response_files
from funnelmill.sources.storage import Location
from funnelmill.streaming import live_reports
from funnelmill.streaming.ingest import start_ingest, start_notice_ingest

# Maps each live report name to its builder function and input stream schema.
LIVE_REPORTS = {
    "campaign_summary": (live_reports.campaign_summary, schema.CHANGES_SCHEMA),
    "daily_performance": (live_reports.daily_performance, schema.CHANGES_SCHEMA),
    "top_creatives": (live_reports.top_creatives, schema.CHANGES_SCHEMA),
    "ad_flights": (live_reports.ad_flights, schema.CHANGES_SCHEMA),
    "feed_health": (live_reports.feed_health, schema.RECORDS_SCHEMA),
    "file_work_list": (live_reports.file_work_list, schema.NOTICES),
}

_log = logging.getLogger(__name__)


def land(spark: SparkSession, args: Namespace) -> None:
    """Land feed responses in the raw zone, as JSON lines."""
    raw_zone.write_raw_payloads(_read_responses(spark, args), args.raw)


def transform(spark: SparkSession, args: Namespace) -> None:
    """Clean the JSON-lines data in a file, directory or glob, and load it into the fact table."""
    loading.run_batch(
        args.input, _fact_table(spark, args), args.mode, _parse_default_date(args)
    )


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Clean a Parquet table of parsed records, and load it into the fact table."""
    loading.load(
        _read_api_responses(spark, args, schema.RECORDS_SCHEMA),
        _fact_table(spark, args),
        args.mode,
        _parse_default_date(args),
    )


def publish(spark: SparkSession, args: Namespace) -> None:
    """Register the fact table in the catalog, discover its partitions, and publish the report views."""
    table = _fact_table(spark, args)
    table.declare()
    table.discover()
    publishing.publish_views(table)


def flow(spark: SparkSession, args: Namespace) -> None:
    """Land, transform and publish feed responses in one run."""
    _warn_if_in_memory_catalog(spark)
    loading.run_flow(
        _read_responses(spark, args),
        args.root,
        args.database,
        _parse_default_date(args),
    )


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Stream files into the fact table as they arrive in the raw zone."""
    table = _fact_table(spark, args)
    start_ingest(
        args.raw, table, args.root, args.every, default_date=_parse_default_date(args)
    ).awaitTermination()


def ingest_notices(spark: SparkSession, args: Namespace) -> None:
    """Update the fact table from a Parquet directory of storage notifications, reading only the referenced files."""
    notifications = spark.readStream.schema(schema.NOTICES).parquet(args.input)
    table = _fact_table(spark, args)
    start_notice_ingest(
        notifications, args.raw, table, args.root, args.every, _parse_default_date(args)
    ).awaitTermination()


def follow(spark: SparkSession, args: Namespace) -> None:
    """Keep a live report in sync with a fact table, or with a Parquet directory of records or notifications."""
    build_report, input_schema = LIVE_REPORTS[args.live_report]
    if not Location(spark, args.input).exists():
        raise SystemExit(f"funnelmill: nothing to follow at {args.input}")
    if input_schema is schema.CHANGES_SCHEMA:
        live_report = build_report(
            FactTable(spark, args.input).stream_changes(), args.root
        )
    else:
        live_report = build_report(
            spark.readStream.schema(input_schema).parquet(args.input), args.root
        )
    live_report.start(args.every).awaitTermination()
    _write_or_show(live_report.read(), args)


def report(spark: SparkSession, args: Namespace) -> None:
    """Compute a standard report from the fact table, optionally filtered by geography."""
    facts = filter_geo(
        _read_existing_facts(_fact_table(spark, args).read()),
        args.country,
        args.state,
        args.city,
        args.zipcode,
    )
    _write_or_show(
        VIEWS[args.view].of(with_decimal_spend(facts) if args.whole_cents else facts),
        args,
    )


def check_raw(spark: SparkSession, args: Namespace) -> None:
    """List malformed lines in the raw zone, with their file and position."""
    _write_or_show(
        arrivals.find_malformed_lines(raw_zone.read_files(spark, args.raw)), args
    )


def undo_replays(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate batches that were appended more than once."""
    table = _fact_table(spark, args)
    _read_existing_facts(table.read())
    _write_or_show(maintenance.undo_replays(table), args)


def compact(spark: SparkSession, args: Namespace) -> None:
    """Write a compacted copy of the fact table, partitioned by delivery date."""
    maintenance.compact_by_day(
        _read_existing_facts(_fact_table(spark, args).read()), args.root
    )


def merge_daily(spark: SparkSession, args: Namespace) -> None:
    """Merge complete arrival days into a stored daily report."""
    maintenance.DailyReport(spark, args.root).merge(
        _read_existing_facts(_fact_table(spark, args).read_days(args.days))
    )


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query over a directory of input tables."""
    _write_or_show(QUERIES[args.query](spark, args.input), args)


ARGUMENTS = {
    "view": {"choices": list(VIEWS)},
    "live_report": {"choices": list(LIVE_REPORTS)},
    "query": {
        "choices": list(QUERIES),
        "metavar": "NAME",
        "help": "one of the names that 'list' prints",
    },
    "database": {"help": "the catalog database of the fact table and its views"},
    "--input": {"required": True, "help": "the path to read"},
    "--files": {
        "action": "store_true",
        "help": "the input is one file per response, not a Parquet table of them",
    },
    "--raw": {"required": True, "help": "the folder of the raw zone"},
    "--table": {"required": True, "help": "the folder of the fact table"},
    "--root": {
        "required": True,
        "help": "the folder in which this job keeps its results and its progress",
    },
    "--database": {
        "help": "also keep the fact table visible by name in this catalog database"
    },
    "--mode": {
        "choices": get_args(loading.LoadMode),
        "default": "append",
        "help": "what to do with stored batches",
    },
    "--every": {
        "help": "an interval such as '5 minutes'; without it, the stream stops once it has caught up"
    },
    "--default-date": {
        "help": "'today' or yyyy-MM-dd, for records without a date; without it, the day of their batch"
    },
    "--days": {
        "required": True,
        "nargs": "+",
        "help": "days of arrival, as yyyy-MM-dd",
    },
    "--whole-cents": {
        "action": "store_true",
        "help": "add spend as decimals, so that totals are reproducible",
    },
    "--output": {
        "help": "a new folder for the whole result as Parquet; without it, the first rows are shown"
    },
    **{
        f"--{level}": {"nargs": "+", "help": f"the allowed values of {level}"}
        for level in schema.GEO_COLUMNS
    },
}

COMMANDS = {
    land: ["--input", "--files", "--raw"],
    transform: ["--input", "--table", "--database", "--mode", "--default-date"],
    backfill: ["--input", "--table", "--database", "--mode", "--default-date"],
    publish: ["database", "--table"],
    flow: ["database", "--input", "--files", "--root", "--default-date"],
    ingest: ["--raw", "--table", "--root", "--database", "--every", "--default-date"],
    ingest_notices: [
        "--input",
        "--raw",
        "--table",
        "--root",
        "--database",
        "--every",
        "--default-date",
    ],
    follow: ["live_report", "--input", "--root", "--every", "--output"],
    report: [
        "view",
        "--table",
        *(f"--{level}" for level in schema.GEO_COLUMNS),
        "--whole-cents",
        "--output",
    ],
    check_raw: ["--raw", "--output"],
    undo_replays: ["--table", "--database", "--output"],
    compact: ["--table", "--root"],
    merge_daily: ["--table", "--root", "--days"],
    query: ["query", "--input", "--output"],
}


def build_parser() -> ArgumentParser:
    """Build the argument parser with one subcommand per job, using the job's docstring as help text."""
    parser = ArgumentParser(prog="funnelmill", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit gives one"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for job, arg_names in COMMANDS.items():
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job, database=None)
        for name in arg_names:
            subparser.add_argument(name, **ARGUMENTS[name])
    subparsers.add_parser(
        "list", help="Print the name and purpose of each ready-made query."
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a command, building a SparkSession with default settings if none is provided."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("funnelmill").setLevel(logging.INFO)
    if args.command == "list":
        for name, query_fn in QUERIES.items():
            print(f"{name}: {inspect.getdoc(query_fn).splitlines()[0]}")
    else:
        args.job(spark or build_session(args.master), args)


def _read_api_responses(
    spark: SparkSession, args: Namespace, input_schema: StructType
) -> DataFrame:
    return spark.read.schema(input_schema).parquet(args.input)


def _read_responses(spark: SparkSession, args: Namespace) -> DataFrame:
    return (
        read_response_files(spark, args.input)
        if args.files
        else _read_api_responses(spark, args, schema.PAYLOADS_SCHEMA)
    )


def _fact_table(spark: SparkSession, args: Namespace) -> FactTable:
    if args.database:
        _warn_if_in_memory_catalog(spark)
    return FactTable(spark, args.table, args.database)


def _warn_if_in_memory_catalog(spark: SparkSession) -> None:
    if spark.conf.get("spark.sql.catalogImplementation") == "in-memory":
        _log.warning(
            "This session has no metastore, so its tables and views end with it. Their files stay."
        )


def _parse_default_date(args: Namespace) -> DefaultDate:
    if args.default_date == "today":
        return F.current_date()
    return datetime.date.fromisoformat(args.default_date) if args.default_date else None


def _read_existing_facts(facts: DataFrame) -> DataFrame:
    """Return ``facts``, or exit if it is empty. A missing table reads as empty, which suggests a mistyped argument."""
    if facts.isEmpty():
        raise SystemExit(
            "funnelmill: no facts found; check the path of the table and any days given"
        )
    return facts


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        parquet.create(df, args.output)
    else:
        df.show(truncate=40)
