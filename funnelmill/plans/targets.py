"""Output directories and databases for the built-in queries, isolated from production tables."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from funnelmill.functions.conditions import sql_string_literal
from funnelmill.operators.batches import in_batches, list_batches
from funnelmill.operators.transform import with_row_rates
from funnelmill.schema import BATCH_COLUMNS
from funnelmill.sources import raw_zone, tables
from funnelmill.sources.fact_table import FactTable
from funnelmill.sources.storage import Location
from funnelmill.workspace import new_temp_path


def resolve_work_dir(spark: SparkSession, work_dir: str | None) -> str:
    """Return ``work_dir`` if set, otherwise a new temporary path in the shared workspace."""
    return work_dir or new_temp_path(spark, "run")


def create_unique_database(spark: SparkSession, root: str) -> str:
    """Create a uniquely named database under ``root`` and return its name."""
    db_name = f"funnelmill_{uuid.uuid4().hex[:12]}"
    spark.sql(
        f"CREATE DATABASE {db_name} LOCATION {sql_string_literal(f'{root}/database')}"
    )
    return db_name


def create_fact_table(
    spark: SparkSession, work_dir: str | None, in_catalog: bool = False
) -> FactTable:
    """Create an empty fact table in the work directory, with a new database if ``in_catalog`` is set."""
    root = resolve_work_dir(spark, work_dir)
    return FactTable(
        spark,
        f"{root}/processed",
        create_unique_database(spark, root) if in_catalog else None,
    )


def create_history_table(
    spark: SparkSession, data_dir: str, work_dir: str | None, in_catalog: bool = False
) -> FactTable:
    """Create a table with :func:`create_fact_table` and seed it with the delivery history."""
    table = create_fact_table(spark, work_dir, in_catalog)
    seed_table(table, tables.delivery_history(spark, data_dir))
    return table


def seed_table(table: FactTable, history_df: DataFrame) -> None:
    """Write only the batches of ``history_df`` that are missing from the table, so seeding is idempotent."""
    batches = list_batches(history_df)
    if missing_batches := sorted(set(batches) - set(table.whole_among(batches))):
        missing_df = (
            history_df
            if missing_batches == batches
            else history_df.filter(in_batches(missing_batches))
        )
        # Rates are derived columns, so compute them after the rebalance to keep them out of the shuffle.
        table.put_batches(
            with_row_rates(missing_df.hint("rebalance", *BATCH_COLUMNS)),
            missing_batches,
            rebalance=False,
        )


def restore_raw_zone(spark: SparkSession, data_dir: str, root: str) -> str:
    """Restore the raw files to ``root/raw`` unless it has a ``_SUCCESS`` marker, and return that path."""
    if not (Location(spark, root) / "raw/_SUCCESS").exists():
        raw_zone.restore_files(tables.raw_files(spark, data_dir), f"{root}/raw")
    return f"{root}/raw"
