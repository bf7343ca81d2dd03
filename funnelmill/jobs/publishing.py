"""Publish the four standard reports as SQL views."""

from pyspark.sql import DataFrame, SparkSession

from funnelmill.reports.performance import VIEWS
from funnelmill.schema import MEASURES
from funnelmill.sources.fact_table import FactTable


def publish_views(table: FactTable) -> None:
    """Create or replace the report views in a registered table's database. They also reflect batches loaded later."""
    for name, view in VIEWS.items():
        table.spark.sql(
            f"CREATE OR REPLACE VIEW {table.database}.{name} AS {view.sql(table.name)}"
        )


def register_views(facts: DataFrame) -> None:
    """Create or replace the reports as session-scoped temporary views over ``facts``."""
    for name, view in VIEWS.items():
        view.of(facts).createOrReplaceTempView(name)


def reconcile_views(spark: SparkSession, database: str | None = None) -> DataFrame:
    """Return per-campaign row counts and totals from each view. The totals should match across views."""
    prefix = f"{database}." if database else ""
    queries = []
    for name, view in VIEWS.items():
        sum_exprs = ", ".join(
            f"sum({view.sum_prefix}{measure}) AS {measure}" for measure in MEASURES
        )
        queries.append(
            f"SELECT '{name}' AS view_name, campaign_id, count(*) AS view_rows, {sum_exprs} "
            f"FROM {prefix}{name} GROUP BY campaign_id"
        )
    return spark.sql(" UNION ALL ".join(queries))
