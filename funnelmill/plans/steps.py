"""Standalone queries for each pipeline step, to inspect one rule's effect without running the full pipeline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, VariantType

from funnelmill.functions.rates import RATES, CpmForm, aggregate_rate_columns, row_rates
from funnelmill.functions.strict_json import inline_json_object
from funnelmill.jobs import loading, publishing
from funnelmill.operators import cleaning, feed, imputation, transform
from funnelmill.operators.imputation import SPEND_LEVELS
from funnelmill.plans.targets import (
    create_history_table,
    create_fact_table,
    restore_raw_zone,
    resolve_work_dir,
)
from funnelmill.quality import arrivals
from funnelmill.reports.performance import aggregate_totals
from funnelmill.schema import BATCH_COLUMNS, CLEANED_SCHEMA, MEASURES
from funnelmill.sources import objects, raw_zone, tables
from funnelmill.sources.loaded_files import LoadedFiles
from funnelmill.streaming.ingest import start_ingest


def unnest_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each feed payload into records, keeping the payload ID and fetch timestamp."""
    return feed.unnest_payloads(
        tables.repartition_if_few_splits(tables.feed_payloads(spark, data_dir))
    )


def stamp_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the batch columns from each feed payload's fetch timestamp."""
    return feed.with_batch_from_timestamp(tables.feed_payloads(spark, data_dir)).drop(
        "body"
    )


def land_raw(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the feed payloads to the raw zone and count the lines in each batch partition."""
    raw_root = f"{resolve_work_dir(spark, work_dir)}/raw"
    raw_zone.write_raw_payloads(tables.feed_payloads(spark, data_dir), raw_root)
    return (
        raw_zone.read_lines(spark, raw_root)
        .groupBy(*BATCH_COLUMNS)
        .agg(F.count("*").alias("lines"))
    )


def read_raw(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Read the raw files into the transform's input records, before any cleaning."""
    return raw_zone.read_raw(
        spark, restore_raw_zone(spark, data_dir, resolve_work_dir(spark, work_dir))
    )


def skip_empty(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load the raw files and return each file's record count and whether it was skipped as empty."""
    root = resolve_work_dir(spark, work_dir)
    files_df = tables.raw_files(spark, data_dir)
    table = create_fact_table(spark, root)
    objects.write_objects(files_df, f"{root}/by-key")
    loaded_df = LoadedFiles(table).of_batches(
        loading.run_batch(f"{root}/by-key", table) if files_df.head() else []
    )
    keys_df = loaded_df.select(
        F.substring_index("path", "/by-key/", -1).alias("object_key"), "path"
    )
    counts_df = arrivals.count_records_per_file(
        tables.repartition_if_few_splits(files_df)
    )
    return counts_df.join(keys_df, "object_key", "left").select(
        *counts_df.columns, F.isnull("path").alias("skipped")
    )


def batch_from_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the batch columns from each raw file's path."""
    return feed.with_batch_from_path(tables.raw_files(spark, data_dir)).drop("body")


def write_processed(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the delivery history to the partitioned fact table and return totals per batch partition."""
    return _batch_totals(create_history_table(spark, data_dir, work_dir).read())


def scan_processed(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Read all rows of the stored fact table by path."""
    return create_history_table(spark, data_dir, work_dir).read()


def register_table(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Register the fact table over existing partitions and query it by name for totals per arrival date."""
    table = create_history_table(spark, data_dir, work_dir, in_catalog=True)
    table.declare()
    return aggregate_totals(table.read_by_name(), ["partition_date"])


def recover_partitions(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Register an empty fact table, append data, run partition discovery and return totals per batch."""
    table = create_fact_table(spark, work_dir, in_catalog=True)
    table.declare()
    table.append(transform.with_row_rates(tables.delivery_history(spark, data_dir)))
    table.discover()
    return _batch_totals(table.read_by_name())


def register_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the four reports as temporary views and return their totals per campaign."""
    publishing.register_views(tables.delivery_history(spark, data_dir))
    return publishing.reconcile_views(spark)


def cast_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the fetched records' IDs to strings and flag ad IDs that the feed sent as numbers."""
    lines_df = feed.explode_payload_lines(
        tables.repartition_if_few_splits(tables.feed_payloads(spark, data_dir))
    )
    id_schema = StructType(
        [StructField(name, VariantType()) for name in ("campaign_id", "ad_id")]
    )
    is_numeric = F.coalesce(
        F.schema_of_variant("ad_id").rlike("^(BIGINT|DECIMAL|DOUBLE)"), F.lit(False)
    )
    ids_df = lines_df.select("payload_id", inline_json_object(F.col("line"), id_schema))
    return cleaning.cast_ids(
        ids_df.select("payload_id", *id_schema.names, is_numeric.alias("numeric_ad_id"))
    )


def cast_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast spend to a number, keeping the raw string in ``sent_spend``."""
    return cleaning.cast_spend(
        tables.delivery_records(spark, data_dir).withColumn(
            "sent_spend", F.col("spend")
        )
    )


def require_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop records with null impressions, clicks or conversions."""
    return cleaning.drop_incomplete(tables.delivery_records(spark, data_dir))


def fill_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill null dimensions with placeholder values."""
    return cleaning.fill_defaults(tables.delivery_records(spark, data_dir))


def resolve_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each record's delivery date, keeping the raw string in ``sent_date``."""
    return cleaning.resolve_date(
        tables.delivery_records(spark, data_dir).withColumn("sent_date", F.col("date"))
    )


def filter_positive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep records with positive impressions and clicks."""
    return cleaning.filter_positive(tables.delivery_records(spark, data_dir))


def filter_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep records where ``conversions <= clicks <= impressions``."""
    return cleaning.filter_funnel(tables.delivery_records(spark, data_dir))


def clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all cleaning rules without imputing spend."""
    return cleaning.clean(tables.delivery_records(spark, data_dir)).select(
        *CLEANED_SCHEMA.names
    )


def spend_donors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the imputation donors: cleaned records whose spend is used to compute the medians."""
    return imputation.donors(clean(spark, data_dir))


def median_ad_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute median spend by batch, ad and country."""
    return _compute_medians(clean(spark, data_dir), "ad_country")


def median_ad(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute median spend by batch and ad."""
    return _compute_medians(clean(spark, data_dir), "ad")


def median_brand_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute median spend by batch, brand and country."""
    return _compute_medians(clean(spark, data_dir), "brand_country")


def median_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute median spend by batch and brand."""
    return _compute_medians(clean(spark, data_dir), "brand")


def join_ad_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each cleaned record to the median spend for its batch, ad and country."""
    return _join_medians(clean(spark, data_dir), "ad_country")


def join_ad(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each cleaned record to the median spend for its batch and ad."""
    return _join_medians(clean(spark, data_dir), "ad")


def join_brand_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each cleaned record to the median spend for its batch, brand and country."""
    return _join_medians(clean(spark, data_dir), "brand_country")


def join_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each cleaned record to the median spend for its batch and brand."""
    return _join_medians(clean(spark, data_dir), "brand")


def spend_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all cleaned records with null spend imputed where possible, along with the spend source."""
    return imputation.fill_nulls_with_medians(clean(spark, data_dir))


def drop_unimputed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records with non-null spend after imputation, along with the spend source."""
    return imputation.drop_unimputed_rows(spend_fallback(spark, data_dir))


def impute_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records with non-null spend after imputation, without the intermediate columns."""
    return imputation.impute_hierarchical(clean(spark, data_dir))


def row_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fact row's stored click-through rate and its input columns."""
    return _row_rate(tables.delivery_history(spark, data_dir), "ctr")


def row_cpc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fact row's stored cost per click and its input columns."""
    return _row_rate(tables.delivery_history(spark, data_dir), "cpc")


def row_cpm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fact row's stored cost per thousand impressions and its input columns."""
    return _row_rate(tables.delivery_history(spark, data_dir), "cpm")


def row_conversion_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fact row's stored conversion rate and its input columns."""
    return _row_rate(tables.delivery_history(spark, data_dir), "conversion_rate")


def group_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute click-through rate by batch and ad from the raw records, before any filtering."""
    return _raw_group_rate(tables.delivery_records(spark, data_dir), "ctr")


def group_cpc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cost per click by batch and ad from the raw records."""
    return _raw_group_rate(tables.delivery_records(spark, data_dir), "cpc")


def group_cpm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact CPM by batch and ad from the raw records."""
    return _raw_group_rate(tables.delivery_records(spark, data_dir), "cpm")


def group_cpm_truncated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute CPM by batch and ad from the raw records, truncating impressions to whole thousands."""
    return _raw_group_rate(tables.delivery_records(spark, data_dir), "cpm", "truncated")


def group_conversion_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute conversion rate by batch and ad from the raw records."""
    return _raw_group_rate(tables.delivery_records(spark, data_dir), "conversion_rate")


def process(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transform the delivery records into fact rows without writing them."""
    return transform.process(tables.delivery_records(spark, data_dir))


def run_batch(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load the raw files into a registered fact table in one run and query it by name for totals per batch."""
    root = resolve_work_dir(spark, work_dir)
    table = create_fact_table(spark, root, in_catalog=True)
    table.declare()
    loading.run_batch(restore_raw_zone(spark, data_dir, root), table)
    return _batch_totals(table.read_by_name())


def incremental_ingest(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run the ingest stream until all raw files are processed and return the fact table's totals per batch."""
    root = resolve_work_dir(spark, work_dir)
    table = create_fact_table(spark, root)
    start_ingest(
        restore_raw_zone(spark, data_dir, root), table, f"{root}/ingest"
    ).awaitTermination()
    return _batch_totals(table.read())


def _batch_totals(facts_df: DataFrame) -> DataFrame:
    return aggregate_totals(facts_df, BATCH_COLUMNS, F.count("*").alias("fact_rows"))


def _compute_medians(cleaned_df: DataFrame, level: str) -> DataFrame:
    return imputation.compute_group_medians(
        cleaned_df, "spend", [*BATCH_COLUMNS, *SPEND_LEVELS[level]]
    )


def _join_medians(cleaned_df: DataFrame, level: str) -> DataFrame:
    return imputation.join_medians(
        cleaned_df,
        _compute_medians(cleaned_df, level),
        [*BATCH_COLUMNS, *SPEND_LEVELS[level]],
    )


def _row_rate(facts_df: DataFrame, rate_name: str) -> DataFrame:
    rate = RATES[rate_name]
    return facts_df.select(
        *BATCH_COLUMNS,
        "ad_id",
        rate.numerator,
        rate.denominator,
        row_rates()[rate_name].alias(rate_name),
    )


def _raw_group_rate(
    records_df: DataFrame, rate_name: str, cpm: CpmForm = "exact"
) -> DataFrame:
    totals_df = aggregate_totals(
        cleaning.cast_spend(records_df), [*BATCH_COLUMNS, "ad_id"]
    )
    return totals_df.withColumn(rate_name, aggregate_rate_columns(cpm)[rate_name]).drop(
        *MEASURES
    )
