"""Queries that audit the feed and the transform, quarantine invalid input, and repair facts."""

from pyspark.sql import DataFrame, SparkSession

from funnelmill.operators.cleaning import clean
from funnelmill.operators.imputation import (
    drop_unimputed_rows,
    impute_from_lookups,
    fill_nulls_with_medians,
    spend_lookups,
)
from funnelmill.plans.targets import resolve_work_dir
from funnelmill.quality import arrivals, estimates, records, repairs
from funnelmill.schema import CLEANED_SCHEMA
from funnelmill.sources import parquet, tables
from funnelmill.workspace import materialize


def validate_feed_payloads(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Assign a status to each feed payload and quarantine failed payloads with their response bodies.

    ``repeat_of`` references an earlier identical payload. Loading both would duplicate its records.
    """
    payloads = tables.repartition_if_few_splits(tables.feed_payloads(spark, data_dir))
    inspected = materialize(arrivals.inspect_payloads(payloads), "payloads")
    parquet.create(
        arrivals.get_failed_payloads(inspected),
        f"{resolve_work_dir(spark, work_dir)}/quarantine/payloads",
    )
    return arrivals.build_payload_report(inspected)


def quarantine_broken_lines(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Quarantine the malformed lines that the transform skips, with their location and rejection reason."""
    malformed_lines = arrivals.find_malformed_lines(
        tables.repartition_if_few_splits(tables.raw_files(spark, data_dir))
    )
    return parquet.create(
        malformed_lines, f"{resolve_work_dir(spark, work_dir)}/quarantine/lines"
    )


def raw_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types in the raw files by day to detect schema drift."""
    return arrivals.schema_drift(
        tables.repartition_if_few_splits(tables.raw_files(spark, data_dir))
    )


def reconcile_files_and_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile landed files with storage notifications to find files an event-driven load would miss or reload."""
    files = tables.raw_files(spark, data_dir)
    notices = tables.file_notices(spark, data_dir)
    return arrivals.reconcile_files_and_notices(files, notices)


def missing_hourly_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the hourly feed, with the record counts before and after each gap."""
    return arrivals.missing_hours(tables.delivery_records(spark, data_dir))


def quarantine_rejected_records(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Quarantine the records excluded from the fact table, with their original values and the rule they failed."""
    rejected = records.find_rejected_records(tables.delivery_records(spark, data_dir))
    return parquet.create(
        rejected, f"{resolve_work_dir(spark, work_dir)}/quarantine/records"
    )


def batch_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records in each batch by outcome, with exactly one outcome per record.

    A record fails one of three counter validation rules, has observed spend, is imputed at one of four median
    levels, or has no median available.
    """
    return records.audit_batches(tables.delivery_records(spark, data_dir))


def field_completeness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, blank and invalid values per batch and field, alongside the field's baseline null rate.

    A batch can arrive on time and still be missing an entire column.
    """
    return records.field_completeness(tables.delivery_records(spark, data_dir))


def resent_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exact duplicate records within and across batches. The transform does not deduplicate them."""
    return records.find_duplicate_records(tables.delivery_records(spark, data_dir))


def ad_brand_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ads with multiple brands, reporting each brand's share and flagging the most frequent one."""
    return records.ad_brand_conflicts(tables.delivery_records(spark, data_dir))


def zero_click_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the bias in each campaign's metrics caused by dropping zero-click records.

    Dropping them overstates the click-through rate and understates spend.
    """
    return records.zero_click_bias(tables.delivery_records(spark, data_dir))


def impute_spend_across_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the records as the transform does, but impute missing spend from medians across all batches.

    This recovers batches with no spend values. ``spend_source`` and ``donors`` (the median's sample size)
    indicate how reliable each value is.
    """
    imputed = fill_nulls_with_medians(
        clean(tables.delivery_records(spark, data_dir)), scope=()
    )
    return drop_unimputed_rows(imputed).select(
        *CLEANED_SCHEMA.names, "spend_source", "donors"
    )


def rescue_spendless_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute spend from historical medians for records that the transform drops for having no batch median."""
    lookups = materialize(
        spend_lookups(tables.delivery_history(spark, data_dir)), "spend-lookups"
    )
    dropped = records.find_unimputable_records(
        clean(tables.delivery_records(spark, data_dir))
    )
    return drop_unimputed_rows(impute_from_lookups(dropped, lookups)).select(
        *CLEANED_SCHEMA.names, "spend_source"
    )


def imputed_spend_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each campaign's spend that is imputed and should not be billed as actual spend."""
    return estimates.imputed_spend_share(
        clean(tables.delivery_records(spark, data_dir))
    )


def imputation_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the imputation error of each median level using leave-one-out validation on observed spend."""
    return estimates.imputation_backtest(
        clean(tables.delivery_records(spark, data_dir))
    )


def repair_unknown_brands(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write a copy of the history with unknown brands replaced by each ad's most frequent brand."""
    repaired = repairs.repair_unknown_brands(tables.delivery_history(spark, data_dir))
    return parquet.create(
        repaired, f"{resolve_work_dir(spark, work_dir)}/repaired_facts"
    )


def repair_unknown_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most likely complete location and the candidate count for each incomplete location."""
    return repairs.place_completions(tables.delivery_history(spark, data_dir))


def complete_unknown_places(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write a copy of the history with incomplete locations filled in where exactly one candidate matches."""
    facts = tables.delivery_history(spark, data_dir)
    completed = repairs.fill_unknown_locations(
        facts, materialize(repairs.place_completions(facts), "place-completions")
    )
    return parquet.create(
        completed, f"{resolve_work_dir(spark, work_dir)}/completed_facts"
    )
