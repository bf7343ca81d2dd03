"""Transformation of feed records into fact table rows."""

from collections.abc import Collection

from pyspark.sql import DataFrame

from funnelmill.functions.rates import row_rates
from funnelmill.operators.cleaning import DefaultDate, clean
from funnelmill.operators.imputation import impute_hierarchical
from funnelmill.schema import CLEANED_SCHEMA, FACTS_SCHEMA


def with_row_rates(cleaned_df: DataFrame) -> DataFrame:
    """Add the four rounded rates to records with spend populated, and select columns in fact table order."""
    return cleaned_df.withColumns(row_rates()).select(*FACTS_SCHEMA.names)


def enrich(
    cleaned_df: DataFrame, batch_row_counts: Collection[int] | None = None
) -> DataFrame:
    """Convert cleaned records to fact rows by imputing spend from per-batch medians and adding the rates.

    Each output partition holds whole batches or large chunks of them, so the result can be written without a shuffle.
    Pass ``batch_row_counts``, if known, to save a scan.
    """
    return with_row_rates(
        impute_hierarchical(
            cleaned_df.select(*CLEANED_SCHEMA.names), scope_rows=batch_row_counts
        )
    )


def process(records: DataFrame, default_date: DefaultDate = None) -> DataFrame:
    """Clean and enrich any number of batches at once. Each batch is processed independently."""
    return enrich(clean(records, default_date))
