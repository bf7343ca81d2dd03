"""Coverage and accuracy metrics for spend imputation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelmill.functions.numbers import safe_divide
from funnelmill.operators.imputation import (
    OBSERVED,
    donors,
    fill_nulls_with_medians,
    with_first_level_statistics,
)
from funnelmill.operators.order_statistics import OrderStatisticsSpec


def imputed_spend_share(cleaned_records: DataFrame) -> DataFrame:
    """Summarize observed and imputed rows and spend per campaign, and count rows dropped for having no median."""
    is_observed = F.col("spend_source") == OBSERVED
    is_imputed = F.col("spend_source") != OBSERVED

    def sum_spend_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("spend")).otherwise(0.0))

    return (
        fill_nulls_with_medians(cleaned_records)
        .groupBy("campaign_id")
        .agg(
            F.count_if(is_observed).alias("observed_rows"),
            F.count_if(is_imputed).alias("imputed_rows"),
            F.count_if(F.isnull("spend_source")).alias("dropped_rows"),
            sum_spend_if(is_observed).alias("observed_spend"),
            sum_spend_if(is_imputed).alias("imputed_spend"),
            safe_divide(
                sum_spend_if(is_imputed),
                sum_spend_if(is_observed) + sum_spend_if(is_imputed),
            ).alias("imputed_share"),
        )
    )


def leave_one_out_estimates(
    cleaned_records: DataFrame, max_group_rows: int | None = None
) -> DataFrame:
    """Return each donor record with the ``estimate`` and ``level`` imputed from the other donors in its batch.

    With one of n values held out, the lower median is the value at position floor(n / 2), or the next value
    if the held-out value is less than or equal to it. Each group therefore needs only two order statistics.
    """
    positions = {
        "middle": lambda n: F.shiftright(n, 1),
        "next": lambda n: F.shiftright(n, 1) + 1,
    }
    donors_with_stats = with_first_level_statistics(
        donors(cleaned_records),
        OrderStatisticsSpec("spend", positions),
        max_group_rows=max_group_rows,
    )
    estimate = F.when(F.col("spend") <= F.col("middle"), F.col("next")).otherwise(
        F.col("middle")
    )
    return donors_with_stats.select(
        *cleaned_records.columns, "level", estimate.alias("estimate")
    )


def imputation_backtest(cleaned_records: DataFrame) -> DataFrame:
    """Report :func:`leave_one_out_estimates` error per arrival date and level (``none`` if no level applies)."""
    return (
        leave_one_out_estimates(cleaned_records)
        .groupBy("partition_date", F.coalesce("level", F.lit("none")).alias("level"))
        .agg(
            F.count("*").alias("records"),
            F.sum("spend").alias("actual_spend"),
            F.sum("estimate").alias("estimated_spend"),
            F.avg(F.abs(F.col("estimate") - F.col("spend"))).alias("mean_abs_error"),
        )
    )
