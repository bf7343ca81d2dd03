"""Data quality checks for raw feed records and the records rejected by the transform."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelmill.functions.numbers import safe_divide
from funnelmill.functions.text import (
    is_blank,
    has_known_values,
    parse_date,
    parse_number,
)
from funnelmill.functions.times import arrival_minute, format_batch_label
from funnelmill.operators.cleaning import (
    COUNTER_RULES,
    cast_spend,
    clean,
    fill_defaults,
    filter_funnel,
    rejection_reason,
)
from funnelmill.operators.groupings import all_grouping_keys
from funnelmill.operators.imputation import SPEND_LEVELS, resolve_imputation_levels
from funnelmill.operators.joins import null_safe_join
from funnelmill.schema import BATCH_COLUMNS, COUNTERS, FEED_FIELDS
from funnelmill.workspace import materialize

SPEND_OBSERVED = "spend_observed"
NO_MEDIAN = "no_median"


def find_rejected_records(records: DataFrame) -> DataFrame:
    """Return the original records that the transform drops, each with the first applicable ``reason``."""
    invalid_counter_records = records.withColumn("reason", rejection_reason()).filter(
        F.isnotnull("reason")
    )
    unimputable_records = find_unimputable_records(
        clean(records.withColumn("original", F.struct("*")))
    )
    return invalid_counter_records.unionByName(
        unimputable_records.select("original.*", F.lit(NO_MEDIAN).alias("reason"))
    )


def find_unimputable_records(cleaned_records: DataFrame) -> DataFrame:
    """Return cleaned records with null spend and no imputation donor in their batch."""
    # A donor at a level that includes country also matches that level without it, so these two are sufficient.
    coarsest_levels = {level: SPEND_LEVELS[level] for level in ("ad", "brand")}
    return (
        resolve_imputation_levels(
            cleaned_records, F.isnotnull("spend"), coarsest_levels
        )
        .filter(F.isnull("level"))
        .drop("level")
    )


def audit_batches(records: DataFrame) -> DataFrame:
    """Count each batch's rejected records by reason and its accepted records by spend source.

    The input is scanned once and pre-aggregated. Only donor availability matters, so no medians are computed.
    """
    reason = rejection_reason()
    initial_outcome = F.coalesce(
        reason, F.when(F.isnotnull("spend"), SPEND_OBSERVED)
    ).alias("outcome")
    keys_if_valid = [
        F.when(reason.isNull(), F.col(key)).alias(key)
        for key in all_grouping_keys(SPEND_LEVELS)
    ]
    counts = materialize(
        fill_defaults(cast_spend(records))
        .groupBy(*BATCH_COLUMNS, initial_outcome, *keys_if_valid)
        .count(),
        "outcomes",
    )

    is_donor = F.col("outcome").eqNullSafe(SPEND_OBSERVED)
    missing_spend_counts = resolve_imputation_levels(
        counts.filter(is_donor | F.isnull("outcome")), is_donor
    )
    imputation_outcome = F.coalesce(
        F.concat(F.lit("filled_"), "level"), F.lit(NO_MEDIAN)
    )
    imputation_counts = missing_spend_counts.withColumn(
        "outcome", imputation_outcome
    ).drop("level")

    outcomes = [
        *COUNTER_RULES,
        SPEND_OBSERVED,
        *(f"filled_{level}" for level in SPEND_LEVELS),
        NO_MEDIAN,
    ]
    count_exprs = [
        F.sum(F.when(F.col("outcome") == name, F.col("count")).otherwise(0)).alias(name)
        for name in outcomes
    ]
    outcome_counts = counts.filter(F.isnotnull("outcome")).unionByName(
        imputation_counts
    )
    return outcome_counts.groupBy(*BATCH_COLUMNS).agg(
        F.sum("count").alias("records"), *count_exprs
    )


def field_completeness(records: DataFrame) -> DataFrame:
    """Count null, blank and invalid values per batch and field, with the null rate of other batches as a baseline."""
    profiles = [
        F.struct(
            F.lit(field).alias("field"),
            F.count("*").alias("records"),
            F.count_if(F.isnull(field)).alias("null_values"),
            F.count_if(F.lit(False) if field in COUNTERS else is_blank(field)).alias(
                "blank_values"
            ),
            F.count_if(_is_invalid(field)).alias("invalid_values"),
        )
        for field in FEED_FIELDS
    ]
    batch_profiles = records.groupBy(*BATCH_COLUMNS).agg(
        F.array(*profiles).alias("profiles")
    )

    def sum_other_batches(column: str) -> Column:
        return F.sum(column).over(Window.partitionBy("field")) - F.col(column)

    return batch_profiles.select(*BATCH_COLUMNS, F.inline("profiles")).withColumns(
        {
            "null_share": F.col("null_values") / F.col("records"),
            "usual_null_share": F.try_divide(
                sum_other_batches("null_values"), sum_other_batches("records")
            ),
        }
    )


def find_duplicate_records(records: DataFrame) -> DataFrame:
    """Find records duplicated across all feed fields and summarize the batches that contain them.

    Duplicates are rare, so hashes are counted first and only rows with a duplicate hash are compared in full.
    """
    hashed_records = records.withColumn("hash", F.xxhash64(*FEED_FIELDS))
    duplicate_hashes = materialize(
        hashed_records.groupBy("hash").count().filter("count > 1").select("hash"),
        "repeated-hashes",
    )
    return (
        hashed_records.join(duplicate_hashes, "hash", "left_semi")
        .withColumn("minute", arrival_minute())
        .groupBy(*FEED_FIELDS)
        .agg(
            F.count("*").alias("copies"),
            F.count_distinct("minute").alias("batches"),
            format_batch_label(F.min("minute")).alias("first_batch"),
            format_batch_label(F.max("minute")).alias("last_batch"),
        )
        .filter("copies > 1")
    )


def ad_brand_conflicts(records: DataFrame) -> DataFrame:
    """For ads with multiple brands, return each brand's share of records and whether it is the most frequent."""
    ad_brand_counts = (
        records.filter(has_known_values("ad_id", "brand"))
        .groupBy("ad_id", "brand")
        .agg(F.count("*").alias("records"))
    )
    ad_stats = ad_brand_counts.groupBy("ad_id").agg(
        F.count("*").alias("brands"),
        F.sum("records").alias("ad_records"),
        F.min(F.struct(-F.col("records"), "brand"))["brand"].alias("main_brand"),
    )
    return null_safe_join(
        ad_brand_counts, ad_stats.filter("brands > 1"), ["ad_id"]
    ).select(
        *ad_brand_counts.columns,
        (F.col("records") / F.col("ad_records")).alias("share"),
        (F.col("brand") == F.col("main_brand")).alias("is_main"),
    )


def zero_click_bias(records: DataFrame) -> DataFrame:
    """Report the impressions and spend of dropped zero-click records per campaign, and CTR with and without them."""
    eligible_records = filter_funnel(records).filter("impressions > 0 AND clicks >= 0")
    is_zero_click = F.col("clicks") == 0

    def sum_if(condition: Column, value: Column) -> Column:
        return F.zeroifnull(F.sum(F.when(condition, value)))

    reported_impressions = sum_if(~is_zero_click, F.col("impressions"))
    return (
        fill_defaults(eligible_records)
        .groupBy("campaign_id")
        .agg(
            F.count_if(is_zero_click).alias("hidden_rows"),
            reported_impressions.alias("reported_impressions"),
            sum_if(is_zero_click, F.col("impressions")).alias("hidden_impressions"),
            sum_if(is_zero_click, parse_number("spend")).alias("hidden_spend"),
            safe_divide(F.sum("clicks"), reported_impressions).alias("reported_ctr"),
            safe_divide(F.sum("clicks"), F.sum("impressions")).alias("full_ctr"),
        )
    )


def _is_invalid(field: str) -> Column:
    """Check whether a non-null, non-blank value is a negative counter or an unparseable date or spend."""
    parsers = {"date": parse_date, "spend": parse_number}
    if field in COUNTERS:
        return F.col(field) < 0
    if field in parsers:
        return ~is_blank(field) & parsers[field](field).isNull()
    return F.lit(False)
