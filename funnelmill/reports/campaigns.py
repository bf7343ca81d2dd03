"""Campaign overlap, connected components and spend allocation based on shared ads."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelmill.functions.numbers import safe_divide
from funnelmill.functions.text import has_known_values
from funnelmill.operators.graph import find_component_roots
from funnelmill.operators.joins import null_safe_join, self_join_pairs
from funnelmill.reports.performance import aggregate_totals
from funnelmill.schema import PLACEHOLDERS
from funnelmill.workspace import materialize


def campaign_ad_overlap(facts: DataFrame) -> DataFrame:
    """Count the shared ads and shared (ad, country, day) slots for each pair of campaigns with an ad in common.

    The self-join produces one row per campaign pair and shared ad. Active days are encoded as bitmaps, one
    per country and 64-day block, so days and countries don't increase the join's cardinality.
    """
    campaign_ads = materialize(
        _build_activity_bitmaps(facts.filter(has_known_values("campaign_id", "ad_id"))),
        "campaign-ads",
    )
    ad_counts = campaign_ads.groupBy("campaign_id").agg(F.count("*").alias("ads"))
    pairs = self_join_pairs(
        null_safe_join(campaign_ads, ad_counts, ["campaign_id"]), "ad_id", "campaign_id"
    )
    overlaps = pairs.groupBy(
        F.col("a.campaign_id").alias("campaign_a"),
        F.col("b.campaign_id").alias("campaign_b"),
        F.col("a.ads").alias("ads_a"),
        F.col("b.ads").alias("ads_b"),
    ).agg(
        F.count("*").alias("shared_ads"),
        F.sum(_count_common_bits(F.col("a.slots"), F.col("b.slots"))).alias(
            "shared_slots"
        ),
    )
    jaccard = F.col("shared_ads") / (
        F.col("ads_a") + F.col("ads_b") - F.col("shared_ads")
    )
    return overlaps.select(
        "campaign_a",
        "campaign_b",
        "ads_a",
        "ads_b",
        "shared_ads",
        jaccard.alias("jaccard"),
        "shared_slots",
    )


def campaign_families(facts: DataFrame) -> DataFrame:
    """Assign each campaign to a family: its connected component in the graph of campaigns linked by shared ads."""
    known_facts = facts.filter(has_known_values("campaign_id", "ad_id"))
    campaign_ads = materialize(
        known_facts.groupBy("campaign_id", "ad_id").agg(F.sum("spend").alias("spend")),
        "campaign-ads",
    )
    # Linking each campaign to the ad's smallest campaign ID gives the same components as linking every pair.
    anchors = campaign_ads.groupBy("ad_id").agg(F.min("campaign_id").alias("anchor"))
    edges = null_safe_join(campaign_ads, anchors, ["ad_id"])
    roots = find_component_roots(edges, "campaign_id", "anchor").withColumnRenamed(
        "node", "campaign_id"
    )
    campaigns = (
        edges.groupBy("campaign_id")
        .agg(
            F.count_if(F.col("campaign_id") == F.col("anchor")).alias("ads"),
            F.sum("spend").alias("spend"),
        )
        .join(roots, "campaign_id", "left")
        .withColumn("family_id", F.coalesce("root", "campaign_id"))
    )
    family_totals = campaigns.groupBy("family_id").agg(
        F.count("*").alias("family_campaigns"),
        F.sum("ads").alias("family_ads"),
        F.sum("spend").alias("family_spend"),
    )
    return null_safe_join(
        campaigns.select("campaign_id", "family_id"), family_totals, ["family_id"]
    )


def allocate_unknown_campaign_spend(facts: DataFrame) -> DataFrame:
    """Return each campaign's direct spend plus its allocated share of the spend with an unknown campaign.

    Unassigned spend is prorated by impressions across campaigns that ran the same ad on the same day, falling
    back to any day. Spend that can't be allocated stays with the placeholder campaign.
    """
    known_campaign_id = F.when(
        has_known_values("campaign_id"), F.col("campaign_id")
    ).alias("campaign_id")
    daily_totals = materialize(
        aggregate_totals(facts, ["ad_id", "date", known_campaign_id]).drop(
            "clicks", "conversions"
        ),
        "ad-days",
    )
    allocation_rates = _unassigned_spend_per_impression(daily_totals)
    campaign_spend = null_safe_join(
        daily_totals.filter(F.isnotnull("campaign_id")),
        allocation_rates,
        ["ad_id", "date"],
    ).select(
        "campaign_id",
        F.col("spend").alias("own"),
        (F.col("impressions") * F.col("price")).alias("allocated"),
    )
    unallocated_spend = allocation_rates.filter(F.isnotnull("unclaimed")).select(
        F.lit(PLACEHOLDERS["campaign_id"]).alias("campaign_id"),
        F.lit(0.0).alias("own"),
        F.col("unclaimed").alias("allocated"),
    )
    own_spend = F.sum("own")
    allocated_spend = F.sum("allocated")
    return (
        campaign_spend.unionByName(unallocated_spend)
        .groupBy("campaign_id")
        .agg(
            own_spend.alias("own_spend"),
            allocated_spend.alias("allocated_spend"),
            (own_spend + allocated_spend).alias("total_spend"),
        )
    )


def _unassigned_spend_per_impression(daily_totals: DataFrame) -> DataFrame:
    """Compute the allocation rate per impression (``price``) and unallocated spend (``unclaimed``) per ad and day."""
    is_eligible = F.isnotnull("campaign_id") & has_known_values("ad_id")
    ad_days = daily_totals.groupBy("ad_id", "date").agg(
        F.sum(F.when(is_eligible, F.col("impressions")).otherwise(0)).alias("takers"),
        F.sum(F.when(F.isnull("campaign_id"), F.col("spend"))).alias("unassigned"),
    )
    ad_window = Window.partitionBy("ad_id")
    unassigned_spend = F.col("unassigned")
    eligible_ad_impressions = F.sum("takers").over(ad_window)
    has_same_day_match = F.isnotnull("date") & (F.col("takers") > 0)
    same_day_rate = safe_divide(
        F.zeroifnull(F.when(has_same_day_match, unassigned_spend)), "takers"
    )
    fallback_rate = safe_divide(
        F.sum(F.zeroifnull(F.when(~has_same_day_match, unassigned_spend))).over(
            ad_window
        ),
        eligible_ad_impressions,
    )
    return ad_days.select(
        "ad_id",
        "date",
        (same_day_rate + fallback_rate).alias("price"),
        F.when(eligible_ad_impressions <= 0, unassigned_spend).alias("unclaimed"),
    )


def _build_activity_bitmaps(facts: DataFrame) -> DataFrame:
    """Build ``slots`` per campaign and ad: a map from country and 64-day block to a bitmap of active days."""
    # Use string map keys because Spark hashes them, whereas struct keys are compared pairwise.
    block_key = F.concat_ws("/", F.shiftright(F.unix_date("date"), 6), "country").alias(
        "block"
    )
    day_bit = F.expr("coalesce(shiftleft(1L, pmod(unix_date(date), 64)), 0L)")
    bitmaps = facts.groupBy("campaign_id", "ad_id", block_key).agg(
        F.bit_or(day_bit).alias("days")
    )
    slots = F.map_from_entries(F.collect_list(F.struct("block", "days")))
    return bitmaps.groupBy("campaign_id", "ad_id").agg(slots.alias("slots"))


def _count_common_bits(left: Column, right: Column) -> Column:
    """Count the bits that are set under the same key in both maps."""
    common_bit_counts = F.map_zip_with(
        left, right, lambda _, a, b: F.zeroifnull(F.bit_count(a.bitwiseAND(b)))
    )
    return F.aggregate(
        F.map_values(common_bit_counts), F.lit(0), lambda acc, x: acc + x
    )
