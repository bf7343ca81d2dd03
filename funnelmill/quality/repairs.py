"""Fact table repairs: infer missing values from other rows and deduplicate replayed batches."""

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelmill.functions.generators import explode_range
from funnelmill.functions.numbers import array_gcd
from funnelmill.functions.text import has_known_values
from funnelmill.operators.batches import in_batches, list_batches
from funnelmill.operators.ranking import top_k
from funnelmill.operators.skew import look_up
from funnelmill.schema import BATCH_COLUMNS, GEO_COLUMNS
from funnelmill.workspace import materialize

_COPIES_PER_CHUNK = 10_000


def repair_unknown_brands(facts: DataFrame) -> DataFrame:
    """Fill unknown brands with the ad's most frequent brand and flag those rows as ``brand_repaired``."""
    ad_brand_counts = (
        facts.filter(has_known_values("ad_id", "brand"))
        .groupBy("ad_id", "brand")
        .count()
    )
    top_brands = top_k(
        ad_brand_counts, ["ad_id"], [F.desc("count"), "brand"], 1
    ).select("ad_id", F.col("brand").alias("main"))
    # Join only the rows with an unknown brand.
    repaired_facts = (
        look_up(
            facts.filter(~has_known_values("brand")),
            materialize(top_brands, "main-brands"),
            ["ad_id"],
        )
        .withColumns(
            {
                "brand": F.coalesce("main", "brand"),
                "brand_repaired": F.isnotnull("main"),
            }
        )
        .drop("main")
    )
    return (
        facts.filter(has_known_values("brand"))
        .withColumn("brand_repaired", F.lit(False))
        .unionByName(repaired_facts)
    )


def place_completions(facts: DataFrame) -> DataFrame:
    """For each incomplete location, count the matching complete locations and return the most frequent one.

    Each complete location is exploded into join keys with different levels masked, which turns the partial
    match into an equi-join. A location with neither city nor zipcode has no candidates.
    """
    locations = materialize(
        facts.groupBy(*GEO_COLUMNS).agg(F.count("*").alias("fact_rows")), "places"
    )
    masked_keys = [
        F.array(
            *(
                F.col(level) if level in unmasked_levels else F.lit(None)
                for level in GEO_COLUMNS
            )
        )
        for size in range(1, len(GEO_COLUMNS))
        for unmasked_levels in itertools.combinations(GEO_COLUMNS, size)
        if "city" in unmasked_levels or "zipcode" in unmasked_levels
    ]
    candidates = (
        locations.filter(has_known_values(*GEO_COLUMNS))
        .withColumn("pattern", F.explode(F.array(*masked_keys)))
        .groupBy("pattern")
        .agg(
            F.count("*").alias("candidates"),
            F.min(F.struct(-F.col("fact_rows"), *GEO_COLUMNS)).alias("best"),
        )
    )
    join_key = F.array(
        *(F.when(has_known_values(level), F.col(level)) for level in GEO_COLUMNS)
    )
    incomplete_locations = locations.filter(~has_known_values(*GEO_COLUMNS)).withColumn(
        "pattern", join_key
    )
    return incomplete_locations.join(candidates, "pattern", "left").select(
        *locations.columns,
        F.zeroifnull("candidates").alias("candidates"),
        *(F.col("best")[level].alias(f"best_{level}") for level in GEO_COLUMNS),
    )


def fill_unknown_locations(facts: DataFrame, completions: DataFrame) -> DataFrame:
    """Fill locations with exactly one :func:`place_completions` candidate and flag them as ``place_repaired``."""
    best_match_columns = [f"best_{level}" for level in GEO_COLUMNS]
    unique_matches = completions.filter("candidates = 1").select(
        *GEO_COLUMNS, *best_match_columns
    )
    repaired_facts = (
        look_up(
            facts.filter(~has_known_values(*GEO_COLUMNS)), unique_matches, GEO_COLUMNS
        )
        .withColumns(
            {level: F.coalesce(f"best_{level}", level) for level in GEO_COLUMNS}
        )
        .withColumn("place_repaired", F.isnotnull("best_country"))
        .drop(*best_match_columns)
    )
    return (
        facts.filter(has_known_values(*GEO_COLUMNS))
        .withColumn("place_repaired", F.lit(False))
        .unionByName(repaired_facts)
    )


def count_duplicates(facts: DataFrame) -> DataFrame:
    """Return each distinct row with its occurrence count in ``copies``."""
    return facts.groupBy(*facts.columns).agg(F.count("*").alias("copies"))


def batch_loads(facts: DataFrame) -> DataFrame:
    """Return each batch's row count, spend and load count, inferred as the GCD of its rows' occurrence counts.

    Counting hashes rules out replays for most batches, since hash collisions can only increase the GCD. The rest
    are checked by comparing full rows. The result is materialized eagerly, so it stays valid after a repair.
    """
    hashed_rows = facts.select(
        *BATCH_COLUMNS, "spend", F.xxhash64(*facts.columns).alias("hash")
    )
    estimated_loads = materialize(_infer_load_counts(hashed_rows), "batch-loads")
    replay_candidates = facts.filter(
        in_batches(list_batches(estimated_loads.filter("loads > 1")))
    )
    return estimated_loads.filter("loads = 1").unionByName(
        materialize(_infer_load_counts(replay_candidates), "batch-loads")
    )


def deduplicate_replayed_batches(facts: DataFrame, load_counts: DataFrame) -> DataFrame:
    """Return a single load's rows for each batch in ``load_counts``, preserving duplicates within that load."""
    row_counts = count_duplicates(facts).join(
        load_counts.select(*BATCH_COLUMNS, "loads"), list(BATCH_COLUMNS)
    )
    single_load_counts = row_counts.withColumn("copies", F.expr("copies div loads"))
    # A row's copy count is unbounded, so generate the copies in chunks that are distributed across tasks.
    chunks = single_load_counts.withColumn(
        "chunk", explode_range(F.ceil(F.col("copies") / _COPIES_PER_CHUNK))
    )
    chunk_size = F.least(
        F.col("copies") - F.col("chunk") * _COPIES_PER_CHUNK, F.lit(_COPIES_PER_CHUNK)
    )
    repartitioned = chunks.repartition(
        facts.sparkSession.sparkContext.defaultParallelism
    )
    return repartitioned.withColumn("copy", explode_range(chunk_size)).select(
        *facts.columns
    )


def _infer_load_counts(df: DataFrame) -> DataFrame:
    # Counts that sum to n have at most sqrt(2n) distinct values, so the collect_set result stays small.
    return (
        count_duplicates(df)
        .groupBy(*BATCH_COLUMNS)
        .agg(
            array_gcd(F.collect_set("copies")).alias("loads"),
            F.sum("copies").alias("fact_rows"),
            F.sum(F.col("spend") * F.col("copies")).alias("spend"),
        )
    )
