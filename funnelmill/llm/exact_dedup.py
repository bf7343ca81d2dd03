"""Exact deduplication by a tree merge of sorted digest runs, using only built-in Spark functions.

Each input partition is a leaf that reduces its documents to a run of entries sorted by a 64-bit digest. In each
round of a binomial tree of radix ``fan_in``, sibling runs are shuffled and merged into their parent. A parent is
partitioned into ``fan_in`` times as many digest ranges as a child, so the root has the same parallelism as the
leaves. No text is shuffled, and a duplicate group contributes one entry per run regardless of its size.
"""

from string import ascii_lowercase, ascii_uppercase
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelmill.llm.documents import select_surviving_rows, text_hash, select_doc_texts
from funnelmill.workspace import materialize

# To guard against digest collisions, entries are merged only if their length and SHA-256 also match.
_DEDUP_KEY = ["digest", "text_bytes", "sha256"]


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z in ``text``, leaving all other characters unchanged."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def find_exact_duplicates(
    docs: DataFrame,
    keep: Literal["smallest", "largest"] = "smallest",
    fan_in: int = 8,
    digest_bits: int = 64,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` and ``text_hash`` for each row.

    Texts are duplicates if they are identical after lowercasing A-Z; null is treated as empty. Exactly one row per
    group is marked ``kept``, even if rows repeat: the one with the smallest or largest id, depending on ``keep``.
    A null id is kept only if its group has no non-null id. Other columns are ignored, and empty input gives empty
    output. Neither ``fan_in``, which must be a power of two, nor ``digest_bits`` affects the result.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}.")
    if fan_in < 2 or fan_in.bit_count() != 1:
        raise ValueError("fan_in must be a power of two, and at least 2.")
    entries = materialize(
        _build_digest_entries(select_doc_texts(docs), keep, digest_bits), "digests"
    )
    max_leaf_id = entries.agg(F.max("leaf")).first()[0] or 0
    leaves = _merge_runs(entries.withColumn("group_size", F.lit(1)), ["leaf"])
    duplicate_groups = _tree_merge(leaves, max_leaf_id, fan_in).filter("group_size > 1")

    # Join back through the leaves to limit skew: a hot key stays split across its input partitions.
    leaf_winners = leaves.select("leaf", "sha256").join(
        duplicate_groups.select("sha256", "candidate", "group_size"), "sha256"
    )
    joined = entries.join(
        leaf_winners.withColumnRenamed("candidate", "winner"),
        ["leaf", "sha256"],
        "left",
    )
    winner = F.coalesce("winner", "candidate")
    return joined.select(
        F.col("candidate.doc_id").alias("doc_id"),
        winner["doc_id"].alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (winner["row"] == F.col("candidate.row")).alias("kept"),
        F.lower(F.hex("sha256")).alias("text_sha256"),
        "text_hash",
    )


def drop_exact_duplicates(
    docs: DataFrame, keep: Literal["smallest", "largest"] = "smallest"
) -> DataFrame:
    """Return the rows of ``docs`` that :func:`find_exact_duplicates` marks as kept, with all their columns."""
    return select_surviving_rows(docs, find_exact_duplicates(docs, keep).filter("kept"))


def _build_digest_entries(texts: DataFrame, keep: str, digest_bits: int) -> DataFrame:
    """Build one digest entry per row. In each duplicate group, the row with the smallest ``candidate`` is kept."""
    doc_id = F.col("doc_id")
    candidate = F.struct(
        doc_id.isNull().alias("unnamed"),
        (doc_id if keep == "smallest" else F.bitwise_not(doc_id)).alias("rank"),
        F.monotonically_increasing_id().alias("row"),
        doc_id,
    )
    return texts.select(
        "doc_id", text_hash(), lower_ascii(F.col("text")).alias("normal")
    ).select(
        F.spark_partition_id().alias("leaf"),
        F.shiftleft(F.xxhash64("normal"), 64 - digest_bits).alias("digest"),
        F.octet_length("normal").alias("text_bytes"),
        F.unhex(F.sha2("normal", 256)).alias("sha256"),
        candidate.alias("candidate"),
        "text_hash",
    )


def _tree_merge(leaves: DataFrame, max_leaf_id: int, fan_in: int) -> DataFrame:
    """Merge runs until one remains. Each round partitions by fewer run id bits and more high digest bits."""
    bits_per_round = fan_in.bit_length() - 1
    runs = leaves.withColumnRenamed("leaf", "run")
    for merged_bits in range(
        bits_per_round,
        max(max_leaf_id.bit_length(), 1) + bits_per_round,
        bits_per_round,
    ):
        parent_keys = {
            "run": F.shiftright("run", bits_per_round),
            "range": F.shiftrightunsigned("digest", 64 - merged_bits),
        }
        runs = _merge_runs(
            runs.withColumns(parent_keys).repartition("run", "range"), ["run", "range"]
        )
    return runs


def _merge_runs(entries: DataFrame, run_cols: list[str]) -> DataFrame:
    """Sort each run by digest and aggregate duplicate entries into their smallest candidate and total group size."""
    sorted_entries = entries.sortWithinPartitions(*run_cols, *_DEDUP_KEY)
    return sorted_entries.groupBy(*run_cols, *_DEDUP_KEY).agg(
        F.min("candidate").alias("candidate"), F.sum("group_size").alias("group_size")
    )
