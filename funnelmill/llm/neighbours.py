"""Approximate nearest neighbour search by multi-index hashing, reranked by exact Euclidean distance.

Vectors are hash-partitioned into shards of bounded size, and queries into blocks. For each (shard, block) pair, all
codes within a Hamming radius of a query are retrieved from the shard's index and reranked using the float vectors.

Vectors are skipped if they are null or all zeros, contain a null or non-finite component, or have no id. Shorter
vectors are zero-padded. If several rows share an id, the nearest is used. Other columns are ignored.
"""

from collections.abc import Callable, Iterable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from funnelmill.functions.generators import explode_range
from funnelmill.llm.arrays import (
    lengths_to_parent_indices,
    group_indices_by_label,
    concat_ranges,
)
from funnelmill.llm.multi_index import Coder, MultiIndex
from funnelmill.llm.sampling import sample_bottom_k, uniform
from funnelmill.llm.tasks import ship_library

# Takes a shard's vectors and a block's queries, and returns each query's candidate row indices in the shard.
CandidateGenerator = Callable[[np.ndarray, np.ndarray], Iterable[np.ndarray]]

# Maximum ratio between the largest and smallest vector norm within a band.
_NORM_BAND_RATIO = 1.4

_NEIGHBOUR_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def find_approximate_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    candidate_factor: int = 30,
    num_substrings: int = 20,
    substring_bits: int = 13,
    max_fit_samples: int = 4_096,
    shard_rows: int = 32_768,
    block_rows: int = 16_384,
) -> DataFrame:
    """Return each query's approximate ``k`` nearest neighbours as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs have ``vec_id`` and ``embedding`` columns, and a query never matches its own id. ``score`` is the
    distance, and ties are broken by the smaller id. In each shard the Hamming radius grows until it contains
    ``candidate_factor * k`` codes, and every code within it is a candidate. The rotations are fitted on at most
    ``max_fit_samples`` vectors. The result is empty if either input is empty.
    """
    vectors = _filter_valid_vectors(vectors)
    queries = _filter_valid_vectors(queries)
    sample = sample_bottom_k(
        vectors, uniform(F.xxhash64("vec_id")), max_fit_samples, vectors.count()
    ).toArrow()

    def make_candidate_generator(dimensions: int) -> CandidateGenerator:
        sample_matrix = (
            _to_embedding_matrix(sample, dimensions)
            if len(sample)
            else np.zeros((1, dimensions))
        )
        return partial(
            _generate_candidates,
            Coder.fit(sample_matrix, num_substrings, substring_bits),
            candidate_factor * k + 1,
        )

    return _search_top_k(
        vectors, queries, k, make_candidate_generator, shard_rows, block_rows
    )


def find_exact_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 10, shard_rows: int = 32_768
) -> DataFrame:
    """Compute the ground truth for :func:`find_approximate_neighbours` by brute-force search."""

    def select_all_rows(shard: np.ndarray, block: np.ndarray) -> Iterable[np.ndarray]:
        return [np.arange(len(shard))] * len(block)

    return _search_top_k(
        _filter_valid_vectors(vectors),
        _filter_valid_vectors(queries),
        k,
        lambda _: select_all_rows,
        shard_rows,
        block_rows=256,
    )


def compute_recall(approximate: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of ``exact`` neighbours that appear in ``approximate``, or 1 if ``exact`` is empty."""
    hits = exact.join(
        approximate.select("query_id", "vec_id", F.lit(1).alias("hit")),
        ["query_id", "vec_id"],
        "left",
    )
    return hits.agg(F.coalesce(F.avg(F.zeroifnull("hit")), F.lit(1.0))).first()[0]


def _generate_candidates(
    coder: Coder, at_least: int, shard: np.ndarray, block: np.ndarray
) -> Iterable[np.ndarray]:
    """Yield each query's candidate rows. Codes capture only direction, so each band of centred norms has its own index."""
    log_norms = np.log(np.linalg.norm(shard - coder.centre, axis=1).clip(1e-300, 1e300))
    bands = np.rint((log_norms - np.median(log_norms)) / np.log(_NORM_BAND_RATIO))
    indexes = [
        (rows, MultiIndex(coder.encode(shard[rows]), coder.substring_bits))
        for _, rows in group_indices_by_label(bands)
    ]
    for code in coder.encode(block):
        yield np.concatenate(
            [rows[index.within(code, at_least)[0]] for rows, index in indexes]
        )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    return vectors.filter(is_valid).select(
        F.col("vec_id").cast("long").alias("vec_id"), "embedding"
    )


def _to_embedding_matrix(table: pa.Table, dimensions: int) -> np.ndarray:
    embeddings = table["embedding"].combine_chunks()
    lengths = embeddings.value_lengths().to_numpy()
    matrix = np.zeros((len(table), dimensions))
    matrix[lengths_to_parent_indices(lengths), concat_ranges(0, lengths)] = (
        embeddings.flatten().to_numpy()
    )
    return matrix


def _search_top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    make_candidate_generator: Callable[[int], CandidateGenerator],
    shard_rows: int,
    block_rows: int,
) -> DataFrame:
    shapes = [
        df.agg(F.count("*"), F.max(F.size("embedding"))).first()
        for df in (vectors, queries)
    ]
    num_shards = shapes[0][0] // shard_rows + 1
    num_blocks = shapes[1][0] // block_rows + 1
    dimensions = max(max_length or 1 for _, max_length in shapes)
    generate_candidates = make_candidate_generator(dimensions)
    num_partitions = min(
        4 * num_shards * num_blocks,
        int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )

    def rerank(shard: pa.Table, block: pa.Table) -> pa.Table:
        results = [_NEIGHBOUR_SCHEMA.empty_table()]
        if len(shard) and len(block):
            ids = shard["vec_id"].to_numpy()
            shard_matrix = _to_embedding_matrix(shard, dimensions)
            query_matrix = _to_embedding_matrix(block, dimensions)
            for query_id, query, rows in zip(
                block["vec_id"].to_numpy(),
                query_matrix,
                generate_candidates(shard_matrix, query_matrix),
            ):
                rows = rows[ids[rows] != query_id]
                distances = np.sqrt(np.square(shard_matrix[rows] - query).sum(1))
                order = np.lexsort((ids[rows], distances))
                top_k = order[
                    np.sort(np.unique(ids[rows[order]], return_index=True)[1])[:k]
                ]
                results.append(
                    pa.table(
                        [
                            np.full(len(top_k), query_id),
                            ids[rows[top_k]],
                            distances[top_k],
                        ],
                        _NEIGHBOUR_SCHEMA,
                    )
                )
        return pa.concat_tables(results).combine_chunks()

    def replicate_and_group(
        df: DataFrame,
        bucket_col: str,
        num_buckets: int,
        replica_col: str,
        num_replicas: int,
    ) -> GroupedData:
        bucket = F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(num_buckets)).alias(
            bucket_col
        )
        replicated = df.select(
            "*",
            bucket,
            explode_range(F.lit(num_replicas).cast("long")).alias(replica_col),
        )
        return replicated.repartition(num_partitions, "shard", "block").groupBy(
            "shard", "block"
        )

    ship_library(vectors.sparkSession)
    cogrouped = replicate_and_group(
        vectors, "shard", num_shards, "block", num_blocks
    ).cogroup(replicate_and_group(queries, "block", num_blocks, "shard", num_shards))
    shard_results = cogrouped.applyInArrow(
        rerank, "query_id long, vec_id long, score double"
    )
    deduplicated = shard_results.groupBy("query_id", "vec_id").agg(
        F.min("score").alias("score")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    return deduplicated.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(F.col("rank") <= k)
