import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from funnelmill.llm import queries
from funnelmill.llm.multi_index import Coder, MultiIndex
from funnelmill.llm.neighbours import (
    find_exact_neighbours,
    find_approximate_neighbours,
    compute_recall,
)

VECTORS_SCHEMA = "vec_id long, embedding array<double>, shard int"


@pytest.mark.parametrize("at_least", [1, 7, 300, 5000])
def test_probing_finds_all_codes_within_hamming_radius(at_least):
    codes = np.random.default_rng(0).integers(0, 1 << 9, (2000, 4)).astype(np.uint16)
    index = MultiIndex(codes, 9)
    for query_code in codes[:20] ^ np.uint16(5):
        distances = np.bitwise_count(codes ^ query_code).sum(1)
        row_indices, radius = index.within(query_code, at_least)
        assert radius == np.sort(distances)[:at_least][-1]
        assert row_indices.tolist() == np.flatnonzero(distances <= radius).tolist()


def test_learned_rotation_quantises_better_than_random_rotation():
    sample = np.random.default_rng(0).normal(size=(500, 8)) * np.arange(1, 9)
    random_rotation, learned_rotation = (
        Coder.fit(sample, 2, 4, iterations).projection for iterations in (0, 30)
    )
    assert learned_rotation.T @ learned_rotation == pytest.approx(np.eye(8))
    assert (
        np.abs(sample @ learned_rotation).sum() > np.abs(sample @ random_rotation).sum()
    )


def test_handles_ties_invalid_vectors_and_few_candidates(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (5, [1.0, 0.0]),
        (4, [1.0]),
        (4, [1.0, 0.0]),
        (2, [4.0, 4.0]),
    ]
    invalid_embeddings = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [*valid_rows, *enumerate(invalid_embeddings, 10), (None, [1.0, 0.0])]
    vectors_df = spark.createDataFrame([(*row, 0) for row in rows], VECTORS_SCHEMA)
    neighbours_df = find_approximate_neighbours(
        vectors_df, vectors_df.filter("vec_id = 1 OR vec_id >= 10"), shard_rows=2
    )
    assert sorted(neighbours_df.collect()) == [
        (1, 1, 4, 0.0),
        (1, 2, 5, 0.0),
        (1, 3, 2, 5.0),
    ]
    assert (
        find_approximate_neighbours(vectors_df.limit(0), vectors_df.limit(0)).collect()
        == []
    )


def test_recall_with_widely_varying_vector_norms(spark):
    rng = np.random.default_rng(1)
    embeddings = rng.normal(size=(4000, 32)) * rng.lognormal(0, 0.7, (4000, 1))
    vectors_df = spark.createDataFrame(
        pa.table({"vec_id": range(len(embeddings)), "embedding": embeddings.tolist()})
    )
    query_df = vectors_df.filter("vec_id % 200 = 0")
    assert (
        compute_recall(
            find_approximate_neighbours(vectors_df, query_df),
            find_exact_neighbours(vectors_df, query_df),
        )
        >= 0.95
    )


def test_recall_against_brute_force(spark, data_root):
    vectors_df = queries.read_table(spark, f"{data_root}/sf0.1", "embeddings")
    query_df = vectors_df.filter(F.col("vec_id") % 20 == 0)
    exact_df = find_exact_neighbours(vectors_df, query_df, shard_rows=700)
    embeddings = np.array(
        [row.embedding for row in vectors_df.orderBy("vec_id").collect()]
    )
    distances = np.sort(np.linalg.norm(embeddings - embeddings[20], axis=1))[1:11]
    assert sorted(
        row.score for row in exact_df.filter("query_id = 20").collect()
    ) == pytest.approx(distances, abs=1e-12)
    assert (
        compute_recall(
            find_approximate_neighbours(vectors_df, query_df, block_rows=60), exact_df
        )
        >= 0.95
    )
    assert (
        compute_recall(
            queries.hashed_neighbours(spark, f"{data_root}/sf0.1"),
            exact_df.filter("query_id % 100 = 0"),
        )
        >= 0.95
    )
