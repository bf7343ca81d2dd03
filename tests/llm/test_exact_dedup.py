import hashlib
from collections import Counter

import duckdb
import pytest

from funnelmill.llm import queries
from funnelmill.llm.documents import select_surviving_rows
from funnelmill.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from funnelmill.session import changed_settings
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose
from tests.support import get_physical_plan

TEXTS = [
    *EDGE_CASE_TEXTS,
    "TWO  words",
    "Two Words",
    "É",
    "é",
    "Éa",
    "ÉA",
    *[prose(seed % 7) for seed in range(40)],
]


@pytest.mark.parametrize(
    "keep, fan_in, digest_bits", [("smallest", 2, 64), ("largest", 4, 1)]
)
def test_duplicate_groups_match_brute_force_despite_hash_collisions(
    spark, keep, fan_in, digest_bits
):
    ids = [7 * i % len(TEXTS) - 20 for i in range(len(TEXTS))]
    normalized_texts = {
        doc_id: (text or "").encode().lower() for doc_id, text in zip(ids, TEXTS)
    }
    expected = set()
    for doc_id, text in normalized_texts.items():
        group_ids = [other_id for other_id in ids if normalized_texts[other_id] == text]
        canonical_id = min(group_ids) if keep == "smallest" else max(group_ids)
        expected.add(
            (
                doc_id,
                canonical_id,
                len(group_ids),
                doc_id == canonical_id,
                hashlib.sha256(text).hexdigest(),
            )
        )
    result_df = find_exact_duplicates(
        documents(spark, TEXTS, ids, partitions=7), keep, fan_in, digest_bits
    )
    assert Counter(row[:5] for row in result_df.collect()) == Counter(expected)


def test_keeps_one_row_per_text_with_duplicate_rows_and_null_ids(spark):
    docs_df = documents(
        spark,
        ["a", "a", "A", "b", "b", "c", None, ""],
        [1, 1, None, None, None, 1, 5, 5],
    )
    assert find_exact_duplicates(docs_df).filter("kept").count() == 4
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert Counter(
        (row.doc_id, row.text or "") for row in deduplicated_df.collect()
    ) == Counter([(1, "a"), (None, "b"), (1, "c"), (5, "")])


def test_dropping_duplicates_shuffles_documents_once(spark, sample_dir):
    docs_df = queries.read_table(spark, sample_dir, "documents")
    with changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_physical_plan(
            select_surviving_rows(
                docs_df, spark.createDataFrame([(1, 2)], "doc_id long, text_hash long")
            )
        )
    assert plan.count(") Exchange") == 2


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(documents(spark, [])).collect() == []


def test_query_matches_reference_sql_without_python_udfs(spark, sample_dir):
    result_df = queries.exact_dedup(spark, sample_dir)
    plan = get_physical_plan(result_df)
    assert "SortAggregate" in plan and not any(
        keyword in plan for keyword in ("Python", "Arrow", "Pandas")
    )
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW documents AS FROM '{sample_dir}/documents.parquet'"
    )
    assert sorted(map(tuple, result_df.collect())) == sorted(
        connection.sql(queries.EXACT_DEDUP_SQL).fetchall()
    )
