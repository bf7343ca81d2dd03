from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor

from funnelmill.llm import queries
from funnelmill.llm.segmentation import decode_piece_ids, n_best_segmentations
from funnelmill.llm.tokenizing import vocabulary_path
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose

MODEL_PATH = vocabulary_path("piece_bpe_32k.model")
PROCESSOR = SentencePieceProcessor(model_proto=Path(MODEL_PATH).read_bytes())
PIECE_TO_ID = {
    PROCESSOR.id_to_piece(piece_id): piece_id
    for piece_id in range(259, PROCESSOR.get_piece_size())
}
UNKNOWN_SCORE = min(map(PROCESSOR.get_score, PIECE_TO_ID.values())) - 10


def enumerate_segmentations(normalised):
    if not normalised:
        return {(): 0.0}
    prefixes = [
        (size, PIECE_TO_ID[normalised[:size]])
        for size in range(1, len(normalised) + 1)
        if normalised[:size] in PIECE_TO_ID
    ]
    edges = [
        (size, (piece_id,), PROCESSOR.get_score(piece_id))
        for size, piece_id in prefixes
    ]
    if normalised[0] not in PIECE_TO_ID:
        edges.append(
            (1, tuple(3 + byte for byte in normalised[0].encode()), UNKNOWN_SCORE)
        )
    suffix_paths = {
        size: enumerate_segmentations(normalised[size:]) for size, _, _ in edges
    }
    return {
        ids + suffix_ids: score + suffix_score
        for size, ids, score in edges
        for suffix_ids, suffix_score in suffix_paths[size].items()
    }


@pytest.mark.parametrize("n", [1, 3, 12])
def test_n_best_matches_exhaustive_enumeration(spark, n):
    texts = [
        None,
        "",
        "a",
        "\n",
        "the the the",
        "a  b\tc ",
        "to be or no",
        "𓀀 é1",
        "understand",
        "a b c d e f g",
    ]
    segmentations = sorted(
        n_best_segmentations(documents(spark, texts), MODEL_PATH, n).collect()
    )
    for doc_id, text in enumerate(texts):
        path_scores, rows = enumerate_segmentations(PROCESSOR.normalize(text or "")), [
            row for row in segmentations if row.doc_id == doc_id
        ]
        assert [row.score for row in rows] == sorted(
            path_scores.values(), reverse=True
        )[:n]
        assert [path_scores[tuple(row.ids)] for row in rows] == [
            row.score for row in rows
        ]
        assert [row.rank for row in rows] == list(
            range(1, len({tuple(row.ids) for row in rows}) + 1)
        )


def test_long_word_segmentation_is_independent_of_batch(spark):
    words = ["internationalisation" * 20 + letter for letter in "abcdefghijkl"]
    single_df, batch_df = (
        documents(spark, texts, partitions=1) for texts in (words[:1], words)
    )
    results = [
        n_best_segmentations(df, MODEL_PATH, 6).filter("doc_id = 0").collect()
        for df in (single_df, batch_df)
    ]
    assert results[0] == results[1] and len(results[0]) == 6


def test_every_segmentation_decodes_to_original_text(spark):
    texts = [*EDGE_CASE_TEXTS, *map(prose, range(5)), "a ▁ is read as a space"]
    encoded_df = n_best_segmentations(documents(spark, texts), MODEL_PATH)
    for row in encoded_df.withColumn(
        "text", decode_piece_ids(spark, "ids", MODEL_PATH)
    ).collect():
        assert (
            row.text
            == PROCESSOR.decode(row.ids)
            == (texts[row.doc_id] or "").replace("▁", " ")
        )
        assert row.round_trip == (row.doc_id < len(texts) - 1)


def test_decodes_special_and_invalid_ids(spark):
    id_lists = [[], [1, 272, 2], [0, 272], [35, 272], [3 + 0xFF, 272]]
    df = spark.createDataFrame(
        [(ids,) for ids in [*id_lists, None, [None], [10**6]]], "ids array<int>"
    )
    texts = [
        text
        for (text,) in df.select(decode_piece_ids(spark, "ids", MODEL_PATH)).collect()
    ]
    assert texts == [
        "",
        *map(PROCESSOR.decode, id_lists[1:]),
        None,
        *[PROCESSOR.decode([0])] * 2,
    ]


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    assert (
        n_best_segmentations(
            documents(spark, ["word"] * 3, [1, 1, None]), MODEL_PATH, 2
        ).count()
        == 6
    )
    assert n_best_segmentations(documents(spark, []), MODEL_PATH).collect() == []


def test_all_sample_documents_round_trip(spark, sample_dir):
    assert queries.piece_segmentation(spark, sample_dir).select(
        "round_trip"
    ).distinct().collect() == [(True,)]
