import math

import pytest

from funnelmill.llm import queries
from funnelmill.llm.toxicity import (
    drop_toxic,
    find_toxic_sentences,
    score_toxicity,
    split_sentences,
    train_toxicity_model,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose

# Synthetic stand-in for a toxic sentence.
INSULT = "You Grumblewort snork!"
LABELS_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        f"{prose(seed, seed)}. {INSULT * (seed % 4 == 0)} {prose(-seed, 20)}"
        for seed in range(120)
    ]
    labels = [
        *((seed, int(seed % 4 == 0)) for seed in range(120)),
        (120, 1),
        (121, None),
        (None, 1),
        (1, 0),
    ]
    return train_toxicity_model(
        documents(spark, [*texts, None, "x"]),
        spark.createDataFrame(labels, LABELS_SCHEMA),
    )


def test_splits_sentences_at_terminal_punctuation_and_line_breaks():
    texts = ["Pi is 3.14 here. Écoute!\n\n  no stop", "", "... 你好。再见"]
    spans = split_sentences(texts)
    sentences = [
        texts[text_index][start : start + length]
        for text_index, start, length in zip(*spans[:3])
    ]
    assert sentences == ["Pi is 3.14 here.", "Écoute!", "no stop", "你好。", "再见"]


def test_locates_toxic_sentence_from_document_level_labels(spark, model):
    text = f"{prose(500, 5000)}. {INSULT} The end."
    (toxic_sentence,) = find_toxic_sentences(
        documents(spark, [prose(501), text, None]), model
    ).collect()
    assert toxic_sentence[:3] == (1, text.index(INSULT), INSULT)


def test_document_score_is_noisy_or_of_sentence_scores(spark, model):
    docs_df = documents(spark, ["A snork. Fine. You there."])
    sentences = find_toxic_sentences(docs_df, model, threshold=0).collect()
    assert len(sentences) == 3
    assert score_toxicity(docs_df, model).first().score == pytest.approx(
        1 - math.prod(1 - row.score for row in sentences)
    )


def test_edge_case_rows_are_not_flagged_as_toxic(spark, model):
    docs_df = documents(
        spark, [*EDGE_CASE_TEXTS, INSULT.upper()], [0, 1, 2, 3, 3, None, 6, 7, 8, 9]
    )
    scores = dict(score_toxicity(docs_df, model).collect())
    assert scores[0] == scores[1] == scores[2] == 0 and scores[9] > 0.9
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns and filtered_df.count() == len(
        EDGE_CASE_TEXTS
    )


def test_handles_empty_labels_and_empty_input(spark):
    docs_df = documents(spark, [INSULT])
    untrained_model = train_toxicity_model(
        docs_df, spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert score_toxicity(docs_df, untrained_model).first().score < 1e-6
    assert score_toxicity(documents(spark, []), untrained_model).collect() == []


def test_held_out_precision_and_recall(spark, data_root):
    predictions_df = queries.toxicity(spark, f"{data_root}/sf0.1").filter("held_out")
    labelled_pdf = predictions_df.join(
        queries.read_table(spark, f"{data_root}/sf0.1", "labels"), "doc_id"
    ).toPandas()
    true_positives = (labelled_pdf.toxic & labelled_pdf.predicted).sum()
    assert (
        true_positives / labelled_pdf.predicted.sum() > 0.9
        and true_positives / labelled_pdf.toxic.sum() > 0.85
    )
