import numpy as np
import pytest
from pyspark.sql import functions as F

from funnelmill.llm import queries
from funnelmill.llm.gru import PAD, Network
from funnelmill.llm.language_id import (
    identify_languages,
    filter_by_language_score,
    detect_language_spans,
    train_language_model,
)
from tests.llm.corpus import documents

# Sample phrases for two synthetic languages.
LATIN = "lorem ipsum dolor sit "
GREEK = "αλφα βητα γαμμα "


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        *(phrase * repeats for repeats in range(1, 9) for phrase in (LATIN, GREEK)),
        None,
        "42",
        LATIN,
    ]
    return train_language_model(
        documents(spark, texts, lang=["la", "el"] * 8 + ["la", "xx", None]), steps=30
    )


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = Network(
        *(weights.astype(float) for weights in Network.untrained(3, 2, rng))
    )
    symbols = rng.integers(0, 4, (6, 5))
    labels = rng.integers(0, 2, (6, 5))
    symbols[4:, 0] = PAD

    def loss(weights):
        label_probs = np.choose(labels, Network(*weights).probabilities(symbols))
        return -np.log(label_probs[symbols != PAD]).mean()

    for i, gradient in enumerate(network.gradients(symbols, labels)):
        delta = 1e-6 * rng.normal(size=gradient.shape)
        weights_plus, weights_minus = (
            [*network[:i], network[i] + sign * delta, *network[i + 1 :]]
            for sign in (1, -1)
        )
        assert (loss(weights_plus) - loss(weights_minus)) / 2 == pytest.approx(
            (gradient * delta).sum(), rel=1e-4
        )


def test_network_ignores_padding_and_is_bidirectional():
    network = Network.untrained(4, 3, np.random.default_rng(0))
    baseline = network.probabilities(np.array([[1], [2], [3]]))
    assert network.probabilities(np.array([[1], [2], [3], [PAD]]))[
        :, :3
    ] == pytest.approx(baseline)
    for perturbed in ([[9], [2], [3]], [[1], [2], [9]]):
        assert network.probabilities(np.array(perturbed))[:, 1] != pytest.approx(
            baseline[:, 1]
        )


def test_handles_edge_case_rows_and_classifies_full_text(spark, model):
    texts = [None, "", "12 + 3!", LATIN, LATIN, GREEK, LATIN * 300 + GREEK * 6000]
    docs_df = documents(spark, texts, [0, 1, 2, 3, 3, None, 6])
    predictions = sorted(
        identify_languages(docs_df, model).fillna({"doc_id": 5}).collect()
    )
    assert model.languages == ("el", "la")
    assert [row.lang_pred for row in predictions] == [
        "und",
        "und",
        "und",
        "la",
        "la",
        "el",
        "el",
    ]
    assert [row.score for row in predictions[:3]] == [0, 0, 0] and all(
        0.9 < row.score <= 1 for row in predictions[3:]
    )
    filtered_df = filter_by_language_score(docs_df, model)
    assert filtered_df.columns == docs_df.columns and filtered_df.count() == 4


def test_spans_split_at_language_boundary(spark, model):
    first, second = sorted(
        detect_language_spans(
            documents(spark, [LATIN * 5 + GREEK * 5, None]), model
        ).collect()
    )
    assert (first.start, first.lang_pred, second.lang_pred) == (0, "la", "el")
    assert first.length == second.start == pytest.approx(len(LATIN * 5), abs=4)
    assert second.start + second.length == len((LATIN * 5 + GREEK * 5).encode())


def test_handles_empty_training_set_and_empty_input(spark):
    untrained_model = train_language_model(documents(spark, [], lang=[]))
    assert identify_languages(documents(spark, [LATIN]), untrained_model).collect() == [
        (0, "und", 0.0)
    ]
    assert [
        row.text
        for row in filter_by_language_score(
            documents(spark, [LATIN, "1", None]), untrained_model
        ).collect()
    ] == [LATIN]
    assert identify_languages(documents(spark, []), untrained_model).collect() == []


def test_held_out_accuracy(spark, sample_dir):
    predictions_df = queries.language_id(spark, sample_dir).filter("held_out")
    labelled_df = predictions_df.join(
        queries.read_table(spark, sample_dir, "documents"), "doc_id"
    )
    assert (
        labelled_df.agg(
            F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))
        ).first()[0]
        > 0.98
    )
