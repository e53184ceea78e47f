"""Tests for GRU gradients and language identification on three synthetic languages."""

import random

import numpy as np
import pytest

from stationflow.llm.gru import PADDING, ByteGru
from stationflow.llm.language import (
    LanguageModel,
    TrainingConfig,
    identify_languages,
    train_language_model,
)
from tests.llm.corpora import DOCUMENT_SCHEMA, assert_rows_equal, random_text

LABELLED_SCHEMA = "doc_id long, text string, lang string"
FAST_TRAINING_CONFIG = TrainingConfig(max_documents=90, steps=80)


def random_sentence(rng, language, length):
    """Generate a synthetic sentence. "up" and "down" share letter frequencies and differ only in letter order."""
    if language == "el":
        return random_text(rng, length, "αβγδεζη")
    cycle = "abcde" * 3 if language == "up" else "edcba" * 3
    return " ".join(
        cycle[rng.randrange(5) :][: rng.randint(3, 7)] for _ in range(length)
    )


@pytest.fixture(scope="module")
def labelled(frame):
    rng = random.Random(0)
    rows = [
        (i, random_sentence(rng, language, 40), language)
        for i, language in enumerate(["up"] * 300 + ["down", "el"] * 20)
    ]
    return frame(
        [
            *rows,
            (None, None, "null text"),
            (-1, "123 !", "no letters"),
            (-2, "abc", None),
        ],
        LABELLED_SCHEMA,
    )


@pytest.fixture(scope="module")
def model(labelled):
    return train_language_model(labelled, FAST_TRAINING_CONFIG)


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteGru.random(3, 2, rng, np.float64)
    sequences = rng.integers(0, 3, (6, 4))
    labels = rng.integers(0, 2, (6, 4))
    sequences[4:, 0] = PADDING
    loss, gradient = network.gradient(sequences, labels)
    for weights, weight_grads in zip(network.weights, gradient.weights, strict=True):
        step = 1e-7 * rng.normal(size=weights.shape)
        weights += step
        assert network.gradient(sequences, labels)[0] - loss == pytest.approx(
            (weight_grads * step).sum(), rel=1e-3, abs=0
        )
        weights -= step


def test_predictions_ignore_padding_and_use_bidirectional_context():
    network = ByteGru.random(4, 3, np.random.default_rng(1))
    sequences = [
        [1, 2, 3, PADDING, PADDING],
        [9, 2, 3, PADDING, PADDING],
        [1, 2, 9, PADDING, PADDING],
    ]
    padded, changed_start, changed_end = network.probabilities(np.array(sequences).T)[
        :, 1
    ].T
    assert padded == pytest.approx(
        network.probabilities(np.array([[1], [2], [3]]))[:, 1, 0]
    )
    assert padded != pytest.approx(changed_start) and padded != pytest.approx(
        changed_end
    )


def test_identifies_language_of_unseen_texts(frame, model):
    rng = random.Random(1)
    rows = [
        (i, random_sentence(rng, lang, rng.randint(3, 200)), lang)
        for i, lang in enumerate(["up", "down", "el"] * 20)
    ]
    predictions = identify_languages(frame(rows, LABELLED_SCHEMA), model).collect()
    assert model.languages == ("down", "el", "up")
    assert all(
        row.lang_pred == row.lang and 0.7 < row.score <= 1 for row in predictions
    )


def test_classifies_every_byte_of_long_mixed_language_text(frame, model):
    rng = random.Random(2)
    head = random_sentence(rng, "up", 20_000)
    tail = random_sentence(rng, "down", 40_000)
    (row,) = identify_languages(
        frame([(1, head + tail)], DOCUMENT_SCHEMA), model
    ).collect()
    assert (row.lang_pred, row.score) == ("down", pytest.approx(2 / 3, abs=0.03))
    assert sum(row.lang_bytes.values()) == len(head + tail)
    assert row.lang_bytes["up"] == pytest.approx(len(head), rel=0.03)


def test_predicts_undetermined_for_text_without_letters_or_empty_model(
    frame, labelled, model
):
    rows = [(1, None), (1, None), (None, ""), (3, "12 ?! 😀")]
    assert_rows_equal(
        identify_languages(frame(rows, DOCUMENT_SCHEMA), model).select(
            "lang_pred", "score"
        ),
        [("und", 0)] * 4,
    )
    assert train_language_model(labelled.filter("doc_id < 0")) == LanguageModel()
    assert_rows_equal(
        identify_languages(labelled.limit(2), LanguageModel()).select(
            "lang_pred", "score"
        ),
        [("und", 0)] * 2,
    )


def test_training_is_partition_independent_and_keeps_language_with_only_duplicates(
    frame, labelled
):
    training_df = labelled.union(frame([(7, "zzz", "copies")] * 500, LABELLED_SCHEMA))
    config = TrainingConfig(max_documents=12, steps=2)
    coalesced_model, repartitioned_model = (
        train_language_model(df, config)
        for df in (training_df.coalesce(1), training_df.repartition(5))
    )
    assert "copies" in coalesced_model.languages and all(
        map(
            np.array_equal,
            coalesced_model.network.weights,
            repartitioned_model.network.weights,
        )
    )
