"""Tests for language identification with the byte-level convolutional network."""

import zlib
from itertools import batched

import numpy as np
import pytest

from tallyforge.llm import jobs
from tallyforge.llm.language_id import (
    PAD,
    ByteNetwork,
    TrainingConfig,
    identify_language,
    train,
)
from tests.llm.corpus import CONFLICTING_COLUMNS, make_documents_df, make_texts_df
from tests.support import assert_rows, collect_dicts

FAST_TRAINING = TrainingConfig(steps=150)


@pytest.fixture(scope="module")
def network(spark, tiny) -> ByteNetwork:
    return train(
        make_documents_df(spark, tiny.rows("documents")), training=FAST_TRAINING
    )


def make_random_network() -> ByteNetwork:
    rng = np.random.default_rng(0)
    filters = [rng.normal(size=(width, PAD + 1, 3)) for width in (1, 4)]
    return ByteNetwork(["a", "b", "c"], 12, filters, rng.normal(size=(7, 3)))


def test_lookups_match_convolution_over_one_hot_bytes():
    model = make_random_network()
    window = np.random.default_rng(1).integers(256, size=12)
    one_hot = np.eye(PAD + 1)[[*window, PAD, PAD, PAD]]
    for weights, response in zip(model.filters, model.responses(window[None])):
        expected = [
            np.tensordot(one_hot[start : start + len(weights)], weights, 2)
            for start in range(12)
        ]
        assert np.allclose(response[:, 0], expected)


def test_full_text_scores_match_reference(spark):
    model = make_random_network()
    texts = ["a", "twelve bytes", "Été 語 " * 9, "long and short " * 90]

    def predict_proba(window: bytes) -> np.ndarray:
        padded = [*window, *[PAD] * 15]
        responses = (
            [
                sum(w[padded[start + i]] for i, w in enumerate(kernel))
                for start in range(12)
            ]
            for kernel in model.filters
        )
        exp_logits = np.exp(
            np.append(
                np.maximum([np.max(response, axis=0) for response in responses], 0), 1
            )
            @ model.dense
        )
        return exp_logits / exp_logits.sum()

    expected = []
    for doc_id, data in enumerate(map(str.encode, texts)):
        mean_probs = sum(
            len(window) * predict_proba(window) for window in batched(data, 12)
        ) / len(data)
        expected.append(
            (doc_id, model.languages[mean_probs.argmax()], mean_probs.max())
        )
    assert_rows(
        identify_language(make_texts_df(spark, texts), model, keep=["doc_id"]),
        expected,
        tolerance=1e-6,
    )


def test_gradients_match_finite_differences():
    model = make_random_network()
    rng = np.random.default_rng(2)
    windows = rng.integers(256, size=(6, 12))
    labels = rng.integers(3, size=6)

    def compute_loss() -> float:
        return -np.log(model.probabilities(windows)[np.arange(6), labels]).mean()

    for weights, gradient in zip(
        [*model.filters, model.dense], model.gradients(windows, labels)
    ):
        perturbation = 1e-7 * rng.normal(size=weights.shape)
        initial_loss = compute_loss()
        weights += perturbation
        assert compute_loss() - initial_loss == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )


def test_job_is_accurate_on_held_out_documents(spark, sample, tmp_path):
    true_labels = {row["doc_id"]: row["lang"] for row in sample.rows("documents")}
    held_out = {
        doc_id for doc_id in true_labels if zlib.crc32(str(doc_id).encode()) % 3 == 1
    }

    def mask_labels(rows: list[dict]) -> list[dict]:
        return [
            row | {"lang": "hidden"} if row["doc_id"] in held_out else row
            for row in rows
        ]

    rows = collect_dicts(
        jobs.identify_languages(
            spark, sample.changed(tmp_path, "documents", mask_labels).dir
        )
    )
    assert {row["doc_id"] for row in rows if row["held_out"]} == held_out and len(
        rows
    ) == len(true_labels)
    assert all(
        0 <= row["score"] <= 1 and row["lang_pred"] in {*true_labels.values(), "und"}
        for row in rows
    )
    assert (
        np.mean(
            [
                row["lang_pred"] == true_labels[row["doc_id"]]
                for row in rows
                if row["held_out"]
            ]
        )
        > 0.96
    )


def test_prediction_uses_full_text(spark, tiny, network):
    german, french = (
        " ".join(r["text"] for r in tiny.rows("documents") if r["lang"] == lang)
        for lang in ("de", "fr")
    )
    texts = [french[:9_000] + german * 30, german[:9_000] + french * 30]
    predictions_df = identify_language(
        make_texts_df(spark, texts), network, keep=["doc_id"]
    ).orderBy("doc_id")
    assert [row.lang_pred for row in predictions_df.collect()] == ["de", "fr"]


def test_training_and_prediction_on_edge_case_documents(spark, documents):
    df = make_documents_df(spark, documents).selectExpr("*", "'old' AS score")
    model = train(df, training=FAST_TRAINING)
    retrained_model = train(
        make_documents_df(spark, reversed(documents), 5), training=FAST_TRAINING
    )
    assert np.array_equal(model.dense, retrained_model.dense)
    predictions_df = identify_language(df, model)
    assert predictions_df.columns == [
        *documents[0],
        *CONFLICTING_COLUMNS,
        "lang_pred",
        "score",
    ]
    rows = collect_dicts(predictions_df)
    assert len(rows) == len(documents)
    for row in rows:
        has_letter = any(character.isalpha() for character in row["text"] or "")
        assert (row["lang_pred"] != "und") == (row["score"] > 0) == has_letter


def test_empty_and_single_language_inputs(spark, documents, network):
    assert identify_language(make_documents_df(spark, []), network).isEmpty()
    texts_df = make_texts_df(spark, ["words"])
    assert identify_language(texts_df, train(make_documents_df(spark, []))).first()[
        2:
    ] == ("und", 0.0)
    assert identify_language(
        texts_df, train(make_documents_df(spark, documents[:1]))
    ).first()[2:] == (documents[0]["lang"], 1.0)


def test_network_round_trips_through_parquet(spark, network, tmp_path):
    network.to_table(spark).write.parquet(str(tmp_path / "network"))
    loaded = ByteNetwork.from_table(spark.read.parquet(str(tmp_path / "network")))
    windows = np.random.default_rng(0).integers(256, size=(4, network.window_bytes))
    assert loaded.languages == network.languages
    assert np.array_equal(loaded.probabilities(windows), network.probabilities(windows))
