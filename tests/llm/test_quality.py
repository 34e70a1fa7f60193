"""Test the quality classifier's word vectors, calibration and held-out accuracy."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from segmill.llm import queries
from segmill.llm.learning import sigmoid
from segmill.llm.quality import Network, QualityClassifier, QualitySettings
from segmill.llm.word_vectors import DIMENSIONS, learn_word_vectors, pool_word_vectors
from segmill.runtime import create_local_df
from tests.llm.support import (
    collect_by_id,
    make_corpus,
    make_edge_case_corpus,
    generate_text,
)
from tests.support import read_arrow


def make_label_table(spark, rows):
    return create_local_df(spark, rows, "doc_id bigint, quality int")


def good_or_spoiled(seed):
    """Generate synthetic text, degraded for every third seed by all-caps exclamations or repeated words."""
    words = generate_text(seed, 40 + seed % 90).split()
    if seed % 3:
        return " ".join(words)
    if seed % 2:
        return " ".join(f"{word.upper()}!!" for word in words)
    return "".join(f"{word} " * 12 for word in words[:9])


def test_words_with_same_context_get_similar_vectors_regardless_of_partitioning(spark):
    rng = random.Random(0)
    templates = [("a", "cat dog", "sleeps"), ("we", "ran sat", "there")]
    texts = [
        f"{prefix} {rng.choice(words.split())} {suffix}"
        for prefix, words, suffix in templates * 100
    ]
    embeddings = learn_word_vectors(make_corpus(spark, texts))
    np.testing.assert_allclose(
        embeddings,
        learn_word_vectors(make_corpus(spark, texts[::-1], partitions=1)),
        atol=1e-6,
    )
    cat, dog, ran = pool_word_vectors(pa.array(["cat", "dog", "ran"]), embeddings)[
        :, :DIMENSIONS
    ]
    assert np.linalg.norm(cat - dog) < 0.1 * np.linalg.norm(cat - ran)


def test_pooling_averages_all_word_vectors_per_text():
    embeddings = (
        np.random.default_rng(0).normal(size=(2**16, DIMENSIONS)).astype(np.float32)
    )
    texts = [generate_text(1, 4095), "", generate_text(2, 9000), "one"]
    for text, actual in zip(texts, pool_word_vectors(pa.array(texts), embeddings)):
        vectors = pool_word_vectors(pa.array(text.split() or [""]), embeddings)[
            :, :DIMENSIONS
        ]
        unit_vectors = vectors / np.maximum(
            np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9
        )
        expected = [
            *vectors.mean(axis=0),
            (unit_vectors[1:] * unit_vectors[:-1]).sum() / len(unit_vectors),
        ]
        np.testing.assert_allclose(actual[: DIMENSIONS + 1], expected, atol=1e-5)


def test_network_learns_nonlinear_boundary_and_temperature_scaling_lowers_loss():
    def compute_log_loss(logits):
        return np.logaddexp(0, -logits * (2 * labels[1500:] - 1)).mean()

    rng = np.random.default_rng(0)
    inputs = rng.normal(size=(9000, 12))
    labels = (rng.random(9000) < sigmoid(6 * inputs[:, 0] * inputs[:, 1])).astype(int)
    network = Network.fit(
        inputs[:1500], labels[:1500], QualitySettings(weight_decay=0.5)
    )
    logits = network.logits(inputs[1500:])
    assert ((logits > 0) == labels[1500:]).mean() > 0.75
    assert compute_log_loss(logits) < 0.9 * compute_log_loss(
        logits * network.temperature
    )


def test_classifies_unlabeled_texts_despite_edge_case_rows_and_labels(spark):
    docs_df, texts = make_edge_case_corpus(
        spark, [*map(good_or_spoiled, range(400)), good_or_spoiled(1)]
    )
    train_labels = [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(250)]
    labels_df = make_label_table(
        spark, [*train_labels, *train_labels[:9], (300, None), (None, 0), (5000, 0)]
    )
    classifier = QualityClassifier.fit(docs_df, labels_df)
    scores = {
        doc_id: row.score
        for doc_id, row in collect_by_id(classifier.score(docs_df)).items()
    }
    assert scores.keys() == texts.keys() and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert (
        sum((scores[doc_id] >= 0.7) == (doc_id % 3 > 0) for doc_id in range(250, 400))
        >= 147
    )
    assert scores[1] == scores[400] and scores[1000] == scores[1001] == scores[1002]
    accepted_df = classifier.accepted(docs_df, 0.7)
    assert accepted_df.columns == docs_df.columns
    assert set(collect_by_id(accepted_df)) == {
        doc_id for doc_id, score in scores.items() if score >= 0.7
    }


@pytest.mark.parametrize(
    "texts, labels, score",
    [([], [], 1), (["a b"], [(0, 1)], 1), (["a b"], [(0, 0), (0, 1)], 0)],
)
def test_score_is_constant_with_fewer_than_two_classes(spark, texts, labels, score):
    classifier = QualityClassifier.fit(
        make_corpus(spark, texts), make_label_table(spark, labels)
    )
    assert classifier.score(make_corpus(spark, ["c d"])).collect() == [(0, score)]
    assert classifier.score(make_corpus(spark, [])).collect() == []


def test_query_predicts_held_out_labels(spark, tables):
    predictions = collect_by_id(queries.quality_scores(spark, tables))
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, row in predictions.items()
    )
    assert all(row.predicted == (row.score >= 0.7) for row in predictions.values())
    labeled_predictions = [
        (predictions[row["doc_id"]], row["quality"])
        for row in read_arrow(tables, "labels").to_pylist()
    ]
    for label, min_recall in ((1, 0.97), (0, 0.85)):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row, true_label in labeled_predictions
                    if row.held_out and true_label == label
                ]
            )
            >= min_recall
        )
