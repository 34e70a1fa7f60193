"""Document quality classifier: a two-layer network over pooled word vectors, with calibrated probabilities."""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, expr

from segmill.functions.vectors import to_list_array
from segmill.llm.corpus import prepare_documents, deduplicate_by_key
from segmill.llm.learning import bounded_sample, minimize_adam, sigmoid
from segmill.llm.word_vectors import POOLED_SIZE, learn_word_vectors, pool_word_vectors

_TRAINING_STEPS = 2000
_BATCH_ROWS = 256
_LEARNING_RATE = 0.01
_TEMPERATURES = np.geomspace(0.25, 8, 81)


@dataclass(frozen=True)
class QualitySettings:
    """Training hyperparameters for the quality classifier.

    The network is trained on at most ``most_examples`` labelled documents; word vectors are trained on all documents.
    One in every ``calibration_parts`` examples of each class is held out for temperature scaling.
    """

    most_examples: int = 20_000
    hidden_units: int = 32
    weight_decay: float = 2.0
    calibration_parts: int = 5
    seed: int = 0


@dataclass(frozen=True, eq=False)
class Network:
    """A network with one ReLU hidden layer and one output logit, divided by ``temperature`` (Guo et al., 2017)."""

    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, settings: QualitySettings
    ) -> "Network":
        """Train and calibrate the network on binary labels.

        With no negative examples the model always predicts 1; with only negative examples it always predicts 0.
        """
        if labels.all() or not labels.any():
            constant_logit = np.array([np.inf if labels.all() else -np.inf])
            return cls(
                np.zeros((features.shape[1], 0)),
                np.zeros(0),
                np.zeros(0),
                constant_logit,
            )
        held_out = np.zeros(len(labels), bool)
        for y in (0, 1):
            held_out[
                np.flatnonzero(labels == y)[
                    settings.calibration_parts - 1 :: settings.calibration_parts
                ]
            ] = True
        network = cls._trained(features[~held_out], labels[~held_out], settings)
        if not held_out.any():
            return network
        margins = network.logits(features[held_out]) * (2 * labels[held_out] - 1)
        losses = np.logaddexp(0, -margins[:, None] / _TEMPERATURES).sum(axis=0)
        return replace(network, temperature=float(_TEMPERATURES[losses.argmin()]))

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated log-odds of the positive class."""
        hidden = np.maximum(features @ self.hidden_weights + self.hidden_bias, 0)
        return (hidden @ self.output_weights + self.output_bias) / self.temperature

    @classmethod
    def _trained(
        cls, features: np.ndarray, labels: np.ndarray, settings: QualitySettings
    ) -> "Network":
        """Train on standardised features, then fold the standardisation into the first layer."""
        rng = np.random.default_rng(settings.seed)
        units = settings.hidden_units
        mean = features.mean(axis=0)
        scale = np.maximum(features.std(axis=0), 1e-3)
        features, decay = (features - mean) / scale, settings.weight_decay / len(labels)
        w1 = rng.normal(0, len(mean) ** -0.5, (len(mean), units))
        b1 = np.zeros(units)
        w2 = rng.normal(0, units**-0.5, units)
        b2 = np.zeros(1)

        def compute_gradients() -> tuple[np.ndarray, ...]:
            batch = rng.integers(len(labels), size=_BATCH_ROWS)
            hidden = np.maximum(features[batch] @ w1 + b1, 0)
            grad_logits = (sigmoid(hidden @ w2 + b2) - labels[batch]) / _BATCH_ROWS
            grad_hidden = np.outer(grad_logits, w2) * (hidden > 0)
            grad_w1 = features[batch].T @ grad_hidden + decay * w1
            grad_w2 = grad_logits @ hidden + decay * w2
            return grad_w1, grad_hidden.sum(axis=0), grad_w2, grad_logits.sum()

        minimize_adam(
            [w1, b1, w2, b2], compute_gradients, _TRAINING_STEPS, _LEARNING_RATE
        )
        return cls(w1 / scale[:, None], b1 - mean / scale @ w1, w2, b2)


@dataclass(frozen=True, eq=False)
class QualityClassifier:
    """Scores document quality using only the words in the text."""

    word_vectors: np.ndarray
    network: Network

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        labels: DataFrame,
        settings: QualitySettings = QualitySettings(),
    ) -> "QualityClassifier":
        """Train on a corpus and a label table with ``doc_id`` and ``quality`` columns.

        Labels other than 0 and 1 and labels with no matching document are ignored. If a document has
        multiple labels, the minimum is used. If no document is labelled 0, every text scores 1.
        """
        docs = prepare_documents(df)
        word_vectors = learn_word_vectors(docs)
        broadcast_vectors = df.sparkSession.sparkContext.broadcast(word_vectors)

        @arrow_udf("array<double>")
        def embed_texts(texts: pa.Array) -> pa.Array:
            return to_list_array(pool_word_vectors(texts, broadcast_vectors.value))

        valid_labels = (
            labels.filter("quality IN (0, 1)")
            .groupBy("doc_id")
            .agg(F.min("quality").alias("quality"))
        )
        sampled_labels = bounded_sample(
            valid_labels.join(docs, "doc_id", "semi"), settings.most_examples
        )
        examples = docs.join(broadcast(sampled_labels), "doc_id").select(
            "doc_id", "quality", embed_texts("text")
        )
        _, quality, features = examples.toArrow().sort_by("doc_id").columns
        broadcast_vectors.destroy()
        features = (
            features.combine_chunks().flatten().to_numpy().reshape(-1, POOLED_SIZE)
        )
        return cls(word_vectors, Network.fit(features, quality.to_numpy(), settings))

    def score(self, df: DataFrame) -> DataFrame:
        """Return each ``doc_id`` with its ``score``, the probability of label 1 given the full text.

        Identical texts get the same score, and null or empty texts are scored as having no words. Rows with a null
        id are dropped, ids are deduplicated, and other columns are ignored. An empty corpus returns no rows.
        """
        return prepare_documents(df).select(
            "doc_id", self._probability(df.sparkSession).alias("score")
        )

    def accepted(self, df: DataFrame, threshold: float) -> DataFrame:
        """Return one row per document whose :meth:`score` is at least ``threshold``, preserving all columns."""
        return deduplicate_by_key(df).filter(
            self._probability(df.sparkSession) >= threshold
        )

    def _probability(self, spark: SparkSession) -> Column:
        broadcast_vectors = spark.sparkContext.broadcast(self.word_vectors)
        network = self.network

        @arrow_udf("double")
        def quality_score(texts: pa.Array) -> pa.Array:
            return pa.array(
                sigmoid(
                    network.logits(pool_word_vectors(texts, broadcast_vectors.value))
                ).round(9)
            )

        return quality_score(expr("ifnull(CAST(text AS STRING), '')"))
