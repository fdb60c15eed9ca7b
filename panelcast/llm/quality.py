"""Quality scoring with pooled word vectors and a temperature-calibrated two-layer network."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from panelcast.llm.columns import map_texts, text_of
from panelcast.llm.network import Adam, Weights, init_weights, sigmoid
from panelcast.llm.random_indexing import RandomIndexing, WordVectors
from panelcast.llm.sampling import log_odds, sample_labelled

THRESHOLD = 0.7
CALIBRATION_STRIDE = 5
TEMPERATURES = np.geomspace(0.1, 10, 201)


@dataclass(frozen=True)
class QualityClassifier:
    """Trains a ``QualityModel``.

    Word vectors are unsupervised and fitted on all documents. The network uses a sample of at most
    ``max_documents`` labelled documents, with every fifth held out for temperature calibration.
    ``input_noise`` and the L1 penalty ``sparsity`` prevent overfitting on small samples.
    """

    indexing: RandomIndexing = RandomIndexing()
    max_documents: int = 10_000
    hidden: int = 32
    steps: int = 600
    batch_size: int = 128
    learning_rate: float = 0.01
    input_noise: float = 0.5
    sparsity: float = 0.003
    seed: int = 0

    def fit(
        self,
        docs: DataFrame,
        labels: DataFrame,
        label: str = "quality",
        doc_id: str = "doc_id",
        text: str = "text",
    ) -> QualityModel:
        """Fit a model on the documents labelled 0 or 1 in ``labels``; see ``sample_labelled``."""
        vectors = self.indexing.fit(docs, text)
        sample = sample_labelled(
            docs, labels, label, doc_id, text, self.max_documents, self.seed
        )
        pooled = map_texts(
            docs.sparkSession,
            partial(_pool_batch, vectors),
            pa.list_(pa.float64()),
            col("text"),
        )
        non_blank_df = sample.rows.where(col("text").rlike(r"\S"))
        table = non_blank_df.select("luck", "label", pooled.alias("features")).toArrow()
        table = table.sort_by([("luck", "ascending"), ("label", "ascending")])
        labels = table["label"].to_numpy()
        if len(set(labels)) < 2:
            return QualityModel(vectors, sample.share)
        features = (
            pc.list_flatten(table["features"]).to_numpy().reshape(len(labels), -1)
        )
        return QualityModel(vectors, sample.share, self.train(features, labels))

    def train(self, features: np.ndarray, labels: np.ndarray) -> TwoLayerNetwork:
        """Train and calibrate on in-memory features, weighting both classes equally."""
        rng = np.random.default_rng(self.seed)
        class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
        holdout_indices = [
            idx[CALIBRATION_STRIDE - 1 :: CALIBRATION_STRIDE] for idx in class_indices
        ]
        train_indices = list(map(np.setdiff1d, class_indices, holdout_indices))
        network = TwoLayerNetwork(
            features[np.concatenate(train_indices)], self.hidden, rng
        )
        optimiser = Adam(network.weights, self.learning_rate, self.steps)
        for _ in range(self.steps):
            batch = np.concatenate(
                [rng.choice(idx, self.batch_size // 2) for idx in train_indices]
            )
            noisy_features = rng.normal(
                features[batch], self.input_noise * network.spread
            )
            _, gradients = network.loss_and_gradients(noisy_features, labels[batch])
            gradients["hidden"] += self.sparsity * np.sign(network.weights["hidden"])
            optimiser.step(gradients)
        if all(map(len, holdout_indices)):
            holdout_logits = [network.logits(features[idx]) for idx in holdout_indices]
            network.temperature = fit_temperature(*holdout_logits)
        return network


@dataclass(frozen=True)
class QualityModel:
    """Scores texts with the probability of label 1. Null or blank texts score 0.

    If either class was missing in training, there is no network and all other texts score
    ``good_share``.
    """

    vectors: WordVectors
    good_share: float
    network: TwoLayerNetwork | None = None

    def score(
        self, docs: DataFrame, text: str = "text", threshold: float = THRESHOLD
    ) -> DataFrame:
        """Add ``score`` and ``predicted`` (1 if score >= threshold) columns without a shuffle."""
        score = map_texts(
            docs.sparkSession, self.score_batch, pa.float64(), text_of(text)
        )
        return docs.withColumns(
            {"score": score, "predicted": (score >= threshold).cast("int")}
        )

    def score_batch(self, texts: pa.Array) -> pa.Array:
        """Return the quality score of each text."""
        scores = np.full(len(texts), self.good_share)
        if self.network:
            logits = self.network.logits(self.vectors.pool(texts))
            scores = sigmoid(logits + log_odds(self.good_share))
        return pc.if_else(pc.equal(pc.ascii_ltrim_whitespace(texts), ""), 0.0, scores)


class TwoLayerNetwork:
    """An MLP with standardised inputs, a tanh layer and one logit divided by ``temperature``."""

    def __init__(
        self, features: np.ndarray, hidden: int, rng: np.random.Generator
    ) -> None:
        self.centre = features.mean(axis=0)
        self.spread = features.std(axis=0) + 1e-3
        self.temperature = 1.0
        self.weights = {
            "hidden": init_weights(rng, features.shape[1], hidden).astype(float),
            "hidden_bias": np.zeros(hidden),
            "output": init_weights(rng, hidden, 1)[:, 0].astype(float),
            "output_bias": np.zeros(1),
        }

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return each row's temperature-scaled logit, assuming balanced classes."""
        return self._forward(features)[2] / self.temperature

    def loss_and_gradients(
        self, features: np.ndarray, labels: np.ndarray
    ) -> tuple[float, Weights]:
        """Return the mean cross-entropy loss and its gradients, before calibration."""
        inputs, hidden, logits = self._forward(features)
        d_logits = (sigmoid(logits) - labels) / len(labels)
        d_hidden = np.outer(d_logits, self.weights["output"]) * (1 - np.square(hidden))
        return np.logaddexp(0, logits * (1 - 2 * labels)).mean(), {
            "hidden": inputs.T @ d_hidden,
            "hidden_bias": d_hidden.sum(axis=0),
            "output": hidden.T @ d_logits,
            "output_bias": d_logits.sum(keepdims=True),
        }

    def _forward(self, features: np.ndarray) -> tuple[np.ndarray, ...]:
        inputs = (features - self.centre) / self.spread
        hidden = np.tanh(inputs @ self.weights["hidden"] + self.weights["hidden_bias"])
        return (
            inputs,
            hidden,
            hidden @ self.weights["output"] + self.weights["output_bias"],
        )


def fit_temperature(negative_logits: np.ndarray, positive_logits: np.ndarray) -> float:
    """Return the temperature that minimises class-balanced cross-entropy on held-out logits.

    Targets are smoothed as in Platt (1999) to avoid overconfidence when a small sample is
    classified perfectly.
    """
    losses = np.zeros(len(TEMPERATURES))
    for margins in (-negative_logits, positive_logits):
        scaled = margins / TEMPERATURES[:, None]
        smoothing = 1 / (len(margins) + 2)
        losses += (np.logaddexp(0, -scaled) + smoothing * scaled).mean(axis=1)
    return float(TEMPERATURES[losses.argmin()])


def _pool_batch(vectors: WordVectors, texts: pa.Array) -> pa.Array:
    return pa.array(list(vectors.pool(texts)), pa.list_(pa.float64()))
