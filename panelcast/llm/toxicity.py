"""Toxicity scoring using a bidirectional GRU with attention pooling.

Each word has word-level and character-level inputs, both combining a learned embedding with
features from ``word_evidence``. The network scores sliding windows with 50% overlap, so every word
appears in two windows. A document's score is pooled from its highest-scoring windows, so clean text
cannot dilute a toxic passage.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from panelcast.llm.arrays import (
    concatenated_ranges,
    splitmix64,
    lengths_to_offsets,
    scatter_add_rows,
)
from panelcast.llm.columns import map_texts, text_of
from panelcast.llm.network import (
    PADDING,
    Adam,
    BiGRU,
    Weights,
    build_padded_batch,
    init_weights,
    sigmoid,
    softmax,
)
from panelcast.llm.sampling import log_odds, sample_labelled
from panelcast.llm.word_evidence import (
    CHANNELS,
    Evidence,
    SubwordHashes,
    tokenize_texts,
)
from panelcast.llm.words import TokenizedTexts

THRESHOLD = 0.3
EMBEDDING_ROWS = 1 << 12
WINDOW_BATCH_SIZE = 1024
# A document's logit is SHARPNESS times the log-sum-exp of its TOP_K_WINDOWS highest window scores.
# A borderline word must therefore recur to flag a document, while one clearly toxic word is enough.
TOP_K_WINDOWS = 8
SHARPNESS = 3
# Probability that a text is labelled toxic for a reason unrelated to its words.
LABEL_NOISE_RATE = 0.02


@dataclass(frozen=True)
class ToxicityClassifier:
    """Trains a ``ToxicityModel`` from document-level labels.

    The training sample is capped at ``max_documents`` untruncated texts and ``max_chars`` total
    characters, with both budgets split evenly between the labels. Texts longer than one eighth of
    the per-label character budget are excluded.
    """

    max_documents: int = 6000
    max_chars: int = 12_000_000
    window_words: int = 32
    embedding: int = 4
    hidden: int = 8
    steps: int = 150
    batch_size: int = 32
    learning_rate: float = 0.02
    embedding_rate: float = 0.0003
    seed: int = 0

    def fit(
        self,
        docs: DataFrame,
        labels: DataFrame,
        label: str = "toxic",
        doc_id: str = "doc_id",
        text: str = "text",
    ) -> ToxicityModel:
        """Fit a model on the documents labelled 0 or 1 in ``labels``; see ``sample_labelled``."""
        sample = sample_labelled(
            docs, labels, label, doc_id, text, self.max_documents, self.seed
        )
        text_length = length("text")
        char_budget = self.max_chars // 2
        cumulative_chars = F.sum(text_length).over(
            Window.partitionBy("label").orderBy("luck")
        )
        eligible = sample.rows.withColumn(
            "fits", text_length <= char_budget // 8
        ).where("fits")
        table = (
            eligible.withColumn("fits", cumulative_chars <= char_budget)
            .where("fits")
            .toArrow()
        )
        table = table.sort_by([("luck", "ascending"), ("label", "ascending")])
        return self.train(
            table["text"].combine_chunks(), table["label"].to_numpy(), sample.share
        )

    def train(
        self, texts: pa.Array, labels: np.ndarray, toxic_share: float
    ) -> ToxicityModel:
        """Train on in-memory texts sampled from a corpus with class prior ``toxic_share``.

        Each step scores all windows in a mini-batch and backpropagates through each text's top k.
        """
        tokens = tokenize_texts(texts)
        pa.default_memory_pool().release_unused()
        by_label = [
            np.flatnonzero((labels == label) & (tokens.counts > 0)) for label in (0, 1)
        ]
        if not all(map(len, by_label)):
            return ToxicityModel(toxic_share)
        subwords = SubwordHashes(tokens.vocabulary)
        evidence = Evidence.count(tokens, subwords, labels)
        inputs = WordInputs.of(
            subwords, [evidence.of(subwords, label) for label in (0, 1)]
        )
        token_ids = (
            tokens.codes
            + len(tokens.vocabulary) * labels.astype(np.int32)[tokens.owners]
        )
        rng = np.random.default_rng(self.seed)
        network = AttentionNetwork(self, rng)
        optimisers = [
            Adam(network.layers, self.learning_rate, self.steps),
            Adam(network.embeddings, self.embedding_rate, self.steps),
        ]
        for _ in range(self.steps):
            clean_idx, toxic_idx = (
                rng.choice(rows, self.batch_size // 2) for rows in by_label
            )
            positions, lengths, targets = _build_training_batch(
                tokens.counts, clean_idx, toxic_idx
            )
            vocab_ids, batch = np.unique(token_ids[positions], return_inverse=True)
            _, grads = network.loss_and_gradients(
                inputs.take(vocab_ids), batch, lengths, targets
            )
            for optimiser in optimisers:
                optimiser.step(grads)
        return ToxicityModel(toxic_share, evidence, network)


@dataclass(frozen=True)
class ToxicityModel:
    """Scores text toxicity from 0 to 1. Null texts and texts with no words score 0.

    If the training data lacked either label, there is no network and all other texts score
    ``toxic_share``.
    """

    toxic_share: float
    evidence: Evidence | None = None
    network: AttentionNetwork | None = None

    def score(
        self, docs: DataFrame, text: str = "text", threshold: float = THRESHOLD
    ) -> DataFrame:
        """Add ``score`` and ``predicted`` (1 if ``score >= threshold``) without a shuffle."""
        score = self._score(docs, text)
        return docs.withColumns(
            {"score": score, "predicted": (score >= threshold).cast("int")}
        )

    def drop_toxic(
        self, docs: DataFrame, text: str = "text", threshold: float = THRESHOLD
    ) -> DataFrame:
        """Return the rows that score below the threshold, unchanged."""
        return docs.where(self._score(docs, text) < threshold)

    def explain(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add ``worst_window`` so a flagged document can be reviewed without reading it in full.

        The column contains the highest-scoring window, lowercased and stripped of punctuation. It
        is null if the text has no words or the model has no network.
        """
        top_window = map_texts(
            docs.sparkSession, self.explain_batch, pa.string(), text_of(text)
        )
        return docs.withColumn("worst_window", top_window)

    def score_batch(self, texts: pa.Array) -> pa.Array:
        """Return the toxicity score of each text."""
        tokens = tokenize_texts(texts)
        scores = sigmoid(self._logits(tokens)) if self.network else self.toxic_share
        return pa.array(np.where(tokens.counts > 0, scores, 0), pa.float64())

    def explain_batch(self, texts: pa.Array) -> pa.Array:
        """Return the highest-scoring window of each text."""
        tokens = tokenize_texts(texts)
        passages = [None] * len(texts)
        if self.network:
            spans = self.network.worst_window(
                self._inputs(tokens), tokens.codes, tokens.counts
            )
            for text_idx, start, end in zip(*spans, strict=True):
                window = tokens.vocabulary.take(tokens.codes[start:end])
                passages[text_idx] = " ".join(window.to_pylist())
        return pa.array(passages, pa.string())

    def _inputs(self, tokens: TokenizedTexts) -> WordInputs:
        subwords = SubwordHashes(tokens.vocabulary)
        return WordInputs.of(subwords, [self.evidence.of(subwords)])

    def _logits(self, tokens: TokenizedTexts) -> np.ndarray:
        balanced_logits = self.network.logits(
            self._inputs(tokens), tokens.codes, tokens.counts
        )
        return balanced_logits + log_odds(self.toxic_share)

    def _score(self, docs: DataFrame, text: str) -> Column:
        return map_texts(
            docs.sparkSession, self.score_batch, pa.float64(), text_of(text)
        )


@dataclass(frozen=True)
class WordInputs:
    """Evidence features and word and trigram embedding indices for each vocabulary word."""

    evidence: np.ndarray
    word_rows: np.ndarray
    trigram_starts: np.ndarray
    trigram_counts: np.ndarray
    trigram_rows: np.ndarray

    @classmethod
    def of(
        cls, subwords: SubwordHashes, evidence_arrays: list[np.ndarray]
    ) -> WordInputs:
        """Build the inputs, repeating the vocabulary once per evidence array."""
        trigrams, counts = subwords.ngrams(3)
        word_rows, trigram_rows = (
            (hashes % EMBEDDING_ROWS).astype(np.int32)
            for hashes in (subwords.word_hashes, splitmix64(trigrams))
        )
        per_word = np.tile(
            [word_rows, lengths_to_offsets(counts), counts], len(evidence_arrays)
        )
        return cls(np.concatenate(evidence_arrays), *per_word, trigram_rows)

    def take(self, indices: np.ndarray) -> WordInputs:
        """Return the inputs for the words at the given indices."""
        counts = self.trigram_counts[indices]
        rows = self.trigram_rows[
            concatenated_ranges(self.trigram_starts[indices], counts)
        ]
        return WordInputs(
            self.evidence[indices],
            self.word_rows[indices],
            lengths_to_offsets(counts),
            counts,
            rows,
        )


class AttentionNetwork:
    """Scores windows using embeddings, a bidirectional GRU and attention pooling.

    Texts are passed as a flat array of ``token_ids`` that index into ``WordInputs``, plus the
    ``lengths`` of the texts in words.
    """

    def __init__(self, config: ToxicityClassifier, rng: np.random.Generator) -> None:
        self.stride = max(config.window_words // 2, 1)
        self.gru = BiGRU(rng, 2 * config.embedding + CHANNELS, config.hidden)
        self.embeddings = {
            name: np.zeros((EMBEDDING_ROWS, config.embedding), np.float32)
            for name in ("words", "trigrams")
        }
        self.layers = self.gru.weights | {
            "attention": init_weights(rng, 2 * config.hidden, 1)[:, 0],
            "output": init_weights(rng, 2 * config.hidden, 1)[:, 0],
            "output_bias": np.full(1, -np.log(TOP_K_WINDOWS), np.float32),
        }

    def logits(
        self, inputs: WordInputs, token_ids: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return each text's logit, assuming balanced classes."""
        text_idx, _, _, scores = self._worst_windows(
            self._embed(inputs), token_ids, lengths
        )
        return SHARPNESS * _log_summed_odds(text_idx, scores, len(lengths))

    def worst_window(
        self, inputs: WordInputs, token_ids: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the text index, start and end of each non-empty text's highest-scoring window."""
        text_idx, starts, ends, _ = self._worst_windows(
            self._embed(inputs), token_ids, lengths
        )
        unique_text_idx, first_idx = np.unique(text_idx, return_index=True)
        return unique_text_idx, starts[first_idx], ends[first_idx]

    def loss_and_gradients(
        self,
        inputs: WordInputs,
        token_ids: np.ndarray,
        lengths: np.ndarray,
        labels: np.ndarray,
    ) -> tuple[float, Weights]:
        """Return the mean cross-entropy loss and its gradients for a batch of labelled texts."""
        vectors = self._embed(inputs)
        text_idx, starts, ends, _ = self._worst_windows(vectors, token_ids, lengths)
        windows = build_padded_batch(token_ids, starts, ends, 2 * self.stride)
        states, tape = self.gru.forward(vectors, windows)
        attention, values, scores = self._attend(states, windows)
        pooled = _log_summed_odds(text_idx, scores, len(lengths))
        loss, d_logits = _cross_entropy(SHARPNESS * pooled, labels)
        window_weights = np.exp(scores - pooled[text_idx])
        d_scores = (SHARPNESS * d_logits[text_idx] * window_weights).astype(
            states.dtype
        )
        d_values = attention * d_scores
        d_attention = d_values * (values - scores)
        d_states = (
            d_values[..., None] * self.layers["output"]
            + d_attention[..., None] * self.layers["attention"]
        )
        grads, d_vectors = self.gru.backward(tape, d_states)
        grads |= self._embedding_gradients(inputs, d_vectors) | {
            "attention": np.tensordot(d_attention, states, 2),
            "output": np.tensordot(d_values, states, 2),
            "output_bias": d_scores.sum(keepdims=True),
        }
        return loss, grads

    def _embed(self, inputs: WordInputs) -> np.ndarray:
        """Concatenate each word's embedding, mean trigram embedding and evidence features."""
        counts = inputs.trigram_counts
        trigrams = self.embeddings["trigrams"][inputs.trigram_rows]
        subwords = scatter_add_rows(
            np.repeat(np.arange(len(counts)), counts), trigrams, len(counts)
        )
        subwords /= np.maximum(counts, 1)[:, None]
        return np.hstack(
            [self.embeddings["words"][inputs.word_rows], subwords, inputs.evidence]
        )

    def _embedding_gradients(
        self, inputs: WordInputs, d_vectors: np.ndarray
    ) -> Weights:
        d_words, d_subwords = np.hsplit(d_vectors[:, :-CHANNELS], 2)
        counts = inputs.trigram_counts
        d_trigrams = np.repeat(
            d_subwords / np.maximum(counts, 1)[:, None], counts, axis=0
        )
        return {
            "words": scatter_add_rows(inputs.word_rows, d_words, EMBEDDING_ROWS),
            "trigrams": scatter_add_rows(
                inputs.trigram_rows, d_trigrams, EMBEDDING_ROWS
            ),
        }

    def _worst_windows(
        self, vectors: np.ndarray, token_ids: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Score all windows; return the text index, start, end and score of each text's top k."""
        window_counts = -(-lengths // self.stride) + (lengths > 0)
        text_idx = np.repeat(np.arange(len(lengths)), window_counts)
        window_idx = concatenated_ranges(np.zeros_like(window_counts), window_counts)
        text_starts = lengths_to_offsets(lengths)[text_idx]
        starts = text_starts + np.maximum(window_idx - 1, 0) * self.stride
        ends = text_starts + np.minimum(
            (window_idx + 1) * self.stride, lengths[text_idx]
        )
        projected = self.gru.project(vectors)
        scores = np.zeros(len(text_idx))
        for offset in range(0, len(text_idx), WINDOW_BATCH_SIZE):
            rows = slice(offset, offset + WINDOW_BATCH_SIZE)
            batch = build_padded_batch(
                token_ids, starts[rows], ends[rows], 2 * self.stride
            )
            scores[rows] = self._attend(self.gru.states(projected, batch), batch)[2]
        top_k = np.lexsort((-scores, text_idx))[window_idx < TOP_K_WINDOWS]
        return text_idx[top_k], starts[top_k], ends[top_k], scores[top_k]

    def _attend(
        self, states: np.ndarray, windows: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the per-position attention weights and values, and the per-window scores."""
        attention_logits = np.where(
            windows == PADDING, -np.inf, states @ self.layers["attention"]
        )
        attention = softmax(attention_logits, axis=0)
        values = states @ self.layers["output"] + self.layers["output_bias"]
        return attention, values, (attention * values).sum(axis=0)


def _build_training_batch(
    lengths: np.ndarray, clean_idx: np.ndarray, toxic_idx: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the token positions, lengths and labels of the selected texts.

    The clean texts are also concatenated into one extra negative example, so the model learns that
    length alone does not indicate toxicity.
    """
    selected_idx = np.concatenate([clean_idx, toxic_idx])
    augmented_idx = np.concatenate([selected_idx, clean_idx])
    return (
        concatenated_ranges(
            lengths_to_offsets(lengths)[augmented_idx], lengths[augmented_idx]
        ),
        np.append(lengths[selected_idx], lengths[clean_idx].sum()),
        np.repeat([0, 1, 0], [len(clean_idx), len(toxic_idx), 1]),
    )


def _log_summed_odds(
    text_idx: np.ndarray, scores: np.ndarray, num_texts: int
) -> np.ndarray:
    return np.log(
        np.bincount(text_idx, np.exp(scores.astype(float)), num_texts) + 1e-300
    )


def _cross_entropy(logits: np.ndarray, labels: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the mean loss and its gradient with respect to the logits.

    The loss models label noise so that a noisy toxic label is not attributed to harmless words.
    """
    probs = sigmoid(logits)
    noisy_probs = LABEL_NOISE_RATE + (1 - LABEL_NOISE_RATE) * probs
    losses = np.where(labels, -np.log(noisy_probs), np.logaddexp(0, logits))
    d_logits = np.where(
        labels, (LABEL_NOISE_RATE - 1) * probs * (1 - probs) / noisy_probs, probs
    )
    return losses.mean(), d_logits / len(labels)
