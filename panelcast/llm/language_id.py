"""Language identification with a byte-level bidirectional GRU.

The network predicts language probabilities for every byte, which are mean-pooled per document.
Because it operates on bytes, it needs no tokenizer and has no out-of-vocabulary characters.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, greatest, lit, pmod, substring, xxhash64

from panelcast.functions.values import column
from panelcast.llm.arrays import (
    concatenated_ranges,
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
    softmax,
)
from panelcast.llm.sampling import luck, sample_per_label
from panelcast.llm.words import flatten_to_bytes

UNDETERMINED = "und"
LETTER_PATTERN = r"\p{L}"
SEGMENT_BATCH_SIZE = 1024
PREDICTION_TYPE = pa.struct(
    [
        ("lang_pred", pa.string()),
        ("score", pa.float64()),
        ("probabilities", pa.list_(pa.float64())),
    ]
)
SPANS_TYPE = pa.list_(
    pa.struct([("lang", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
)


@dataclass(frozen=True)
class LanguageIdentifier:
    """Trains a ``LanguageModel`` with backpropagation through time.

    The training sample is capped at ``max_documents``, split evenly across the ``max_languages``
    most frequent languages. Each document contributes ``excerpt_chars`` characters from a random
    offset. The sequence length is ``segment_bytes``. Increase ``hidden`` and ``steps`` when
    training on many languages.
    """

    max_documents: int = 8000
    max_languages: int = 500
    excerpt_chars: int = 1000
    segment_bytes: int = 64
    embedding: int = 16
    hidden: int = 8
    steps: int = 250
    batch_size: int = 96
    learning_rate: float = 0.03
    seed: int = 0

    def fit(
        self, docs: DataFrame, lang_col: str = "lang", text_col: str = "text"
    ) -> LanguageModel:
        """Fit on labeled rows that contain at least one letter. Duplicate texts count once."""
        labeled = docs.where(column(lang_col).isNotNull()).select(
            column(lang_col).cast("string").alias("label"),
            text_of(text_col).alias("text"),
        )
        ranked_labels = labeled.groupBy("label").count().orderBy(desc("count"), "label")
        counts = dict(ranked_labels.limit(self.max_languages).collect())
        n_offsets = greatest(F.length("text") - self.excerpt_chars, lit(0)) + 1
        start = pmod(xxhash64("text"), n_offsets).cast("int") + 1
        excerpt = substring("text", start, self.excerpt_chars).alias("excerpt")
        excerpts = labeled.select("label", excerpt, luck(self.seed, col("text")))
        sample = sample_per_label(
            excerpts, counts, self.max_documents // max(len(counts), 1)
        )
        table = sample.toArrow().sort_by(
            [("label", "ascending"), ("luck", "ascending")]
        )
        table = table.filter(pc.match_substring_regex(table["excerpt"], LETTER_PATTERN))
        return self.train(table["excerpt"].combine_chunks(), table["label"].to_pylist())

    def train(self, texts: pa.Array, labels: Sequence[str]) -> LanguageModel:
        """Train on random segments of in-memory texts.

        Languages are sampled in proportion to the square root of their byte counts. Rare languages
        are still learned, but a few mislabeled texts cannot capture half of the predictions for
        their true language.
        """
        rng = np.random.default_rng(self.seed)
        languages, targets = np.unique(np.array(labels, object), return_inverse=True)
        model = LanguageModel(languages.tolist(), self, rng)
        if len(languages) < 2:
            return model
        content, lengths = flatten_to_bytes(texts)
        starts = lengths_to_offsets(lengths)
        sampling_probs = lengths / np.sqrt(np.bincount(targets, lengths))[targets]
        sampling_probs /= sampling_probs.sum()
        optimizer = Adam(model.weights, self.learning_rate, self.steps)
        for indices in rng.choice(
            len(texts), (self.steps, self.batch_size), p=sampling_probs
        ):
            offsets = rng.integers(
                np.maximum(lengths[indices] - self.segment_bytes, 0) + 1
            )
            batch_starts = starts[indices] + offsets
            batch_ends = starts[indices] + lengths[indices]
            byte_ids = build_padded_batch(
                content, batch_starts, batch_ends, self.segment_bytes
            )
            optimizer.step(model.loss_and_gradients(byte_ids, targets[indices])[1])
        return model


class LanguageModel:
    """Byte embeddings, a bidirectional GRU and a per-position softmax over ``languages``."""

    def __init__(
        self, languages: list[str], config: LanguageIdentifier, rng: np.random.Generator
    ) -> None:
        self.languages = languages
        self.segment_bytes = config.segment_bytes
        self.gru = BiGRU(rng, config.embedding, config.hidden)
        self.weights = self.gru.weights | {
            "bytes": rng.normal(0, 0.5, (256, config.embedding)).astype(np.float32),
            "output": init_weights(rng, 2 * config.hidden, len(languages)),
            "output_bias": np.zeros((len(languages), 1, 1), np.float32),
        }

    def predict(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add ``lang_pred``, its ``score`` and the ``probabilities`` of all ``languages``.

        The result is ``und`` with zero scores if the text is null or has no letters, or if the
        model has no languages. Ties go to the language that sorts first. Requires no shuffle.
        """
        prediction = map_texts(
            docs.sparkSession, self.predict_batch, PREDICTION_TYPE, text_of(text_col)
        )
        return docs.withColumns(
            {name: prediction[name] for name in PREDICTION_TYPE.names}
        )

    def locate(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add ``lang_spans``: the text's monolingual spans in order, each with its ``lang``.

        ``start`` and ``end`` (exclusive) are code point offsets, accurate to about one segment.
        The spans cover the whole text. Texts that ``predict`` leaves undetermined have no spans.
        """
        spans = map_texts(
            docs.sparkSession, self.locate_batch, SPANS_TYPE, text_of(text_col)
        )
        return docs.withColumn("lang_spans", spans)

    def predict_batch(self, texts: pa.Array) -> pa.Array:
        """Return a ``PREDICTION_TYPE`` struct for each text."""
        has_letter = _has_letter(texts)
        pooled = np.zeros((len(texts), len(self.languages)))
        if self.languages:
            pooled[has_letter] = self.pool(texts.filter(has_letter))
        rows = [
            (
                self.languages[row.argmax()] if row.any() else UNDETERMINED,
                row.max(initial=0),
                row,
            )
            for row in pooled
        ]
        return pa.array(rows, PREDICTION_TYPE)

    def locate_batch(self, texts: pa.Array) -> pa.Array:
        """Return a ``SPANS_TYPE`` list for each text.

        Scores are smoothed over adjacent segments, so a single foreign name does not start a span.
        """
        spans = [[] for _ in texts]
        valid_indices = np.flatnonzero(_has_letter(texts))
        if not self.languages:
            return pa.array(spans, SPANS_TYPE)
        content, lengths = flatten_to_bytes(texts.take(valid_indices))
        text_ids, starts, prob_sums = self._read_segments(content, lengths)
        smoothed = prob_sums.copy()
        is_same_text = (text_ids[1:] == text_ids[:-1])[:, None]
        smoothed[1:] += prob_sums[:-1] * is_same_text
        smoothed[:-1] += prob_sums[1:] * is_same_text
        lang_ids = smoothed.argmax(axis=1)
        boundaries = np.flatnonzero(
            np.diff(text_ids * len(self.languages) + lang_ids, prepend=-1)
        )
        n_chars = np.add.reduceat(
            content & 0xC0 != 0x80, starts[boundaries], dtype=np.int64
        )
        for boundary, length in zip(
            boundaries[n_chars > 0], n_chars[n_chars > 0], strict=True
        ):
            text_spans = spans[valid_indices[text_ids[boundary]]]
            start = text_spans[-1][2] if text_spans else 0
            text_spans.append(
                (self.languages[lang_ids[boundary]], start, start + length)
            )
        return pa.array(spans, SPANS_TYPE)

    def pool(self, texts: pa.Array) -> np.ndarray:
        """Mean-pool the language probabilities over all bytes of each text."""
        text_ids, _, prob_sums = self._read_segments(*flatten_to_bytes(texts))
        totals = scatter_add_rows(text_ids, prob_sums, len(texts))
        return totals / np.maximum(totals.sum(axis=1, keepdims=True), 0.5)

    def loss_and_gradients(
        self, byte_ids: np.ndarray, targets: np.ndarray
    ) -> tuple[float, Weights]:
        """Return the mean per-byte cross-entropy and gradients, given one target per sequence."""
        states, tape = self.gru.forward(self.weights["bytes"], byte_ids)
        probabilities = self._label(states, byte_ids)
        one_hot = (np.arange(len(self.languages))[:, None, None] == targets) & (
            byte_ids != PADDING
        )
        d_logits = (probabilities - one_hot) / int(one_hot.sum())
        d_states = np.tensordot(d_logits, self.weights["output"], (0, 1))
        gradients, d_embeddings = self.gru.backward(tape, d_states)
        return -np.log(probabilities[one_hot] + 1e-30).mean(), gradients | {
            "bytes": d_embeddings,
            "output": np.tensordot(states, d_logits, ((0, 1), (1, 2))),
            "output_bias": d_logits.sum(axis=(1, 2), keepdims=True),
        }

    def _read_segments(
        self, content: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each segment's text index, start byte offset and summed byte probabilities."""
        n_segments = -(-lengths // self.segment_bytes)
        text_ids = np.repeat(np.arange(len(lengths)), n_segments)
        segment_indices = concatenated_ranges(np.zeros_like(n_segments), n_segments)
        starts = (
            lengths_to_offsets(lengths)[text_ids] + segment_indices * self.segment_bytes
        )
        ends = np.cumsum(lengths)[text_ids]
        projected = self.gru.project(self.weights["bytes"])
        prob_sums = np.zeros((len(text_ids), len(self.languages)))
        for batch_start in range(0, len(text_ids), SEGMENT_BATCH_SIZE):
            batch = slice(batch_start, batch_start + SEGMENT_BATCH_SIZE)
            byte_ids = build_padded_batch(
                content, starts[batch], ends[batch], self.segment_bytes
            )
            prob_sums[batch] = (
                self._label(self.gru.states(projected, byte_ids), byte_ids)
                .sum(axis=1)
                .T
            )
        return text_ids, starts, prob_sums

    def _label(self, states: np.ndarray, byte_ids: np.ndarray) -> np.ndarray:
        """Return probabilities of shape (language, position, sequence), with padding zeroed."""
        logits = (
            np.tensordot(self.weights["output"], states, (0, 2))
            + self.weights["output_bias"]
        )
        return softmax(logits, axis=0) * (byte_ids != PADDING)


def _has_letter(texts: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(texts, LETTER_PATTERN).to_numpy(
        zero_copy_only=False
    )
