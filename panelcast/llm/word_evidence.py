"""Word-level and character-level input features for the toxicity network.

A few hundred labelled documents are too few to learn word importance from scratch. Each word and
character n-gram therefore also gets its log-count ratio between toxic and clean training text as a
feature, following Wang and Manning (2012), and the network learns how to weight it.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from panelcast.llm.arrays import concatenated_ranges, splitmix64, lengths_to_offsets
from panelcast.llm.words import TokenizedTexts, flatten_to_bytes, hash_words

NGRAM_BYTES = (4, 5, 6, 7, 8)
# One channel for the whole word, one per n-gram width, and one for word frequency in clean text.
CHANNELS = len(NGRAM_BYTES) + 2
WHOLE_WORD, FAMILIARITY = 0, CHANNELS - 1
PSEUDO_COUNT = 2
MIN_EVIDENCE = 0.5
PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
# Non-ASCII punctuation to trim from both ends of each word.
OTHER_PUNCTUATION = "«»‹›“”„‘’‚…–—¡¿ "


def tokenize_texts(texts: pa.Array) -> TokenizedTexts:
    """Split texts into lowercase words on whitespace and punctuation."""
    cleaned = [
        text.translate(PUNCTUATION_TO_SPACE)
        for text in texts.cast(pa.binary()).to_pylist()
    ]
    tokens = TokenizedTexts.split(pa.array(cleaned, pa.binary()).view(pa.string()))
    vocab = pc.utf8_lower(
        pc.utf8_trim(tokens.vocabulary, OTHER_PUNCTUATION)
    ).dictionary_encode()
    return replace(
        tokens,
        vocabulary=vocab.dictionary,
        codes=vocab.indices.to_numpy()[tokens.codes],
    )


class SubwordHashes:
    """Hashes of words and their byte n-grams. Words are space-padded at both ends for n-grams."""

    def __init__(self, vocabulary: pa.Array) -> None:
        self.word_hashes = hash_words(vocabulary)
        data, self._lengths = flatten_to_bytes(
            pc.binary_join_element_wise("", vocabulary, "", " ")
        )
        padded = np.append(data, np.zeros(8, np.uint8))
        self._next_eight_bytes = np.ndarray(
            len(data), "<u8", padded, strides=(1,)
        ).copy()

    def ngrams(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of integer-encoded n-grams in word order, and the count per word."""
        counts = np.maximum(self._lengths - width + 1, 0)
        positions = concatenated_ranges(lengths_to_offsets(self._lengths), counts)
        return self._next_eight_bytes[positions] & np.uint64(256**width - 1), counts

    def channels(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (feature hashes, word indices) for whole words, then for each n-gram width."""
        word_idx = np.arange(len(self.word_hashes))
        yield self.word_hashes, word_idx
        for width in NGRAM_BYTES:
            ngrams, counts = self.ngrams(width)
            yield splitmix64(ngrams), np.repeat(word_idx, counts)


@dataclass(frozen=True)
class Evidence:
    """Per-label ``counts`` of all words and of the n-grams associated with toxic text."""

    features: list[pd.Index]
    counts: list[np.ndarray]
    toxic_share: float

    @classmethod
    def count(
        cls, tokens: TokenizedTexts, subwords: SubwordHashes, labels: np.ndarray
    ) -> Evidence:
        """Count feature occurrences per label in the training texts."""
        counts = _count_distinct_contexts(tokens, labels)
        evidence = cls([], [], (counts[1].sum() + 1) / (counts.sum() + 2))
        for channel, (features, word_idx) in enumerate(subwords.channels()):
            feature_ids, uniques = pd.factorize(features)
            clean, toxic = (
                np.bincount(feature_ids, row[word_idx], len(uniques)) for row in counts
            )
            selected = (evidence._strength(clean - 1, toxic) > 0) | (
                channel == WHOLE_WORD
            )
            evidence.features.append(pd.Index(uniques[selected]))
            evidence.counts.append(
                np.stack([clean[selected], toxic[selected]]).astype(np.float32)
            )
        return evidence

    def of(
        self, subwords: SubwordHashes, training_label: int | None = None
    ) -> np.ndarray:
        """Return each word's maximum evidence in each channel.

        For training texts, one occurrence is subtracted from the counts of ``training_label``
        (leave-one-out) to avoid target leakage.
        """
        held_out = np.array([[training_label == 0], [training_label == 1]])
        max_evidence = np.zeros((CHANNELS, len(subwords.word_hashes)), np.float32)
        for channel, (features, word_idx) in enumerate(subwords.channels()):
            rows = self.features[channel].get_indexer(features)
            clean, toxic = np.maximum(
                self.counts[channel][:, rows[rows >= 0]] - held_out, 0
            )
            strength = self._strength(clean, toxic).astype(np.float32)
            np.maximum.at(max_evidence[channel], word_idx[rows >= 0], strength)
            if channel == WHOLE_WORD:
                max_evidence[FAMILIARITY, rows >= 0] = clean / (clean + PSEUDO_COUNT)
        return max_evidence.T

    def _strength(self, clean: np.ndarray, toxic: np.ndarray) -> np.ndarray:
        """Return the smoothed log-count ratio minus ``MIN_EVIDENCE``."""
        expected_toxic = (
            np.maximum(clean, 0) * self.toxic_share / (1 - self.toxic_share)
        )
        return (
            np.log((toxic + PSEUDO_COUNT) / (expected_toxic + PSEUDO_COUNT))
            - MIN_EVIDENCE
        )


def _count_distinct_contexts(tokens: TokenizedTexts, labels: np.ndarray) -> np.ndarray:
    """Return the number of distinct contexts per word, indexed by (label, word).

    A word is counted once per pair of neighbouring words, and texts that mostly duplicate others
    or repeat themselves are skipped. Otherwise, a toxic text with many near-duplicates would
    inflate the toxic counts of all its rare words.
    """
    token_labels = labels.astype(np.uint8)[tokens.owners]
    context_keys = token_labels.astype(np.uint64)
    for shift in (-1, 0, 1):
        context_keys *= np.uint64(len(tokens.vocabulary))
        context_keys += np.roll(tokens.codes, shift).astype(np.uint32)
    is_first = np.zeros(len(context_keys), bool)
    is_first[np.unique(context_keys, return_index=True)[1]] = True
    is_original = (
        2 * np.bincount(tokens.owners[is_first], minlength=len(labels)) >= tokens.counts
    )
    mask = is_first & is_original[tokens.owners]
    return np.stack(
        [
            np.bincount(
                tokens.codes[mask & (token_labels == label)],
                minlength=len(tokens.vocabulary),
            )
            for label in (0, 1)
        ]
    )
