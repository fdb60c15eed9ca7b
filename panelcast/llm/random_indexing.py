"""Word vectors by random indexing (Kanerva, Kristoferson and Holst, 2000).

Every word has a fixed sparse index vector of random signs. Its word vector is the sum of its
neighbours' index vectors over the whole corpus, so words in similar contexts get similar vectors.
Training takes a single pass and uses only sums, so partial aggregates can be merged in any order.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.arrays import splitmix64, lengths_to_offsets
from panelcast.llm.columns import text_of, text_slices
from panelcast.llm.words import TokenizedTexts, flatten_to_bytes, hash_words
from panelcast.sources.files import ship_package

WORD_BATCH_SIZE = 1 << 13
# Map uppercase letters, digits and all other letters to one byte each; punctuation is unchanged.
BYTE_CLASSES = np.frombuffer(
    bytes.maketrans(
        (string.ascii_uppercase + string.digits + string.ascii_lowercase).encode(),
        b"A" * 26 + b"0" * 10 + b"a" * 26,
    )[:128].ljust(256, b"a"),
    np.uint8,
)


@dataclass(frozen=True)
class RandomIndexing:
    """Learns word vectors of size ``dimensions`` from index vectors with ``nonzeros`` entries.

    Case and punctuation are preserved. Words are hashed into ``buckets`` rows, so both the per-task
    table and the table that is collected and broadcast have a fixed size.
    """

    buckets: int = 1 << 16
    dimensions: int = 32
    nonzeros: int = 2

    def fit(self, docs: DataFrame, text: str = "text") -> WordVectors:
        """Fit word vectors on the full corpus. Each task emits at most one row per bucket."""
        ship_package(docs.sparkSession)
        component_cols = self._columns[1:]
        partial_sums = docs.select(text_of(text)).mapInArrow(
            self._sum_partition, ", ".join(f"{name} long" for name in self._columns)
        )
        sums = partial_sums.groupBy("bucket").agg(*map(F.sum, component_cols)).toArrow()
        table = np.zeros((self.buckets, self.dimensions), np.float32)
        table[sums["bucket"].to_numpy()] = np.column_stack(sums.columns[1:])
        table /= np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1)
        return WordVectors(self, table)

    def add_contexts(self, sums: np.ndarray, texts: pa.Array) -> None:
        """Add the index vectors of the previous and next word to each word's row in ``sums``."""
        tokens = TokenizedTexts.split(texts)
        hashes = hash_words(tokens.vocabulary)
        offsets = (hashes % self.buckets).astype(np.int64) * self.dimensions
        is_same_text = tokens.owners[1:] == tokens.owners[:-1]
        left = tokens.codes[:-1][is_same_text]
        right = tokens.codes[1:][is_same_text]
        for components, signs in self.index_entries(hashes):
            for word, neighbour in ((left, right), (right, left)):
                np.add.at(
                    sums.reshape(-1),
                    offsets[word] + components[neighbour],
                    signs[neighbour],
                )

    def index_entries(
        self, hashes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the component and sign of each nonzero entry in the hashes' index vectors."""
        for _ in range(self.nonzeros):
            hashes = splitmix64(hashes)
            components = (hashes >> 1) % self.dimensions
            sign_bits = hashes & 1
            yield components.astype(np.int64), 2 * sign_bits.astype(np.int64) - 1

    @property
    def _columns(self) -> list[str]:
        return ["bucket", *(f"component_{i}" for i in range(self.dimensions))]

    def _sum_partition(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((self.buckets, self.dimensions), np.int64)
        for batch in batches:
            for text_slice in text_slices(batch.column(0)):
                self.add_contexts(sums, batch.column(0)[text_slice])
        nonzero_buckets = np.flatnonzero(sums.any(axis=1))
        yield pa.record_batch(
            [nonzero_buckets, *sums[nonzero_buckets].T], self._columns
        )


@dataclass(frozen=True)
class WordVectors:
    """Embeds a word as its bucket's row of ``contexts`` concatenated with its shape's index vector.

    Rows are L2-normalised, or zero for unseen buckets. Word shapes, such as uppercase ending in
    two exclamation marks, generalise to rare words and other languages.
    """

    indexing: RandomIndexing
    contexts: np.ndarray

    def pool(self, texts: pa.Array) -> np.ndarray:
        """Return one row per text: its mean-pooled word vectors and two repetition features.

        The features are the fractions of words that repeat any earlier word and the immediately
        preceding word. Texts without words get all zeros.
        """
        tokens = TokenizedTexts.split(texts)
        vectors = self.of(tokens.vocabulary)
        sums = np.zeros((len(texts), vectors.shape[1] + 2))
        for total, start, count in zip(
            sums, lengths_to_offsets(tokens.counts), tokens.counts, strict=True
        ):
            codes = tokens.codes[start : start + count]
            for offset in range(0, count, WORD_BATCH_SIZE):
                total[:-2] += vectors.take(
                    codes[offset : offset + WORD_BATCH_SIZE], axis=0
                ).sum(axis=0)
            sorted_codes = np.sort(codes)
            total[-2] = np.count_nonzero(sorted_codes[1:] == sorted_codes[:-1])
            total[-1] = np.count_nonzero(codes[1:] == codes[:-1])
        return sums / np.maximum(tokens.counts, 1)[:, None]

    def of(self, vocabulary: pa.Array) -> np.ndarray:
        """Return the vector of each word in ``vocabulary``."""
        shapes = np.zeros((len(vocabulary), self.indexing.dimensions), np.float32)
        for components, signs in self.indexing.index_entries(
            _encode_word_shapes(vocabulary)
        ):
            shapes[np.arange(len(vocabulary)), components] += signs
        return np.hstack(
            [self.contexts[hash_words(vocabulary) % len(self.contexts)], shapes]
        )


def _encode_word_shapes(vocabulary: pa.Array) -> np.ndarray:
    """Pack the classes of each word's first byte and last two bytes into one integer."""
    content, lengths = flatten_to_bytes(vocabulary)
    first = lengths_to_offsets(lengths)
    last = np.cumsum(lengths) - 1
    classes = BYTE_CLASSES[
        content[np.stack([first, np.maximum(last - 1, first), last], axis=1)]
    ]
    return classes @ np.array([1 << 16, 1 << 8, 1])
