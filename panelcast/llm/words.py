"""Flat byte and token arrays for batches of texts, avoiding a Python object per word."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from panelcast.llm.arrays import concatenated_ranges, splitmix64


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded tokens for a batch of texts.

    For each token, ``codes`` holds its ``vocabulary`` index and ``owners`` holds its text's index.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    owners: np.ndarray
    counts: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> TokenizedTexts:
        """Split texts on ASCII whitespace. ``counts`` holds the number of tokens per text."""
        token_lists = pc.ascii_split_whitespace(texts)
        is_word = pc.not_equal(token_lists.values, "")
        encoded = token_lists.values.filter(is_word).dictionary_encode()
        empty_idx = np.flatnonzero(~is_word.to_numpy(zero_copy_only=False))
        offsets = token_lists.offsets.to_numpy()
        counts = np.diff(offsets - np.searchsorted(empty_idx, offsets))
        text_idx = np.repeat(np.arange(len(texts), dtype=np.int32), counts)
        return cls(encoded.dictionary, encoded.indices.to_numpy(), text_idx, counts)


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and the byte length of each."""
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(0, np.int64)
    binary = texts.cast(pa.large_binary())
    _, offsets_buf, data_buf = binary.buffers()
    offsets = np.frombuffer(offsets_buf, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return np.frombuffer(data_buf or b"", np.uint8)[offsets[0] : offsets[-1]], np.diff(
        offsets
    )


def hash_words(words: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each word from the sum of its (position, byte) hashes."""
    data, lengths = flatten_to_bytes(words)
    positions = concatenated_ranges(np.zeros_like(lengths), lengths)
    prefix_sums = np.append(np.uint64(0), np.cumsum(splitmix64(positions * 256 + data)))
    ends = np.cumsum(lengths)
    return splitmix64(prefix_sums[ends] - prefix_sums[ends - lengths])
