"""NumPy helpers shared by several operators."""

from __future__ import annotations

import numpy as np


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to well-distributed 64-bit values using the SplitMix64 finaliser."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets (an exclusive prefix sum)."""
    return np.cumsum(lengths) - lengths


def concatenated_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into a single array."""
    return np.repeat(starts - lengths_to_offsets(lengths), lengths) + np.arange(
        lengths.sum()
    )


def scatter_add_rows(
    row_indices: np.ndarray, vectors: np.ndarray, num_rows: int
) -> np.ndarray:
    """Sum ``vectors`` by row index into a matrix with ``num_rows`` rows."""
    num_cols = vectors.shape[-1]
    flat_indices = (row_indices[..., None] * num_cols + np.arange(num_cols)).ravel()
    sums = np.bincount(flat_indices, vectors.ravel(), num_rows * num_cols)
    return sums.reshape(num_rows, num_cols).astype(vectors.dtype)
