"""Assign blocks to the output shards of a training mix without coordination between tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from panelcast.llm.arrays import concatenated_ranges, splitmix64

DRAWS_SCHEMA = "shard long, position long, source_no long, block long"
FEISTEL_ROUNDS = 4


@dataclass(frozen=True)
class Node:
    """A range of ``shards`` and the blocks assigned to it.

    Source ``sources[i]`` contributes ``counts[i]`` blocks, beginning at offset ``starts[i]``.
    """

    shards: range
    sources: np.ndarray
    starts: np.ndarray
    counts: np.ndarray

    def child(self, shards: range, starts: np.ndarray, counts: np.ndarray) -> Node:
        """Create a child node, omitting sources that contribute no blocks to it."""
        has_blocks = counts > 0
        return Node(
            shards, self.sources[has_blocks], starts[has_blocks], counts[has_blocks]
        )


@dataclass(frozen=True)
class SplittingTree:
    """Distributes ``quotas[s]`` blocks of each source ``s`` to shards as a global shuffle would.

    Each node represents a range of shards. Its left child receives a multivariate hypergeometric
    sample of the node's quotas, and its right child receives the remainder. Sampling is seeded per
    node, so every task that visits a node computes the same split. As a result, the counts sum
    exactly to the quotas, shard sizes differ by at most one block, and task retries are
    deterministic.
    """

    quotas: np.ndarray
    shards: int
    seed: int

    def draw_shards(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Map batches of consecutive shard numbers to ``DRAWS_SCHEMA`` rows."""
        for batch in filter(len, batches):
            first_shard = batch.column(0)[0].as_py()
            yield from self.draw(range(first_shard, first_shard + len(batch)))

    def draw(self, shards: range) -> Iterator[pa.RecordBatch]:
        """Generate one ``DRAWS_SCHEMA`` batch per shard, splitting each ancestor node only once."""
        sources = np.arange(len(self.quotas))
        root = Node(
            range(self.shards), sources, np.zeros_like(self.quotas), self.quotas
        )
        return map(self._draw_leaf, self._leaves(root, shards))

    @cached_property
    def _blocks(self) -> int:
        return int(self.quotas.sum())

    def _leaves(self, node: Node, target_shards: range) -> Iterator[Node]:
        if (
            node.shards.stop <= target_shards.start
            or target_shards.stop <= node.shards.start
        ):
            return
        if len(node.shards) == 1:
            yield node
        else:
            for child in self._split(node):
                yield from self._leaves(child, target_shards)

    def _split(self, node: Node) -> tuple[Node, Node]:
        low, high = node.shards.start, node.shards.stop
        middle = (low + high) // 2
        left_size = (
            self._blocks * middle // self.shards - self._blocks * low // self.shards
        )
        left_counts = sample_hypergeometric(
            np.random.default_rng([self.seed, low, high]), node.counts, left_size
        )
        return (
            node.child(range(low, middle), node.starts, left_counts),
            node.child(
                range(middle, high),
                node.starts + left_counts,
                node.counts - left_counts,
            ),
        )

    def _draw_leaf(self, leaf: Node) -> pa.RecordBatch:
        """Select a shard's range of each source's permuted blocks and shuffle within the shard."""
        (shard,) = leaf.shards
        sources = np.repeat(leaf.sources, leaf.counts)
        keys = splitmix64(splitmix64(sources) + np.uint64(self.seed))
        blocks = permute(
            concatenated_ranges(leaf.starts, leaf.counts), self.quotas[sources], keys
        )
        positions = np.random.default_rng([self.seed, shard, shard + 1]).permutation(
            len(blocks)
        )
        return pa.record_batch(
            [np.full(len(blocks), shard), positions, sources, blocks],
            ["shard", "position", "source_no", "block"],
        )


def sample_hypergeometric(
    rng: np.random.Generator, counts: np.ndarray, sample_size: int
) -> np.ndarray:
    """Sample ``sample_size`` items without replacement and return the count per category.

    NumPy's built-in sampler is limited to a billion items. This version uses Bernoulli sampling to
    get a uniform subset of approximately the right size, then adds or removes uniformly chosen
    items to reach ``sample_size``. The result is exact for any population size.
    """
    sampled_counts = rng.binomial(counts, sample_size / max(int(counts.sum()), 1))
    shortfall = sample_size - int(sampled_counts.sum())
    pool_counts = counts - sampled_counts if shortfall > 0 else sampled_counts
    item_indices = rng.choice(int(pool_counts.sum()), abs(shortfall), replace=False)
    categories = np.searchsorted(np.cumsum(pool_counts), item_indices, side="right")
    return sampled_counts + np.sign(shortfall) * np.bincount(
        categories, minlength=len(counts)
    )


def permute(indices: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each index through the pseudorandom permutation of ``range(size)`` defined by its key.

    Uses a Feistel network over the next power of four, with cycle walking to bring out-of-range
    values back into range. The permutation is never materialized.
    """
    half_bits = ((np.frexp(sizes)[1] + 1) // 2).astype(np.uint64)
    permuted = indices.astype(np.uint64)
    pending = np.arange(len(indices))
    while len(pending):
        bits = half_bits[pending]
        mask = (np.uint64(1) << bits) - np.uint64(1)
        left = permuted[pending] >> bits
        right = permuted[pending] & mask
        for round_idx in range(FEISTEL_ROUNDS):
            round_hash = splitmix64(
                right + splitmix64(keys[pending] + np.uint64(round_idx))
            )
            left, right = right, left ^ (round_hash & mask)
        permuted[pending] = (left << bits) | right
        pending = pending[permuted[pending] >= sizes[pending]]
    return permuted.astype(np.int64)
