"""Near-duplicate detection using SimHash with pigeonhole blocking.

Each fingerprint is split into ``blocks`` blocks. Two fingerprints that differ in at most
``max_distance`` bits match on at least ``blocks - max_distance`` blocks, so joining on every
combination of that many blocks finds all near-duplicate pairs (Manku, Jain and Das Sarma, 2007).
Candidate pairs are then verified by Hamming distance.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    create_map,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from panelcast.functions.values import column
from panelcast.llm.columns import map_texts, row_key, unique_column_name, text_of
from panelcast.llm.components import LINKS, UnionFind, connected_components
from panelcast.operators.columns import union_by_name
from panelcast.operators.joins import join_large
from panelcast.sources.files import Scratch, materialize, ship_package

FINGERPRINT_BITS = 64
SHINGLE_SEED = 42
SHINGLE_BATCH_SIZE = 1 << 15
COMPARISON_BATCH_SIZE = 32


@dataclass(frozen=True)
class SimHash:
    """Clusters documents into connected components by fingerprint Hamming distance.

    Text is split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle. A null or blank text has fingerprint zero and
    is matched like any other.

    The last four fields affect performance only. More ``blocks`` produce more, smaller buckets. A
    bucket with more than ``small_bucket`` fingerprints is split into chunks of about
    ``chunk_size``, and one with more than ``huge_bucket`` is re-bucketed on additional blocks.
    """

    shingle_words: int = 4
    max_distance: int = 4
    blocks: int = 6
    small_bucket: int = 32
    chunk_size: int = 4096
    huge_bucket: int = 1 << 17

    def __post_init__(self) -> None:
        if not 0 <= self.max_distance < self.blocks <= FINGERPRINT_BITS:
            raise ValueError(
                f"blocks must be above max_distance and at most {FINGERPRINT_BITS}"
            )
        if self.huge_bucket < max(2**self.blocks, self.small_bucket):
            raise ValueError(
                "huge_bucket must be at least small_bucket and 2 ** blocks"
            )

    def group(
        self, docs: DataFrame, doc_id: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Return each row's id, ``fingerprint`` and ``component_id`` (its component's minimum id).

        Rows with a null id still connect other rows. If every id in a component is null, so is its
        ``component_id``.
        """
        with Scratch() as scratch:
            fingerprints = materialize(
                docs.select(column(doc_id).alias("id"), self._fingerprint(docs, text))
            )
            component_ids = self._first_of_group(fingerprints, col("id"))
            grouped = scratch.keep(
                join_large(fingerprints, component_ids, ["fingerprint"])
            )
        return grouped.toDF(doc_id, "fingerprint", "component_id")

    def deduplicate(
        self, docs: DataFrame, doc_id: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Keep only the row with the smallest id in each component, preserving all columns.

        Null ids sort last, and ties are broken by a hash of the text. If both id and text match,
        an arbitrary row is kept. Texts are shuffled once, after map-side deduplication.
        """
        key_col = unique_column_name(docs, "row")
        rank = struct(
            column(doc_id).isNull().alias("unnamed"),
            column(doc_id).alias("id"),
            row_key(doc_id, text).alias("row"),
        )
        with Scratch() as scratch:
            ranked = materialize(
                docs.select(rank.alias("rank"), self._fingerprint(docs, text))
            )
            min_ranks = (
                self._members(ranked, col("rank")).groupBy("root").agg(F.min("first"))
            )
            canonical_keys = scratch.keep(
                min_ranks.select(min_ranks[1]["row"].alias(key_col))
            )
        distinct_docs = docs.withColumn(key_col, row_key(doc_id, text)).dropDuplicates(
            [key_col]
        )
        return distinct_docs.join(canonical_keys, key_col, "left_semi").drop(key_col)

    def links(self, fingerprints: DataFrame) -> DataFrame:
        """Return (``node``, ``parent``) edges with the same components as the full match graph.

        ``fingerprints`` must have a ``fingerprint`` column with unique values. Small buckets are
        self-joined. Large buckets are chunked so that each pair of chunks can run in any task,
        which emits only a spanning forest of its matches. Oversized buckets are re-bucketed by
        splitting their unmasked bits into blocks. Each round leaves fewer unmasked bits, so no
        bucket is oversized after a few rounds, regardless of the number of near-duplicates.
        """
        ship_package(fingerprints.sparkSession)
        size, edge_dfs, masks = col("count"), [], [0]
        pending = fingerprints.select("fingerprint", lit(0).cast("long").alias("mask"))
        while True:
            bucketed = self._into_buckets(pending, masks)
            large = materialize(
                bucketed.groupBy("bucket").count().where(size > self.small_bucket)
            )
            with_sizes = join_large(bucketed, large, ["bucket"], "left")
            edge_dfs.append(self._small_bucket_links(with_sizes.where(size.isNull())))
            edge_dfs.append(
                self._crowded_bucket_links(with_sizes.where(size <= self.huge_bucket))
            )
            if large.where(size > self.huge_bucket).isEmpty():
                return union_by_name(edge_dfs)
            pending = materialize(with_sizes.where(size > self.huge_bucket))
            masks = [mask for (mask,) in pending.select("mask").distinct().collect()]

    def fingerprint_text(self, text: bytes) -> int:
        """Return the SimHash as a signed long: the bits set in over half of the shingle hashes."""
        words = text.lower().split()
        width = min(self.shingle_words, len(words))
        shingles = map(
            b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
        )
        hashes = map(xxh64_intdigest, shingles, repeat(SHINGLE_SEED))
        bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
        num_shingles = 0
        while len(batch := np.fromiter(islice(hashes, SHINGLE_BATCH_SIZE), "<u8")):
            bits = np.unpackbits(batch.view(np.uint8)).reshape(-1, FINGERPRINT_BITS)
            bit_counts += bits.sum(axis=0, dtype=np.uint16)
            num_shingles += len(batch)
        return int(np.packbits(2 * bit_counts > num_shingles).view("<i8")[0])

    def _fingerprint(self, docs: DataFrame, text: str) -> Column:
        texts = text_of(text).cast("binary")
        fingerprints = map_texts(
            docs.sparkSession, self._fingerprint_batch, pa.int64(), texts
        )
        return fingerprints.alias("fingerprint")

    def _fingerprint_batch(self, texts: pa.Array) -> pa.Array:
        return pa.array(map(self.fingerprint_text, texts.to_pylist()), pa.int64())

    def _members(self, fingerprints: DataFrame, rank: Column) -> DataFrame:
        """Return one row per fingerprint with its minimum rank (``first``) and component ``root``.

        Exact duplicates collapse into a single graph node at this step.
        """
        nodes = materialize(
            fingerprints.groupBy("fingerprint").agg(F.min(rank).alias("first"))
        )
        roots = connected_components(self.links(nodes)).withColumnRenamed(
            "node", "fingerprint"
        )
        members = nodes.join(roots, "fingerprint", "left")
        return members.withColumn("root", coalesce("root", "fingerprint"))

    def _first_of_group(self, fingerprints: DataFrame, rank: Column) -> DataFrame:
        """Return one row per fingerprint with its component's minimum rank as ``first``."""
        members = materialize(self._members(fingerprints, rank))
        min_ranks = members.groupBy("root").agg(F.min("first").alias("first"))
        return join_large(members.drop("first"), min_ranks, ["root"]).drop("root")

    def _into_buckets(self, fingerprints: DataFrame, masks: list[int]) -> DataFrame:
        """Explode rows by refined ``mask`` and hash the masked bits into a ``bucket`` key."""
        mask_map = create_map(
            *(lit(item) for mask in masks for item in (mask, self._finer_masks(mask)))
        ).cast("map<long, array<long>>")
        rows = fingerprints.select(
            "fingerprint", explode(mask_map[col("mask")]).alias("mask")
        )
        if masks != [0]:
            # Different parent buckets of a fingerprint can produce the same sub-bucket.
            rows = rows.distinct()
        masked_bits = col("fingerprint").bitwiseAND(col("mask"))
        return rows.withColumn("bucket", xxhash64("mask", masked_bits))

    def _finer_masks(self, mask: int) -> list[int]:
        """Extend ``mask`` with each combination of ``blocks - max_distance`` unmasked blocks.

        The masks are returned as signed longs.
        """
        unmasked_bits = [
            1 << bit for bit in range(FINGERPRINT_BITS) if not mask >> bit & 1
        ]
        block_masks = [sum(unmasked_bits[i :: self.blocks]) for i in range(self.blocks)]
        block_combos = combinations(block_masks, self.blocks - self.max_distance)
        masks = [mask % 2**FINGERPRINT_BITS | sum(combo) for combo in block_combos]
        return np.array(masks, np.uint64).view(np.int64).tolist()

    def _small_bucket_links(self, bucketed: DataFrame) -> DataFrame:
        node, parent = col("node"), col("parent")
        members = bucketed.select("fingerprint", "bucket")
        pairs = members.toDF("node", "bucket").join(
            members.toDF("parent", "bucket"), "bucket"
        )
        is_near_duplicate = bit_count(node.bitwiseXOR(parent)) <= self.max_distance
        return pairs.where((parent < node) & is_near_duplicate).select(node, parent)

    def _crowded_bucket_links(self, bucketed: DataFrame) -> DataFrame:
        num_chunks = ceil(col("count") / self.chunk_size)
        chunk, last_chunk = col("chunk"), num_chunks - 1
        chunks = bucketed.groupBy(
            "bucket", "count", pmod(xxhash64("fingerprint"), num_chunks).alias("chunk")
        ).agg(collect_list("fingerprint").alias("members"))
        left = chunks.select(
            "bucket", chunk, explode(sequence(chunk, last_chunk)), "members"
        )
        right = chunks.select(
            "bucket", explode(sequence(lit(0), chunk)), chunk, "members"
        )
        join_keys = ["bucket", "row", "column"]
        tiles = left.toDF(*join_keys, "left").join(
            right.toDF(*join_keys, "right"), join_keys
        )
        return tiles.select("left", "right").mapInArrow(self._link_tiles, LINKS)

    def _link_tiles(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left, right in zip(batch["left"], batch["right"], strict=True):
                yield self._spanning_forest(
                    left.values.to_numpy(), right.values.to_numpy()
                )

    def _spanning_forest(self, left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
        forest = UnionFind(np.union1d(left, right))
        left_idx, right_idx = (
            np.searchsorted(forest.nodes, side) for side in (left, right)
        )
        for start in range(0, len(left), COMPARISON_BATCH_SIZE):
            batch_idx = left_idx[start : start + COMPARISON_BATCH_SIZE]
            distances = np.bitwise_count(
                (forest.nodes[batch_idx, None] ^ right).view(np.uint64)
            )
            roots_differ = forest.roots[batch_idx, None] != forest.roots[right_idx]
            new_edges = np.flatnonzero(roots_differ & (distances <= self.max_distance))
            rows, columns = np.divmod(new_edges, len(right))
            forest.connect(np.stack([batch_idx[rows], right_idx[columns]]))
        return forest.links()
