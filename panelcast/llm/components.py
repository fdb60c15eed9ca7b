"""Distributed connected components for graphs too large for a single machine."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from panelcast.operators.joins import join_large
from panelcast.sources.files import materialize, ship_package

LINKS = "node long, parent long"
LINKS_AT_ONCE = 1 << 20


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    ``edges_df`` has the long columns ``node`` and ``parent``, with ``parent < node``. Each
    iteration points every node at its grandparent (pointer jumping), then each task compresses its
    local edges into stars. The edge count never grows, and path lengths shrink geometrically.
    Edges are partitioned by their larger endpoint, so a high-degree root does not cause skew.
    """
    ship_package(edges_df.sparkSession)
    edges_df = materialize(
        edges_df.select("node", "parent").mapInArrow(_compress_paths, LINKS)
    )
    while not (inner_nodes_df := materialize(_find_inner_nodes(edges_df))).isEmpty():
        reparented_df = join_large(edges_df, inner_nodes_df, ["parent"], "left").select(
            "node", coalesce("grandparent", "parent").alias("parent")
        )
        partitioned_df = reparented_df.repartition("node").sortWithinPartitions("node")
        edges_df = materialize(partitioned_df.mapInArrow(_compress_paths, LINKS))
    return edges_df.withColumnRenamed("parent", "root")


class UnionFind:
    """In-memory disjoint-set structure over a sorted array of ``nodes``.

    For each node, ``roots`` holds the index of the smallest node in its component.
    """

    def __init__(self, nodes: np.ndarray) -> None:
        self.nodes = nodes
        self.roots = np.arange(len(nodes), dtype=np.int32)

    def connect(self, index_pairs: np.ndarray) -> None:
        """Merge the components of each pair of nodes, given as a ``(2, n)`` array of indices."""
        root_pairs = self.roots[index_pairs]
        while (root_pairs := root_pairs[:, root_pairs[0] != root_pairs[1]]).size:
            np.minimum.at(self.roots, root_pairs.max(axis=0), root_pairs.min(axis=0))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents
            root_pairs = self.roots[root_pairs]

    def links(self) -> pa.RecordBatch:
        """Return a spanning forest as ``LINKS`` rows, linking each non-root node to its root."""
        is_child = self.roots != np.arange(len(self.nodes))
        endpoints = [self.nodes[is_child], self.nodes[self.roots[is_child]]]
        return pa.record_batch(endpoints, ["node", "parent"])


def _find_inner_nodes(edges_df: DataFrame) -> DataFrame:
    """Return nodes that have a parent and another edge, each with its smallest parent.

    The result is empty once every component is a star.
    """
    endpoints_df = edges_df.select("node", "parent").union(
        edges_df.select("parent", lit(None))
    )
    return (
        endpoints_df.groupBy("node")
        .agg(F.min("parent").alias("grandparent"), count("*").alias("degree"))
        .where(col("grandparent").isNotNull() & (col("degree") > 1))
        .select(col("node").alias("parent"), "grandparent")
    )


def _compress_paths(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for edges in _chunk_edges(batches):
        nodes, node_indices = np.unique(edges, return_inverse=True)
        union_find = UnionFind(nodes)
        union_find.connect(node_indices.reshape(edges.shape))
        yield union_find.links()


def _chunk_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Buffer batches into chunks of about ``LINKS_AT_ONCE`` edges, split on node boundaries."""
    buffer, num_edges = [], 0
    for batch in batches:
        buffer.append(np.stack([batch["node"].to_numpy(), batch["parent"].to_numpy()]))
        num_edges += len(batch)
        if num_edges >= LINKS_AT_ONCE:
            edges = np.concatenate(buffer, axis=1)
            is_last_node = edges[0] == edges[0, -1]
            yield edges[:, ~is_last_node]
            buffer, num_edges = [edges[:, is_last_node]], 0
    if buffer:
        yield np.concatenate(buffer, axis=1)
