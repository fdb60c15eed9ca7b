"""Exact top-k inner product search using tiled matrix multiplication.

Queries are hash-partitioned into blocks and candidates into shards. Each (block, shard) pair forms
a tile that keeps only the top k per query. These partial results are combined by tree reduction.
Nothing is broadcast or collected, so both sides can be arbitrarily large.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    flatten,
    floor,
    forall,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from panelcast.functions.values import column
from panelcast.llm.arrays import lengths_to_offsets
from panelcast.sources.files import Scratch, materialize, ship_package

MAX_SCORES_PER_BATCH = 1 << 21
INT64_INFO = np.iinfo(np.int64)


@dataclass(frozen=True)
class ExactSearch:
    """Finds each query's ``k`` candidates with the highest inner product.

    The other fields only affect performance: a tile holds about ``block_rows`` queries and
    ``shard_rows`` candidates, and each merge combines ``fan_in`` top-k lists.
    """

    k: int = 20
    block_rows: int = 8192
    shard_rows: int = 16384
    fan_in: int = 16

    def __post_init__(self) -> None:
        if self.k < 1 or self.fan_in < 2:
            raise ValueError("k must be at least 1 and fan_in at least 2")

    def nearest(
        self,
        queries: DataFrame,
        candidates: DataFrame,
        vec_id: str = "vec_id",
        vector: str = "embedding",
    ) -> DataFrame:
        """Return the top-k matches as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

        Ties are broken by ascending id, and candidates with the query's own id are excluded.
        Integer vectors get exact long scores that saturate on overflow; others get doubles. Shorter
        vectors are zero-padded. Rows are dropped if the id or vector is null, or a component is
        null or not finite. Duplicate candidates are ranked once per occurrence, while queries are
        deduplicated.
        """
        ship_package(queries.sparkSession)
        element_types = [
            df.schema[vector].dataType.elementType for df in (queries, candidates)
        ]
        numeric_type = (
            "long"
            if all(isinstance(t, IntegralType) for t in element_types)
            else "double"
        )
        with Scratch() as scratch:
            queries_df, candidates_df = (
                materialize(_deduplicate_vectors(df, vec_id, vector, numeric_type))
                for df in (queries, candidates)
            )
            num_blocks = max(math.ceil(queries_df.count() / self.block_rows), 1)
            num_shards = max(math.ceil(candidates_df.count() / self.shard_rows), 1)
            blocks_df = queries_df.select(
                "*",
                _assign_partition("block", num_blocks),
                _replicate_to_partitions("shard", num_shards),
            )
            shards_df = candidates_df.select(
                "*",
                _replicate_to_partitions("block", num_blocks),
                _assign_partition("shard", num_shards),
            )
            tiles = blocks_df.groupBy("block", "shard").cogroup(
                shards_df.groupBy("block", "shard")
            )
            top_k_df = tiles.applyInArrow(
                partial(_search_tile, k=self.k),
                f"id long, key long, shard long, best array<struct<cost: {numeric_type}, id: long>>",
            )
            ranked_df = self._merge(top_k_df, num_shards).select(
                "id", posexplode("best")
            )
            return scratch.keep(
                ranked_df.select(
                    col("id").alias("query_id"),
                    (col("pos") + 1).alias("rank"),
                    col("col.id").alias("vec_id"),
                    (-col("col.cost")).alias("score"),
                )
            )

    def _merge(self, top_k_df: DataFrame, num_shards: int) -> DataFrame:
        """Tree-reduce each query's top-k lists, with at most ``fan_in`` lists per group."""
        merged_top_k = F.slice(sort_array(flatten(collect_list("best"))), 1, self.k)
        while num_shards > 1:
            parent_shard = floor(col("shard") / self.fan_in).alias("shard")
            top_k_df = top_k_df.groupBy("id", "key", parent_shard).agg(
                merged_top_k.alias("best")
            )
            num_shards = math.ceil(num_shards / self.fan_in)
        return top_k_df


def is_finite(vector: Column) -> Column:
    """Return whether all components are finite, or null for a null vector or component."""
    return forall(vector, lambda value: F.abs(value.cast("double")) < math.inf)


def _deduplicate_vectors(
    df: DataFrame, vec_id: str, vector: str, numeric_type: str
) -> DataFrame:
    """Deduplicate valid rows and count them in ``copies``, so duplicates cannot skew a tile."""
    typed_df = df.select(
        column(vec_id).cast("long").alias("id"),
        column(vector).cast(f"array<{numeric_type}>").alias("vector"),
    )
    valid_df = typed_df.where(col("id").isNotNull() & is_finite(col("vector")))
    deduplicated_df = valid_df.groupBy("id", "vector").agg(count("*").alias("copies"))
    return deduplicated_df.withColumn("key", xxhash64("id", "vector"))


def _assign_partition(name: str, num_partitions: int) -> Column:
    return pmod("key", lit(num_partitions)).alias(name)


def _replicate_to_partitions(name: str, num_partitions: int) -> Column:
    return explode(sequence(lit(0).cast("long"), lit(num_partitions - 1))).alias(name)


def _search_tile(queries: pa.Table, shard: pa.Table, *, k: int) -> pa.Table:
    """Return each query's sorted top-k candidates in one shard. ``cost`` is the negated score."""
    if not len(queries) or not len(shard):
        return pa.table({})
    shard = shard.sort_by("id")
    query_ids = queries["id"].to_numpy()
    ids = shard["id"].to_numpy()
    copies = shard["copies"]
    query_matrix, candidate_matrix = _to_padded_matrices(
        queries["vector"], shard["vector"]
    )
    batch_size = max(MAX_SCORES_PER_BATCH // len(ids), 1)
    results = []
    for start in range(0, len(query_ids), batch_size):
        scores = _inner_products(
            query_matrix[start : start + batch_size], candidate_matrix
        )
        is_self_match = query_ids[start : start + batch_size, None] == ids
        results.append(_select_top_k(scores, is_self_match, ids, copies.to_numpy(), k))
    return queries.select(["id", "key", "shard"]).append_column(
        "best", pa.concat_arrays(results)
    )


def _to_padded_matrices(*vector_arrays: pa.ChunkedArray) -> list[np.ndarray]:
    """Convert each array to a matrix with one vector per row, zero-padded to a common width."""
    lengths = [pc.list_value_length(vectors).to_numpy() for vectors in vector_arrays]
    columns = np.arange(max(row_lengths.max() for row_lengths in lengths))
    matrices = []
    for vectors, row_lengths in zip(vector_arrays, lengths, strict=True):
        values = pc.list_flatten(vectors).to_numpy()
        matrices.append(np.zeros((len(vectors), len(columns)), values.dtype))
        matrices[-1][columns < row_lengths[:, None]] = values
    return matrices


def _inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise inner products. Integers use the faster float64 matmul when it is exact."""
    if left.dtype.kind == "f":
        return left @ right.T
    left_float = left.astype(float)
    right_float = right.astype(float)
    if (
        np.abs(left_float).sum(axis=1).max() * np.abs(right_float).max(initial=0)
        < 2**52
    ):
        return (left_float @ right_float.T).astype(np.int64)
    exact = left.astype(object) @ right.astype(object).T
    return np.clip(exact, -INT64_INFO.max, INT64_INFO.max).astype(np.int64)


def _select_top_k(
    scores: np.ndarray,
    is_self_match: np.ndarray,
    ids: np.ndarray,
    copies: np.ndarray,
    k: int,
) -> pa.ListArray:
    """Select each row's top k, sorting only the candidates at or above its k-th highest score."""
    scores[is_self_match] = -np.inf if scores.dtype.kind == "f" else INT64_INFO.min
    kth_index = max(len(ids) - k, 0)
    threshold = np.partition(scores, kth_index, axis=1)[:, kth_index, None]
    is_tied = scores == threshold
    is_tied &= np.cumsum(is_tied, axis=1, dtype=np.int32) <= k
    rows, columns = np.nonzero(((scores > threshold) | is_tied) & ~is_self_match)
    order = np.lexsort((columns, -scores[rows, columns], rows))
    order = np.repeat(order, np.minimum(copies[columns[order]], k))
    counts = np.bincount(rows[order], minlength=len(scores))
    order = order[np.arange(len(order)) - lengths_to_offsets(counts)[rows[order]] < k]
    rows, columns = rows[order], columns[order]
    top_k = pa.StructArray.from_arrays(
        [-scores[rows, columns], ids[columns]], ["cost", "id"]
    )
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(np.minimum(counts, k))), top_k
    )
