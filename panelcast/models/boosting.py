"""Squared-error gradient boosting implemented as Spark aggregations over binned rows.

MLlib's implementation caches four bytes per row and feature, including zero-valued indicators, and
scans all of them for every level of every tree. Here a row takes about 25 bytes regardless of the
number of indicators. Each task sums its residuals per bin, and only those histograms reach the
driver. The result is a standard ``GBTRegressionModel``.
"""

from __future__ import annotations

import gc
import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import cache, partial
from operator import add
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml import Estimator
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import try_divide, unwrap_udt

from panelcast.models.binning import Bins
from panelcast.models.training_data import TrainingMatrix
from panelcast.models.tree_export import Node, to_mllib_model
from panelcast.sources import files

BLOCK_ROWS = 60_000
MIN_ROWS_PER_TASK = 600_000
MAX_ROWS_PER_TASK = 8_000_000
TREES_PER_CACHE = 10
# Selecting more than this fraction of the rows is slower than aggregating all of them.
MAX_PICKED_SHARE = 0.4
# Node IDs fit in one byte up to this depth.
MAX_DEPTH = 7
# The sample used for bin thresholds is collected to the driver and grows quadratically with this.
MAX_BINS = 256
MAX_JOINT_BINS = 4096
MAX_JOINT_COLUMNS = 3
ROUNDING = 1e-10


class BinnedBlock(NamedTuple):
    """A block of rows, stored as per-column bin indices and current residuals."""

    columns: list[np.ndarray]
    residuals: np.ndarray


@dataclass
class Tree:
    """A regression tree in which the root has ID 1 and node n has children 2n and 2n + 1.

    Attributes:
        step: Multiplier applied to a leaf's mean residual to update the prediction.
        routes: For each split node, parents first, the column and inclusive bin range routed right.
            The range is either a single bin or extends to the column's last bin.
    """

    step: float
    nodes: dict[int, Node] = field(default_factory=dict)
    routes: dict[int, tuple[int, int, int]] = field(default_factory=dict)

    @property
    def leaves(self) -> dict[int, Node]:
        """The leaf nodes, keyed by node ID."""
        return {
            node_id: node
            for node_id, node in self.nodes.items()
            if node_id not in self.routes
        }

    def rows_of(self, block: BinnedBlock, node_id: int) -> np.ndarray:
        """Return the indices of the rows that reach a non-root node."""
        mask = np.ones(len(block.residuals), bool)
        while node_id > 1:
            node_id, is_right = divmod(node_id, 2)
            goes_right = self._goes_right(block, node_id)
            mask &= goes_right if is_right else ~goes_right
        return np.flatnonzero(mask)

    def smaller_children(self, numbers: Iterable[int]) -> list[int]:
        """Return the ID of the child with fewer rows for each split node in ``numbers``."""
        pairs = [
            (2 * node_id, 2 * node_id + 1)
            for node_id in numbers
            if node_id in self.routes
        ]
        return [
            min(pair, key=lambda child_id: self.nodes[child_id].rows) for pair in pairs
        ]

    def leaves_of(self, block: BinnedBlock) -> np.ndarray:
        """Return the leaf ID for each row."""
        node_ids = np.ones(len(block.residuals), np.uint8)
        for split_id in self.routes:
            goes_right = self._goes_right(block, split_id)
            node_ids += (node_ids == split_id).view(np.uint8) * (
                goes_right.view(np.uint8) + np.uint8(split_id)
            )
        return node_ids

    def predict(self, block: BinnedBlock) -> np.ndarray:
        """Return this tree's contribution to each row's prediction."""
        node_values = np.zeros(max(self.nodes) + 1)
        node_values[list(self.nodes)] = [
            self.step * node.mean for node in self.nodes.values()
        ]
        return node_values.take(self.leaves_of(block))

    def _goes_right(self, block: BinnedBlock, node_id: int) -> np.ndarray:
        column, low, high = self.routes[node_id]
        return (
            block.columns[column] == low
            if low == high
            else block.columns[column] >= low
        )


class Ensemble(NamedTuple):
    """Fitted trees that score binned rows directly, without feature vectors.

    ``training_curve`` holds the errors on the ``fitted_on`` matrix, a by-product of training.
    """

    bins: Bins
    trees: list[Tree]
    fitted_on: TrainingMatrix
    training_curve: list[float]

    def error_curve(self, matrix: TrainingMatrix) -> list[float | None]:
        """Return the MSE on ``matrix`` after each tree, or ``None`` values if it is empty."""
        if matrix is self.fitted_on:
            return list(self.training_curve)
        compute_errors = partial(_squared_errors, self.trees)
        errors_df = _map_blocks(
            matrix,
            self.bins,
            compute_errors,
            "tree bigint, rows bigint, squares double",
        )
        mse_df = errors_df.groupBy("tree").agg(
            try_divide(F.sum("squares"), F.sum("rows"))
        )
        return list(map(dict(mse_df.collect()).get, range(len(self.trees))))


def can_boost(regressor: Estimator) -> bool:
    """Return whether this is a shallow, unweighted, squared-error GBT without subsampling."""
    return (
        type(regressor) is GBTRegressor
        and regressor.getLossType().lower() == "squared"
        and regressor.getFeatureSubsetStrategy().lower() == "all"
        and regressor.getSubsamplingRate() == 1
        and regressor.getMinWeightFractionPerNode() == 0
        and regressor.getMaxIter() > 0
        and 0 < regressor.getMaxDepth() <= MAX_DEPTH
        and regressor.getMaxBins() <= MAX_BINS
        and (regressor.getFeaturesCol(), regressor.getLabelCol())
        == ("features", "label")
        and not any(map(regressor.isSet, ("weightCol", "validationIndicatorCol")))
    )


def fit_boosted_trees(
    regressor: GBTRegressor, matrix: TrainingMatrix
) -> tuple[GBTRegressionModel, Ensemble]:
    """Fit boosted trees on all rows of ``matrix`` using the parameters of ``regressor``.

    As in MLlib, the first tree has weight 1 and later ones are fitted to twice the residual. Tasks
    subtract the pending trees' predictions on the fly, and the updated residuals are cached every
    ``TREES_PER_CACHE`` trees.
    """
    spark = matrix.rows.sparkSession
    files.ship_package(spark)
    row_count, bins, serialized_rdd = matrix.derive(
        _build_binned_blocks, regressor.getMaxBins(), regressor.getSeed()
    )
    cached_rdds = [
        serialized_rdd.mapPartitions(_deserialize_blocks).persist(
            StorageLevel.MEMORY_AND_DISK_DESER
        )
    ]
    weighted_trees = []
    trees = []
    pending = []
    histograms = {}
    try:
        for iteration in range(regressor.getMaxIter()):
            root_histogram = None
            if len(pending) == TREES_PER_CACHE:
                updated_rdd = cached_rdds[-1].map(partial(_update_residuals, pending))
                cached_rdds.append(
                    updated_rdd.persist(StorageLevel.MEMORY_AND_DISK_DESER)
                )
                pending = []
            elif iteration > 1:
                # The first tree reduces the residuals so much that subtraction would lose precision.
                root_histogram = _derive_next_root_histogram(
                    trees[-1], histograms, cached_rdds[-1], bins
                )
            scale, weight = (2.0, regressor.getStepSize()) if iteration else (1.0, 1.0)
            tree = Tree(scale * weight)
            if root_histogram is None:
                counts = histograms[1][0] if trees else None
                root_histogram = _measure_root(
                    tree, cached_rdds[-1], pending, bins, counts
                )
            min_gain = regressor.getMinInfoGain() / scale**2
            histograms = _grow_tree(
                tree,
                root_histogram,
                cached_rdds[-1],
                pending,
                bins,
                regressor,
                min_gain,
            )
            pending.append(tree)
            trees.append(tree)
            weighted_trees.append(
                (
                    {
                        node_id: node.scaled(scale)
                        for node_id, node in tree.nodes.items()
                    },
                    weight,
                )
            )
            if len(cached_rdds) > 1:
                cached_rdds.pop(0).unpersist()
        sum_of_squares = cached_rdds[-1].map(partial(_sum_of_squares, pending)).sum()
    finally:
        for rdd in cached_rdds:
            rdd.unpersist()
    ensemble = Ensemble(
        bins, trees, matrix, _compute_training_curve(trees, sum_of_squares, row_count)
    )
    return (
        to_mllib_model(spark, regressor, weighted_trees, len(matrix.layout.names)),
        ensemble,
    )


def _sum_of_squares(pending: Sequence[Tree], block: BinnedBlock) -> float:
    return float(np.square(_update_residuals(pending, block).residuals).sum())


def _compute_training_curve(
    trees: Sequence[Tree], squares: float, count: int
) -> list[float]:
    """Compute the MSE after each tree, working back from the final residual sum of ``squares``."""
    error_reductions = [
        tree.step
        * (2 - tree.step)
        * sum(leaf.rows * leaf.mean**2 for leaf in tree.leaves.values())
        for tree in reversed(trees[1:])
    ]
    return (np.cumsum([squares, *error_reductions])[::-1] / count).tolist()


def _build_binned_blocks(
    matrix: TrainingMatrix, max_bins: int, seed: int
) -> tuple[int, Bins, RDD]:
    """Return the row count, bins and serialized blocks. All fits reuse the same shuffle output.

    Uses few partitions while keeping all cores busy, since each tree level launches one task per
    partition.
    """
    df = matrix.rows if matrix.table is None else matrix.table
    row_count = df.count()
    bins = Bins.fit(df, row_count, matrix.layout, max_bins, seed, matrix.order)
    num_cores = matrix.rows.sparkSession.sparkContext.defaultParallelism
    tasks_per_core = math.ceil(row_count / num_cores / MAX_ROWS_PER_TASK)
    num_partitions = min(
        num_cores * tasks_per_core, math.ceil(row_count / MIN_ROWS_PER_TASK)
    )
    return (
        row_count,
        bins,
        _map_blocks(matrix, bins, _serialize_blocks, "block binary")
        .repartition(num_partitions)
        .rdd,
    )


def _map_blocks(
    matrix: TrainingMatrix,
    bins: Bins,
    func: Callable[[Iterable[BinnedBlock]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Bin each partition and apply ``func``, preferring materialized columns over vectors."""
    has_columns = matrix.table is not None
    feature_cols = matrix.layout.entries() if has_columns else [unwrap_udt("features")]
    vocabulary = [
        pa.array(categories, pa.string())
        for categories in matrix.layout.vocabulary.values()
    ]

    def bin_batch(batch: pa.RecordBatch) -> BinnedBlock:
        labels, *feature_arrays = batch.columns
        labels = labels.to_numpy(zero_copy_only=False).astype(float)
        if not np.isfinite(labels).all():
            raise ValueError("labels must not be null, NaN or infinite")
        if has_columns:
            return BinnedBlock(bins.encode_entries(feature_arrays, vocabulary), labels)
        return BinnedBlock(bins.encode(*feature_arrays), labels)

    df = (matrix.table if has_columns else matrix.rows).select("label", *feature_cols)
    return df.mapInArrow(lambda batches: func(map(bin_batch, batches)), schema)


def _serialize_blocks(blocks: Iterable[BinnedBlock]) -> Iterator[pa.RecordBatch]:
    for block in blocks:
        yield pa.record_batch({"block": [pickle.dumps(block)]})


def _squared_errors(
    trees: Sequence[Tree], blocks: Iterable[BinnedBlock]
) -> Iterator[pa.RecordBatch]:
    row_counts = np.zeros(len(trees), np.int64)
    sums_of_squares = np.zeros(len(trees))
    for block in _coalesce_batches(blocks):
        residuals = block.residuals
        row_counts += len(residuals)
        for tree_index, tree in enumerate(trees):
            residuals -= tree.predict(block)
            sums_of_squares[tree_index] += np.einsum("i,i", residuals, residuals)
    yield pa.record_batch(
        {"tree": np.arange(len(trees)), "rows": row_counts, "squares": sums_of_squares}
    )


def _deserialize_blocks(rows: Iterable[tuple[bytes]]) -> Iterator[BinnedBlock]:
    return _coalesce_batches(pickle.loads(serialized) for (serialized,) in rows)


def _coalesce_batches(batches: Iterable[BinnedBlock]) -> Iterator[BinnedBlock]:
    """Coalesce batches into blocks that amortize NumPy call overhead but still fit in CPU cache."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(len(chunk.residuals) for chunk in buffer) >= BLOCK_ROWS:
            yield _concat_blocks(buffer)
            buffer = []
    if buffer:
        yield _concat_blocks(buffer)


def _concat_blocks(blocks: Sequence[BinnedBlock]) -> BinnedBlock:
    columns, residuals = zip(*blocks, strict=True)
    return BinnedBlock(
        list(map(np.concatenate, zip(*columns, strict=True))), np.concatenate(residuals)
    )


def _update_residuals(trees: Sequence[Tree], block: BinnedBlock) -> BinnedBlock:
    residuals = block.residuals.copy()
    for tree in trees:
        residuals -= tree.predict(block)
    return BinnedBlock(block.columns, residuals)


def _measure_root(
    tree: Tree, blocks: RDD, pending: list[Tree], bins: Bins, counts: np.ndarray | None
) -> np.ndarray:
    """Compute the root histogram, reusing ``counts`` if given, as they are equal for all trees."""
    histogram = _aggregate_histograms(
        tree, [1], blocks, bins, pending, with_counts=counts is None
    )[1]
    return histogram if counts is None else np.stack([counts, histogram[1]])


def _derive_next_root_histogram(
    tree: Tree, histograms: dict[int, np.ndarray], blocks: RDD, bins: Bins
) -> np.ndarray | None:
    """Derive the root histogram after subtracting ``tree``, or ``None`` if recomputing is cheaper.

    All rows in a leaf get the same update, so per-bin row counts are sufficient. No residuals are
    needed, and among the deepest leaves only the smaller siblings have to be counted.
    """
    smaller_ids = [
        node_id
        for node_id in tree.smaller_children(histograms)
        if node_id not in histograms
    ]
    if (
        sum(tree.nodes[node_id].rows for node_id in smaller_ids)
        > MAX_PICKED_SHARE * tree.nodes[1].rows
    ):
        return None
    all_histograms = histograms | _add_sibling_histograms(
        _aggregate_histograms(tree, smaller_ids, blocks, bins), histograms
    )
    prediction_sums = sum(
        tree.step * leaf.mean * all_histograms[node_id][0]
        for node_id, leaf in tree.leaves.items()
    )
    return np.stack([all_histograms[1][0], all_histograms[1][1] - prediction_sums])


def _grow_tree(
    tree: Tree,
    root_histogram: np.ndarray,
    blocks: RDD,
    pending: list[Tree],
    bins: Bins,
    regressor: GBTRegressor,
    min_gain: float,
) -> dict[int, np.ndarray]:
    """Grow a tree with one pass per level below the root, and return its histograms by node ID."""
    row_count, residual_sum = root_histogram[:, : bins.starts[1]].sum(axis=1).tolist()
    tree.nodes[1] = Node(int(row_count), residual_sum / row_count)
    level_histograms = {1: root_histogram}
    histograms = {}
    for depth in range(regressor.getMaxDepth()):
        if depth:
            child_histograms = _aggregate_histograms(
                tree, tree.smaller_children(level_histograms), blocks, bins, pending
            )
            level_histograms = _add_sibling_histograms(
                child_histograms, level_histograms
            )
        for node_id, histogram in level_histograms.items():
            _split(
                tree,
                node_id,
                histogram,
                bins,
                regressor.getMinInstancesPerNode(),
                min_gain,
            )
        histograms |= level_histograms
    return histograms


def _add_sibling_histograms(
    children: dict[int, np.ndarray], parents: dict[int, np.ndarray]
) -> dict[int, np.ndarray]:
    """Add each child's sibling by subtracting the child's histogram from its parent's."""
    return children | {
        node_id ^ 1: parents[node_id // 2] - histogram
        for node_id, histogram in children.items()
    }


def _aggregate_histograms(
    tree: Tree,
    numbers: list[int],
    blocks: RDD,
    bins: Bins,
    pending: list[Tree] | None = None,
    with_counts: bool = True,
) -> dict[int, np.ndarray]:
    """Aggregate the given nodes' histograms, skipping residual sums if ``pending`` is ``None``."""
    if not numbers:
        return {}
    compute_histograms = partial(
        _compute_partition_histograms, bins.starts, pending, with_counts, tree, numbers
    )
    return dict(
        zip(numbers, blocks.mapPartitions(compute_histograms).reduce(add), strict=True)
    )


def _compute_partition_histograms(
    starts: np.ndarray,
    pending: list[Tree] | None,
    with_counts: bool,
    tree: Tree,
    numbers: list[int],
    blocks: Iterable[BinnedBlock],
) -> Iterator[np.ndarray]:
    """Yield one partition's per-bin row counts and residual sums for each node in ``numbers``."""
    _freeze_worker_gc()
    bundles = _bundle_columns(np.diff(starts).tolist())
    joint_histograms = [
        np.zeros((len(numbers), 2, math.prod(bundle.values()))) for bundle in bundles
    ]
    for node_index, node_block in _group_rows_by_node(tree, numbers, blocks):
        columns, residuals = (
            _update_residuals(pending, node_block) if pending else node_block
        )
        for bundle, histogram in zip(bundles, joint_histograms, strict=True):
            (counts, residual_sums), joint_bins = histogram[
                node_index
            ], _compute_joint_bins(columns, bundle)
            if with_counts:
                counts += np.bincount(joint_bins, minlength=len(counts))
            if pending is not None:
                residual_sums += np.bincount(joint_bins, residuals, len(residual_sums))

    column_histograms = {}
    for bundle, histogram in zip(bundles, joint_histograms, strict=True):
        cube = histogram.reshape(len(numbers), 2, *bundle.values())
        for axis, column in enumerate(bundle, start=2):
            column_histograms[column] = np.einsum(
                cube, list(range(cube.ndim)), [0, 1, axis]
            )
    yield np.concatenate(
        [column_histograms[column] for column in sorted(column_histograms)], axis=2
    )


@cache
def _freeze_worker_gc() -> None:
    """Exclude a worker's loaded modules from the garbage collection that follows each task.

    Traversing them takes about as long as a short task, and a fit runs thousands of tasks.
    """
    gc.collect()
    gc.freeze()


def _group_rows_by_node(
    tree: Tree, numbers: list[int], blocks: Iterable[BinnedBlock]
) -> Iterator[tuple[int, BinnedBlock]]:
    """Yield (index into ``numbers``, block of that node's rows) pairs, buffering small blocks."""
    if not tree.routes:
        yield from ((0, block) for block in blocks)
        return
    buffers = [[] for _ in numbers]
    for block in blocks:
        for node_index, buffer in enumerate(buffers):
            row_indices = tree.rows_of(block, numbers[node_index])
            columns = [bins.take(row_indices) for bins in block.columns]
            buffer.append(BinnedBlock(columns, block.residuals.take(row_indices)))
            if 4 * sum(len(chunk.residuals) for chunk in buffer) >= BLOCK_ROWS:
                yield node_index, _concat_blocks(buffer)
                buffer.clear()
    yield from (
        (node_index, _concat_blocks(buffer))
        for node_index, buffer in enumerate(buffers)
        if buffer
    )


def _bundle_columns(bins_per_column: Sequence[int]) -> list[dict[int, int]]:
    """Group columns into ``{column: num_bins}`` bundles small enough for a joint histogram."""
    bundles = []
    for column, num_bins in sorted(
        enumerate(bins_per_column), key=lambda pair: -pair[1]
    ):
        bin_limit = MAX_JOINT_BINS // num_bins
        candidates = [
            b
            for b in bundles
            if len(b) < MAX_JOINT_COLUMNS and math.prod(b.values()) <= bin_limit
        ]
        if candidates:
            candidates[0][column] = num_bins
        else:
            bundles.append({column: num_bins})
    return bundles


def _compute_joint_bins(
    columns: Sequence[np.ndarray], bundle: dict[int, int]
) -> np.ndarray:
    first_column, *other_columns = bundle
    joint_bins = columns[first_column]
    for column in other_columns:
        joint_bins = joint_bins.astype(np.uint16) * bundle[column] + columns[column]
    return joint_bins.astype(np.intp)


def _split(
    tree: Tree,
    node_id: int,
    histogram: np.ndarray,
    bins: Bins,
    min_rows: int,
    min_gain: float,
) -> None:
    """Apply the valid split with the largest variance reduction, if any, taking the first on ties."""
    node, splits = tree.nodes[node_id], bins.splits
    # Centred sums cancel within each column, so a cumulative sum over all columns stays precise.
    centred = np.stack([histogram[0], histogram[1] - node.mean * histogram[0]])
    prefix_sums = np.pad(centred.cumsum(axis=1), ((0, 0), (1, 0)))
    offsets = bins.starts[splits["column"]]
    right_counts, right_sums = (
        prefix_sums[:, offsets + splits["high"] + 1]
        - prefix_sums[:, offsets + splits["low"]]
    )
    left_counts = node.rows - right_counts
    is_valid = np.minimum(left_counts, right_counts) >= min_rows
    gains = np.divide(
        right_sums**2,
        left_counts * right_counts,
        out=np.zeros(len(splits)),
        where=is_valid,
    )
    best_gain = float(gains.max(initial=0))
    if best_gain <= (ROUNDING * node.mean) ** 2 or best_gain < min_gain:
        return
    best = np.argmax(gains >= best_gain * (1 - ROUNDING))
    feature, threshold, column, low, high = splits[best].item()
    tree.nodes[node_id] = node._replace(
        gain=best_gain, feature=feature, threshold=threshold
    )
    tree.routes[node_id] = column, low, high
    for child_id, row_count, sign in (
        (2 * node_id, left_counts[best], -1),
        (2 * node_id + 1, right_counts[best], 1),
    ):
        tree.nodes[child_id] = Node(
            int(row_count), float(node.mean + sign * right_sums[best] / row_count)
        )
