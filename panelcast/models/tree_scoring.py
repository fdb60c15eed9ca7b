"""Vectorized scoring of large DataFrames with shallow gradient-boosted trees.

MLlib would assemble a sparse vector for every row and search it at every node of every tree.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import Model
from pyspark.ml.regression import DecisionTreeRegressionModel, GBTRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from panelcast.models.boosting import MAX_DEPTH
from panelcast.models.layout import FeatureLayout
from panelcast.sources import files


class TreeRules(NamedTuple):
    """A heap-indexed decision tree: the root is node 1, and node n has children 2n and 2n + 1.

    Attributes:
        splits: Feature index and threshold per internal node, parents first. Values above the
            threshold go to the right child.
        moves: Each leaf's contribution to the prediction, by node index.
    """

    splits: dict[int, tuple[int, float]]
    moves: np.ndarray


def can_score(regressor: Model) -> bool:
    """Return whether the regressor is a GBT model whose node indices fit in one byte."""
    return (
        isinstance(regressor, GBTRegressionModel)
        and regressor.getMaxDepth() <= MAX_DEPTH
    )


def score_columns(
    model: GBTRegressionModel, layout: FeatureLayout, df: DataFrame
) -> DataFrame:
    """Add a ``prediction`` column, reading only the features that the trees split on."""
    files.ship_package(df.sparkSession)
    trees = list(map(_extract_rules, model.trees, model.treeWeights))
    feature_sources = [(col_idx, None) for col_idx in range(len(layout.plain))]
    for col_idx, categories in enumerate(
        layout.vocabulary.values(), start=len(feature_sources)
    ):
        feature_sources += [(col_idx, category) for category in categories[1:]]
    used_sources = {
        feature: feature_sources[feature]
        for tree in trees
        for feature, _ in tree.splits.values()
    }
    # Even if no tree has a split, the UDF needs one input column to determine the batch size.
    col_indices = sorted({col_idx for col_idx, _ in used_sources.values()}) or [0]

    @arrow_udf("double")
    def predict(*columns: pa.Array) -> pa.Array:
        arrays = dict(zip(col_indices, columns, strict=True))
        features = {
            feature: _extract_feature(arrays[col_idx], category)
            for feature, (col_idx, category) in used_sources.items()
        }
        return pa.array(_predict(trees, features, len(columns[0])))

    input_cols = layout.entries()
    return df.withColumn(
        "prediction", predict(*(input_cols[col_idx] for col_idx in col_indices))
    )


def _extract_rules(tree: DecisionTreeRegressionModel, weight: float) -> TreeRules:
    rules = TreeRules({}, np.zeros(2 << tree.depth))
    stack = [(1, tree._java_obj.rootNode())]
    while stack:
        node_idx, node = stack.pop()
        if node.numDescendants():
            split = node.split()
            rules.splits[node_idx] = split.featureIndex(), split.threshold()
            stack += [
                (2 * node_idx, node.leftChild()),
                (2 * node_idx + 1, node.rightChild()),
            ]
        else:
            rules.moves[node_idx] = weight * node.prediction()
    return rules


def _extract_feature(array: pa.Array, category: str | None) -> np.ndarray:
    values = array if category is None else pc.equal(array, category).fill_null(False)
    return values.cast(pa.float64()).to_numpy()


def _predict(
    trees: Sequence[TreeRules], features: dict[int, np.ndarray], num_rows: int
) -> np.ndarray:
    predictions = np.zeros(num_rows)
    for tree in trees:
        current_nodes = np.ones(num_rows, np.uint8)
        for node_idx, (feature, threshold) in tree.splits.items():
            goes_right = features[feature] > threshold
            current_nodes += (current_nodes == node_idx).view(np.uint8) * (
                goes_right.view(np.uint8) + np.uint8(node_idx)
            )
        predictions += tree.moves.take(current_nodes)
    return predictions
