"""Export fitted trees to MLlib by writing and loading its model persistence format."""

from __future__ import annotations

import json
import math
import time
from collections.abc import Mapping, Sequence
from typing import Any, NamedTuple

from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import SparkSession

from panelcast.sources import files
from panelcast.sources.tables import create_small_dataframe

TREES_SCHEMA = "treeID int, metadata string, weights double"
NODES_SCHEMA = (
    "treeID int, nodeData struct<id: int, prediction: double, impurity: double, "
    "impurityStats: array<double>, rawCount: bigint, gain: double, leftChild: int, "
    "rightChild: int, split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, "
    "numCategories: int>>"
)


class Node(NamedTuple):
    """A tree node's row count and mean target, plus the split and gain for internal nodes."""

    rows: int
    mean: float
    gain: float = 0.0
    feature: int = -1
    threshold: float | None = None

    def scaled(self, factor: float) -> Node:
        """Return a copy of the node rescaled for targets multiplied by ``factor``."""
        return self._replace(mean=self.mean * factor, gain=self.gain * factor**2)


def to_mllib_model(
    spark: SparkSession,
    regressor: GBTRegressor,
    trees: Sequence[tuple[Mapping[int, Node], float]],
    num_features: int,
) -> GBTRegressionModel:
    """Build an MLlib model from weighted trees in which node n has children 2n and 2n + 1.

    Node impurity (variance) is set to NaN, as neither predictions nor feature importances use it.
    """

    def build_metadata(
        class_name: str, param_map: Mapping[str, Any], **extra: Any
    ) -> str:
        metadata = {
            "class": f"org.apache.spark.ml.regression.{class_name}",
            "timestamp": int(time.time() * 1000),
            "sparkVersion": spark.version,
            "uid": regressor.uid,
            "paramMap": param_map,
            "defaultParamMap": {},
        }
        return json.dumps(metadata | extra)

    params = {key.name: value for key, value in regressor.extractParamMap().items()}
    model_metadata = build_metadata(
        "GBTRegressionModel", params, numFeatures=num_features, numTrees=len(trees)
    )
    tree_params = {
        name: params[name] for name in ("impurity", "maxDepth", "maxBins", "seed")
    }
    tree_metadata = build_metadata("DecisionTreeRegressionModel", tree_params)
    weights = [
        (tree_id, tree_metadata, weight) for tree_id, (_, weight) in enumerate(trees)
    ]
    nodes = [
        (tree_id, row)
        for tree_id, (tree, _) in enumerate(trees)
        for row in _to_node_rows(tree)
    ]
    with files.scratch_folder(spark) as model_dir:
        files.write_bytes(
            spark, f"{model_dir}/metadata/part-00000", model_metadata.encode()
        )
        create_small_dataframe(spark, weights, TREES_SCHEMA).coalesce(1).write.parquet(
            f"{model_dir}/treesMetadata"
        )
        create_small_dataframe(spark, nodes, NODES_SCHEMA).coalesce(1).write.parquet(
            f"{model_dir}/data"
        )
        return GBTRegressionModel.load(model_dir)


def _to_node_rows(tree: Mapping[int, Node]) -> list[dict[str, Any]]:
    """Convert a tree to MLlib node rows. Sorting indices as binary strings gives pre-order IDs."""
    node_ids = {index: node_id for node_id, index in enumerate(sorted(tree, key=bin))}
    return [
        {
            "id": node_ids[index],
            "prediction": node.mean,
            "impurity": math.nan,
            "impurityStats": [float(node.rows), node.rows * node.mean, math.nan],
            "rawCount": node.rows,
            "gain": node.gain,
            "leftChild": node_ids.get(2 * index, -1),
            "rightChild": node_ids.get(2 * index + 1, -1),
            "split": {
                "featureIndex": node.feature,
                "leftCategoriesOrThreshold": (
                    [] if node.threshold is None else [node.threshold]
                ),
                "numCategories": -1,
            },
        }
        for index, node in tree.items()
    ]
