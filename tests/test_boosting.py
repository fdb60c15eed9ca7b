"""Tests that boosting on binned rows reproduces MLlib's trees while caching far less data."""

from __future__ import annotations

import gc
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.regression import GBTRegressor
from pyspark.sql.functions import lit, unwrap_udt

from panelcast import Settings
from panelcast.models import boosting
from panelcast.models.binning import Bins
from panelcast.models.boosting import can_boost
from panelcast.models.layout import FeatureLayout
from panelcast.models.regression import SalesModel, boosted_trees
from panelcast.models.training_data import TrainingMatrix
from panelcast.sources import files


def forbid_wide_fit():
    return patch.object(
        GBTRegressor, "_fit", side_effect=AssertionError("fitted on wide rows")
    )


def make_random_matrix(spark, num_rows: int, num_families: int) -> TrainingMatrix:
    rng = np.random.default_rng(0)
    level = rng.lognormal(0, 0.5, num_rows)
    step = rng.integers(-3, 4, num_rows)
    family = rng.integers(0, num_families + 1, num_rows)
    label = (
        3 * np.log(level) + step**2 / 3 + 4 * (family == 1) + rng.normal(0, 1, num_rows)
    )
    table = pa.table(
        {"level": level, "step": step, "family": family.astype(str), "label": label}
    )
    layout = FeatureLayout(
        ["level", "step"], [], {"family": list(map(str, range(num_families)))}
    )
    features_df = layout.add_vector(
        spark.createDataFrame(table).repartition(2, "label")
    )
    return TrainingMatrix(files.checkpoint(features_df), layout, 2)


@pytest.mark.parametrize(
    ("count", "families", "parameters"),
    [
        (15_000, 300, {"maxBins": 32, "maxIter": 12, "minInstancesPerNode": 10}),
        (400, 2, {"maxDepth": 5, "minInstancesPerNode": 15, "minInfoGain": 0.2}),
    ],
)
def test_trees_match_mllib(spark, count, families, parameters):
    matrix = make_random_matrix(spark, count, families)
    regressor = boosted_trees(Settings(trees=3)).setParams(**parameters)
    expected = regressor.fit(matrix.rows)
    cached_rdd_ids = set(spark.sparkContext._jsc.getPersistentRDDs())
    with forbid_wide_fit():
        actual = SalesModel.fit(regressor, matrix).regressor
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_rdd_ids
    assert actual.treeWeights == expected.treeWeights
    assert actual.totalNumNodes == expected.totalNumNodes
    actual_predictions, expected_predictions = (
        model.transform(matrix.rows).select("prediction").toArrow()[0]
        for model in (actual, expected)
    )
    np.testing.assert_allclose(actual_predictions, expected_predictions, 1e-9, 1e-9)
    np.testing.assert_allclose(
        actual.featureImportances.toArray(),
        expected.featureImportances.toArray(),
        1e-8,
        1e-12,
    )


def test_high_cardinality_category_uses_two_bytes_per_row(spark):
    matrix = make_random_matrix(spark, 2000, 1000)
    bins = Bins.fit(matrix.rows, 2000, matrix.layout, 256, seed=0)
    vectors = matrix.rows.select(unwrap_udt("features")).toArrow()[0].combine_chunks()
    assert [column.itemsize for column in bins.encode(vectors)] == [1, 1, 2]


@pytest.mark.parametrize("count", [1, 300])
def test_constant_labels_produce_trees_without_splits(spark, count):
    matrix = make_random_matrix(spark, count, 2)
    constant_matrix = TrainingMatrix(
        matrix.rows.withColumn("label", lit(0.1)), matrix.layout, 2
    )
    model = SalesModel.fit(boosted_trees(Settings(trees=2)), constant_matrix)
    assert model.regressor.totalNumNodes == 2 and model.mse(constant_matrix) < 1e-20


@pytest.mark.parametrize(
    "parameters",
    [
        {"lossType": "absolute"},
        {"subsamplingRate": 0.5},
        {"maxDepth": 8},
        {"weightCol": "level"},
    ],
)
def test_unsupported_parameters_fall_back_to_mllib(spark, parameters):
    assert can_boost(boosted_trees(Settings()))
    assert not can_boost(boosted_trees(Settings()).setParams(**parameters))


def test_worker_calls_gc_freeze_once():
    block = boosting.BinnedBlock([np.zeros(3, np.uint8)], np.full(3, 2.0))
    offsets = np.array([0, 1])
    with patch.object(gc, "freeze") as mock_freeze:
        for _ in range(3):
            (histograms,) = boosting._compute_partition_histograms(
                offsets, [], True, boosting.Tree(1.0), [1], [block]
            )
    assert mock_freeze.call_count == 1 and histograms.tolist() == [[[3.0], [6.0]]]
