"""Tests that a columnar matrix gives the same models and errors as vectors, with no feature shuffle."""

from __future__ import annotations

from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql.functions import expr, lit, unwrap_udt

from panelcast import Settings
from panelcast.models import boosting
from panelcast.models.binning import Bins
from panelcast.models.regression import SalesModel, boosted_trees
from panelcast.models.training_data import TrainingData, TrainingMatrix
from panelcast.operators.encoding import Vocabulary
from panelcast.operators.panel import PANEL_KEY
from panelcast.operators.windows import TimeFeatures
from panelcast.sources import files

SETTINGS = Settings(trees=5, lags=(1,), windows=(2,))
EARLY_DATE_FILTER = "date < '2017-04-01'"


@pytest.fixture(scope="module")
def data(spark) -> TrainingData:
    """Return random training data with missing values, larger than the split-finding sample."""
    lag_name, mean_name = TimeFeatures.of(SETTINGS).names
    df = spark.range(0, 21_000, 1, 2).selectExpr(
        "id div 300 AS store_nbr",
        "string(id % 3) AS family",
        "date_add(date '2017-01-01', int(id div 3 % 100)) AS date",
        "nullif(string(id % 7), '1') AS city",
        "'North' AS state",
        "string(NULL) AS type",
        f"if(id % 11 = 0, NULL, exp(randn(1))) AS {lag_name}",
        f"if(id % 13 = 0, double('nan'), exp(randn(2))) AS {mean_name}",
    )
    label = expr(
        f"nvl({lag_name}, 9) + if(city = '2', 5, 0) + if(family = '1', 2, 0) + randn(3)"
    )
    df = files.materialize(df.withColumn("label", label))
    return TrainingData(
        df, Vocabulary.fit(df, ("type", "family", "state", "city")), SETTINGS
    )


@pytest.fixture(scope="module")
def matrix(data) -> TrainingMatrix:
    return data.matrix()


@pytest.fixture(scope="module")
def vectors(data, matrix):
    repartitioned_df = data.rows.repartition(
        matrix.tasks, *PANEL_KEY
    ).sortWithinPartitions(*PANEL_KEY)
    return files.checkpoint(data.layout.add_vector(repartitioned_df))


def test_only_key_columns_are_repartitioned(data):
    with patch.object(files, "checkpoint") as mock_checkpoint:
        data.matrix()
    assert mock_checkpoint.call_args.args[0].columns == list(PANEL_KEY)


def test_saved_table_is_not_rematerialized(spark, data, tmp_path):
    data.save(f"{tmp_path}/data")
    matrix = TrainingData.load(spark, f"{tmp_path}/data", SETTINGS).matrix()
    saved_df = spark.read.parquet(f"{tmp_path}/data/rows")
    assert sorted(matrix.rows.inputFiles()) == sorted(saved_df.inputFiles())


def test_fold_error_curves_match_mllib(matrix, vectors):
    regressor = boosted_trees(SETTINGS).setParams(maxBins=32, minInstancesPerNode=10)
    train = matrix.where(expr(EARLY_DATE_FILTER))
    test = matrix.where(~expr(EARLY_DATE_FILTER))
    model = SalesModel.fit(regressor, train)
    mllib_model = regressor.fit(vectors.where(EARLY_DATE_FILTER))
    for split, vectors_df in (
        (train, vectors.where(EARLY_DATE_FILTER)),
        (test, vectors.where(f"NOT {EARLY_DATE_FILTER}")),
    ):
        expected_curve = list(mllib_model.evaluateEachIteration(vectors_df, "squared"))
        np.testing.assert_allclose(model.error_curve(split), expected_curve, 1e-9)
    assert model.mse(matrix.where(lit(False))) is None


def test_random_forest_samples_rows_in_deterministic_order(matrix, vectors):
    regressor = RandomForestRegressor(numTrees=2, maxDepth=2, seed=1)
    actual_model = SalesModel.fit(
        regressor, matrix.where(expr(EARLY_DATE_FILTER))
    ).regressor
    expected_model = regressor.fit(vectors.where(EARLY_DATE_FILTER))
    actual, expected = (
        model.featureImportances.toArray() for model in (actual_model, expected_model)
    )
    np.testing.assert_allclose(actual, expected, 1e-9)


def test_root_statistics_are_not_recomputed_for_every_tree(matrix):
    with patch.object(
        boosting, "_measure_root", wraps=boosting._measure_root
    ) as mock_measure_root:
        SalesModel.fit(boosted_trees(SETTINGS), matrix)
    assert mock_measure_root.call_count < SETTINGS.trees


def test_column_binning_matches_vector_binning(matrix):
    layout = matrix.layout
    df = matrix.rows.select(unwrap_udt("features"), *layout.entries())
    assert {data_type for _, data_type in df.dtypes[1:]} == {"double", "string"}
    bins = Bins.fit(matrix.table, 21_000, layout, 32, 0, matrix.order)
    vector_column, *flat_columns = (
        column.combine_chunks() for column in df.toArrow().columns
    )
    categories = [
        pa.array(values, pa.string()) for values in layout.vocabulary.values()
    ]
    np.testing.assert_array_equal(
        bins.encode_entries(flat_columns, categories), bins.encode(vector_column)
    )


@pytest.mark.parametrize("min_gain", [0.0, 1e9], ids=["splits", "no splits"])
def test_bulk_scoring_matches_mllib_without_assembling_vectors(
    spark, matrix, tmp_path, min_gain
):
    fitted_model = SalesModel.fit(
        boosted_trees(SETTINGS).setMinInfoGain(min_gain), matrix
    )
    fitted_model.save(spark, f"{tmp_path}/model")
    model = SalesModel.load(spark, f"{tmp_path}/model")
    df = matrix.table.replace("3", "unheard of", "city")
    with patch.object(type(model.layout), "add_vector", side_effect=AssertionError):
        actual = model.score_in_bulk(df).toArrow()
    expected = model.score(df).toArrow()
    assert actual.column_names == expected.column_names
    np.testing.assert_allclose(
        actual["prediction"], expected["prediction"], 1e-12, 1e-12
    )
