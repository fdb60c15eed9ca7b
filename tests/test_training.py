"""Tests for folds, model selection, the model registry, and training and evaluation jobs."""

from __future__ import annotations

import json
import math
import subprocess
import sys
from dataclasses import replace
from datetime import date
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import desc

from panelcast import FeatureMismatchError
from panelcast.models.grouped import GroupedRidge
from panelcast.models.regression import SalesModel, boosted_trees
from panelcast.models.training_data import TrainingData, TrainingMatrix
from panelcast.plans import features_sql
from panelcast.sources.tables import Inputs, create_small_dataframe
from tests.chain import SMALL_MODEL_SETTINGS
from tests.comparison import assert_same_rows, run_sql, values

KEY = ["store_nbr", "family", "date"]


@pytest.fixture(scope="module")
def data(spark, messy_dir) -> TrainingData:
    return TrainingData.build(Inputs(spark, messy_dir), SMALL_MODEL_SETTINGS)


@pytest.fixture(scope="module")
def matrix(data) -> TrainingMatrix:
    return data.matrix()


@pytest.fixture(scope="module")
def model(matrix) -> SalesModel:
    return SalesModel.fit(boosted_trees(SMALL_MODEL_SETTINGS), matrix)


@pytest.fixture(scope="module")
def table(messy_dir) -> pd.DataFrame:
    return run_sql(features_sql.TRAINING_TABLE, messy_dir).to_pandas()


def split_holdout(pdf: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
    is_holdout = pdf.date.between(date(2017, 7, 31), date(2017, 8, 15))
    return pdf[pdf.date <= date(2017, 7, 30)], pdf[is_holdout]


def rmse(errors) -> float:
    return math.sqrt(np.mean(np.square(errors)))


def keys(spark, num_rows: int, rows_per_day: int):
    rows = [
        (n // 2, "ab"[n % 2], date(2017, 1, 1 + n // rows_per_day), n)
        for n in range(num_rows)
    ]
    return create_small_dataframe(
        spark, reversed(rows), "store_nbr bigint, family string, date date, n int"
    )


def test_training_is_independent_of_row_order_and_partitioning(data, model):
    shuffled_data = replace(data, rows=data.rows.orderBy(desc("label")).repartition(3))
    retrained_model = SalesModel.fit(
        boosted_trees(SMALL_MODEL_SETTINGS), shuffled_data.matrix()
    )
    assert_same_rows(retrained_model.score(data.rows), model.score(data.rows))


def test_load_rejects_model_with_mismatched_vocabulary(spark, model, tmp_path):
    model.save(spark, f"{tmp_path}/model")
    mismatched_vocab = {"family": ["A", "B"]}
    replace(model, layout=replace(model.layout, vocabulary=mismatched_vocab)).save(
        spark, f"{tmp_path}/odd"
    )
    assert SalesModel.load(spark, f"{tmp_path}/model").layout == model.layout
    with pytest.raises(FeatureMismatchError):
        SalesModel.load(spark, f"{tmp_path}/odd")


def test_grouped_ridge_fits_and_loads_each_group_independently(spark, tmp_path):
    true_params = {"up": (3.0, 2.0), "down": (-1.0, -0.5)}
    rows = [
        (name, float(x), a + b * x)
        for name, (a, b) in true_params.items()
        for x in range(50)
    ]
    train_df = create_small_dataframe(
        spark, [*rows, ("single", 0.1, 7.0)], "name string, x double, label double"
    )
    feature_exprs = {"x": "x", "constant": "0.1"}
    GroupedRidge.fit(train_df, "name", feature_exprs, penalty=0).save(
        spark, f"{tmp_path}/models"
    )
    for name, (intercept, slope) in (true_params | {"single": (7.0, 0.0)}).items():
        (row,) = GroupedRidge.load(spark, f"{tmp_path}/models", name).weights.collect()
        assert [row.intercept, *row.coefficients] == pytest.approx(
            [intercept, slope, 0]
        )
