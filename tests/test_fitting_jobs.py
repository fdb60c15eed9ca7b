"""Tests that training jobs avoid caching dense one-hot features or persisting a matrix twice."""

from __future__ import annotations

from unittest.mock import patch

import pytest
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql.functions import var_pop

from panelcast import Settings
from panelcast.models.regression import SalesModel, create_regressor
from panelcast.sources.schemas import FORECAST_INPUTS
from tests.test_boosting import make_random_matrix

FAST_SETTINGS = Settings(trees=1, max_depth=2, folds=1, horizon_days=2)


def test_constant_model_is_fitted_on_label_mean_only(spark):
    matrix = make_random_matrix(spark, 500, 3)
    original_fit = DecisionTreeRegressor._fit
    with patch.object(
        DecisionTreeRegressor, "_fit", autospec=True, side_effect=original_fit
    ) as mock_fit:
        model = SalesModel.fit(create_regressor("constant", FAST_SETTINGS), matrix)
    assert mock_fit.call_args.args[1].count() == 1
    assert model.mse(matrix) == pytest.approx(
        matrix.rows.agg(var_pop("label")).first()[0], 1e-12
    )
