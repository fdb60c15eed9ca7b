"""File-based model registry that stores every trained model and a log of training runs."""

from __future__ import annotations

import json
import re
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from panelcast.errors import InputError
from panelcast.models.regression import METADATA_FILE, SalesModel
from panelcast.sources import files
from panelcast.sources.tables import create_small_dataframe

RUN_LOG_SCHEMA = (
    "run string, model_name string, parameters string, fold_mse array<double>, cv_mse double, "
    "cv_rmse double, saved_model string"
)
