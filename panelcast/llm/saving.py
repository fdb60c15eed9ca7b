"""Save and load trained language, toxicity and quality models for reuse on other corpora."""

from __future__ import annotations

import pickle

from pyspark.sql import SparkSession

from panelcast.llm.language_id import LanguageModel
from panelcast.llm.quality import QualityModel
from panelcast.llm.toxicity import ToxicityModel
from panelcast.sources import files

Model = LanguageModel | ToxicityModel | QualityModel


def save_model(spark: SparkSession, model: Model, path: str) -> None:
    """Pickle a model to a single file on any file system accessible to Spark."""
    files.write_bytes(spark, path, pickle.dumps(model))


def load_model(spark: SparkSession, path: str) -> Model:
    """Load a model written by ``save_model``. This uses pickle, so only load trusted files."""
    return pickle.loads(files.read_bytes(spark, path))
