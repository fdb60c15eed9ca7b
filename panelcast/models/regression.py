"""A global regression model over all series, bundled with its feature layout."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    GBTRegressor,
    LinearRegression,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, lit

from panelcast.errors import FeatureMismatchError, InputError
from panelcast.functions.statistics import mean_squared_error
from panelcast.models.boosting import Ensemble, fit_boosted_trees, can_boost
from panelcast.models.layout import FeatureLayout
from panelcast.models.training_data import TrainingMatrix
from panelcast.models.tree_scoring import can_score, score_columns
from panelcast.settings import Settings
from panelcast.sources import files

# Sales are heavy-tailed: with MLlib's default of 32 the top-selling series would all share one bin.
SPLIT_BINS = 256
METADATA_FILE = "about.json"


def boosted_trees(settings: Settings) -> GBTRegressor:
    """Create a squared-error gradient-boosted tree regressor configured from ``settings``."""
    return GBTRegressor(
        lossType="squared",
        maxIter=settings.trees,
        maxDepth=settings.max_depth,
        stepSize=settings.learning_rate,
        maxBins=SPLIT_BINS,
        seed=settings.seed,
    )


def create_regressor(model_type: str, settings: Settings) -> Estimator:
    """Create a regressor from its user-facing name. ``constant`` predicts the mean label."""
    regressors = {
        "boosted_trees": boosted_trees(settings),
        "random_forest": RandomForestRegressor(maxBins=SPLIT_BINS, seed=settings.seed),
        "tree": DecisionTreeRegressor(maxBins=SPLIT_BINS, seed=settings.seed),
        "linear": LinearRegression(),
        "constant": DecisionTreeRegressor(maxDepth=0),
    }
    if model_type not in regressors:
        raise InputError(
            f"there is no kind of model {model_type!r}; choose from {list(regressors)}"
        )
    return regressors[model_type]


@dataclass(frozen=True)
class SalesModel:
    """A fitted MLlib regressor that scores enriched batch or streaming DataFrames.

    ``fit_tasks`` is recorded because reproducing the model requires the same task count. Newly
    fitted boosted trees also keep their ``ensemble``, which computes errors without feature vectors.
    """

    layout: FeatureLayout
    regressor: Model
    fit_tasks: int
    ensemble: Ensemble | None = field(default=None, compare=False, repr=False)

    @classmethod
    def fit(cls, regressor: Estimator, matrix: TrainingMatrix) -> SalesModel:
        """Fit any MLlib regressor on all rows, including those with missing features."""
        if matrix.rows.isEmpty():
            raise InputError("there are no rows to train on")
        if can_boost(regressor):
            gbt_model, ensemble = fit_boosted_trees(regressor.copy(), matrix)
            return cls(matrix.layout, gbt_model, matrix.tasks, ensemble)
        return cls(matrix.layout, _fit(regressor.copy(), matrix), matrix.tasks)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SalesModel:
        """Load a model from a directory written by ``save``."""
        layout = FeatureLayout.load(spark, path)
        (regressor,) = PipelineModel.load(f"{path}/regressor").stages
        if regressor.numFeatures != len(layout.names):
            raise FeatureMismatchError(
                f"the regressor in {path} does not fit its feature list"
            )
        return cls(
            layout,
            regressor,
            files.read_json(spark, f"{path}/{METADATA_FILE}")["fit_tasks"],
        )

    def save(self, spark: SparkSession, path: str, name: str = "") -> None:
        """Publish the regressor, its vocabulary and its feature order as one directory."""
        with files.publishing(spark, path) as staging_path:
            files.write_json(
                spark,
                f"{staging_path}/{METADATA_FILE}",
                {"name": name, "fit_tasks": self.fit_tasks},
            )
            self.layout.save(spark, staging_path)
            PipelineModel([self.regressor]).save(f"{staging_path}/regressor")

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``prediction``, which is never null and not clipped."""
        return self.regressor.transform(self.layout.add_vector(df)).drop("features")

    def score_in_bulk(self, df: DataFrame) -> DataFrame:
        """Score without feature vectors where supported. Matches ``score`` up to rounding error."""
        if can_score(self.regressor):
            return score_columns(self.regressor, self.layout, df)
        return self.score(df)

    def mse(self, matrix: TrainingMatrix) -> float:
        """Return the mean squared error on ``matrix``."""
        if self.ensemble is not None:
            return self.error_curve(matrix)[-1]
        error = col("prediction") - col("label")
        return (
            self.regressor.transform(matrix.rows)
            .agg(mean_squared_error(error))
            .first()[0]
        )

    def error_curve(self, matrix: TrainingMatrix) -> list[float]:
        """Return the mean squared error on ``matrix`` after each boosting iteration."""
        if self.ensemble is not None:
            return self.ensemble.error_curve(matrix)
        return list(self.regressor.evaluateEachIteration(matrix.rows, "squared"))


def _fit(regressor: Estimator, matrix: TrainingMatrix) -> Model:
    is_unweighted_tree = type(
        regressor
    ) is DecisionTreeRegressor and not regressor.isSet("weightCol")
    if is_unweighted_tree and regressor.getMaxDepth() == 0:
        # A depth-0 tree just predicts the mean label, but MLlib would bin and cache every feature.
        label_col = regressor.getLabelCol()
        features_col = regressor.getFeaturesCol()
        label_mean = matrix.rows.agg(avg(label_col)).first()[0]
        return regressor.fit(
            matrix.rows.select(features_col, lit(label_mean).alias(label_col)).limit(1)
        )
    return regressor.fit(matrix.ordered_rows())
