"""Per-group ridge regression, such as one model per product family.

A group can be far too large for one task, so its rows are never collected in one place. Spark
aggregates their cross products, and only that small matrix is solved per group.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, pandas_udf

from panelcast.operators.joins import join_lookup
from panelcast.operators.windows import TimeFeatures
from panelcast.settings import Settings
from panelcast.sources import files


def build_sales_terms(settings: Settings) -> dict[str, str]:
    """Build the terms of a linear sales model as non-null SQL expressions over training rows.

    Lags and means are capped like the label. Weekends, holidays and promotions have a
    multiplicative effect on sales, so they are modelled as interactions with the series level.
    """
    feature_names = TimeFeatures.of(settings).names
    fallback_sql = ", ".join(reversed(feature_names))
    terms = {
        name: f"least(coalesce({name}, {fallback_sql}, 0), {settings.cap}D)"
        for name in feature_names
    }
    level = terms[feature_names[-1]]
    return terms | {
        "weekend": f"{level} * is_weekend",
        "holiday": f"{level} * int(is_holiday)",
        "promotions": f"{level} * log1p(greatest(promo_lines, 0))",
        "no_history": f"double(coalesce({fallback_sql}) IS NULL)",
    }


@dataclass(frozen=True)
class GroupedRidge:
    """Ridge regression models of ``label``, one per value of the grouping column ``by``.

    Attributes:
        terms: Mapping from term name to SQL expression.
        weights: One row per group with its ``intercept`` and ``coefficients``, in term order.
    """

    by: str
    terms: Mapping[str, str]
    weights: DataFrame

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        group_col: str,
        terms: Mapping[str, str],
        penalty: float = 1.0,
    ) -> GroupedRidge:
        """Fit all groups in one pass. ``penalty`` applies to standardised terms."""
        exprs = [lit(1.0), *map(F.expr, terms.values()), col("label")]
        aliases = [f"_{index}" for index in range(len(exprs))]
        design_df = df.select(group_col, *(expr.cast("double") for expr in exprs)).toDF(
            group_col, *aliases
        )
        cross_products = [
            F.sum(col(a) * col(b)) for a, b in combinations_with_replacement(aliases, 2)
        ]
        moments_df = design_df.groupBy(group_col).agg(
            array(*cross_products).alias("moments")
        )
        solutions_df = moments_df.withColumn(
            "solution", _solve_ridge(col("moments"), len(exprs), penalty)
        )
        weights_df = solutions_df.select(
            group_col,
            col("solution")[0].alias("intercept"),
            F.slice("solution", 2, len(terms)).alias("coefficients"),
        )
        return cls(group_col, terms, weights_df)

    @classmethod
    def load(cls, spark: SparkSession, path: str, group: object = None) -> GroupedRidge:
        """Load the models written by ``save``, optionally filtered to one group."""
        metadata = files.read_json(spark, f"{path}/terms.json")
        weights_df = spark.read.parquet(f"{path}/weights")
        models = cls(metadata["by"], metadata["terms"], weights_df)
        if group is None:
            return models
        return replace(models, weights=weights_df.where(col(models.by) == group))

    def save(self, spark: SparkSession, path: str) -> None:
        """Publish the terms and a table with one row of weights per group."""
        with files.publishing(spark, path) as staging_path:
            self.weights.write.parquet(f"{staging_path}/weights")
            files.write_json(
                spark,
                f"{staging_path}/terms.json",
                {"by": self.by, "terms": self.terms},
            )

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``prediction`` using the model for each row's group, or null if there is none."""
        terms = map(F.expr, self.terms.values())
        weighted_terms = [
            col("coefficients")[index] * term for index, term in enumerate(terms)
        ]
        return (
            join_lookup(df, self.weights, [self.by], "left")
            .withColumn("prediction", sum(weighted_terms, col("intercept")))
            .drop("intercept", "coefficients")
        )


def _solve_ridge(moments: Column, matrix_size: int, penalty: float) -> Column:
    """Solve for the intercept and coefficients given summed cross products of (1, terms, label)."""

    def solve_group(upper_triangle: np.ndarray) -> np.ndarray:
        gram = np.zeros((matrix_size, matrix_size))
        gram[np.triu_indices(matrix_size)] = upper_triangle
        gram += np.triu(gram, 1).T
        row_count = gram[0, 0]
        means = gram[0, 1:] / gram[0, 0]
        covariance = gram[1:, 1:] / row_count - np.outer(means, means)
        variances = np.diag(covariance)[:-1]
        non_constant = np.flatnonzero(variances > 1e-10 * means[:-1] ** 2)
        penalty_matrix = np.diag(variances[non_constant]) * penalty / row_count
        regularized_cov = (
            covariance[np.ix_(non_constant, non_constant)] + penalty_matrix
        )
        coefficients = np.zeros(matrix_size - 2)
        coefficients[non_constant] = np.linalg.lstsq(
            regularized_cov, covariance[non_constant, -1], rcond=None
        )[0]
        return np.concatenate([[means[-1] - coefficients @ means[:-1]], coefficients])

    def solve_batch(batch: pd.Series) -> pd.Series:
        return batch.map(solve_group)

    return pandas_udf(solve_batch, "array<double>")(moments)
