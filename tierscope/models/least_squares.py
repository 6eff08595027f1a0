"""Weighted linear least squares in two aggregation passes, exact even with missing or constant features."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from tierscope.sources.literals import create_local_dataframe
from tierscope.storage.columnar import write_table

_INTERCEPT = "intercept"
_SCHEMA = "term string, coefficient double, training_mean double"

# Relative variation below this threshold is treated as floating-point noise and is not fitted.
_NUMERICAL_TOLERANCE = 1e-11


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept and one slope per feature. Nulls are imputed with the training mean."""

    intercept: float
    slopes: dict[str, float]
    means: dict[str, float]

    def predict(self) -> Column:
        """Return the prediction for each row. The result is never null."""
        terms = (
            slope * coalesce(name, lit(self.means[name]))
            for name, slope in self.slopes.items()
        )
        return sum(terms, lit(self.intercept))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a table with one row per term."""
        terms = [(name, slope, self.means[name]) for name, slope in self.slopes.items()]
        write_table(
            create_local_dataframe(
                spark, [(_INTERCEPT, self.intercept, 1.0), *terms], _SCHEMA
            ).coalesce(1),
            path,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LinearModel:
        """Load the model saved at ``path``."""
        terms = spark.read.schema(_SCHEMA).parquet(path).collect()
        slopes = {row.term: row.coefficient for row in terms}
        intercept = slopes.pop(_INTERCEPT)
        return cls(
            intercept,
            slopes,
            {row.term: row.training_mean for row in terms if row.term in slopes},
        )


def fit_least_squares(
    df: DataFrame,
    features: Sequence[str],
    target: str,
    weight: str,
    rising: Collection[str] = (),
) -> LinearModel:
    """Regress ``target`` on ``features`` without regularisation, using the minimum-norm solution if not unique.

    Args:
        df: Training data. Should be materialized, since it is scanned twice.
        rising: Features constrained to a non-negative slope. They are dropped if their slope would be negative.
    """
    means, covariances = _weighted_moments(df, [*features, target], weight)
    stddevs = np.sqrt(np.diag(covariances)[:-1])
    scale = np.divide(
        1.0,
        stddevs,
        out=np.zeros_like(stddevs),
        where=stddevs > _NUMERICAL_TOLERANCE * np.abs(means[:-1]),
    )
    while True:
        correlations = covariances[:-1, :-1] * np.outer(scale, scale)
        scaled_slopes = np.linalg.pinv(
            correlations, rcond=_NUMERICAL_TOLERANCE, hermitian=True
        ) @ (scale * covariances[:-1, -1])
        constrained_slopes = np.where(
            np.isin(features, list(rising)) & (scale > 0), scaled_slopes, 0
        )
        if constrained_slopes.min() >= 0:
            break
        scale[constrained_slopes.argmin()] = 0
    slopes = scale * scaled_slopes
    return LinearModel(
        intercept=float(means[-1] - slopes @ means[:-1]),
        slopes=dict(zip(features, slopes.tolist())),
        means=dict(zip(features, means.tolist())),
    )


def _weighted_moments(
    df: DataFrame, columns: Sequence[str], weight: str
) -> tuple[np.ndarray, np.ndarray]:
    """Compute weighted means and covariances, centring first to avoid catastrophic cancellation in raw moments."""
    mean_exprs = [
        f"coalesce(try_divide(sum({weight} * {name}), sum({weight}) FILTER (WHERE {name} IS NOT NULL)), 0D)"
        for name in columns
    ]
    means = np.array(df.selectExpr(*mean_exprs).first())
    centred_df = df.selectExpr(
        weight,
        *(
            f"coalesce({name} - {mean:.17e}, 0D) AS {name}"
            for name, mean in zip(columns, means)
        ),
    )
    upper_indices = np.triu_indices(len(columns))
    product_exprs = [
        f"sum({weight} * {columns[i]} * {columns[j]})" for i, j in zip(*upper_indices)
    ]
    total_weight, *product_sums = centred_df.selectExpr(
        f"sum({weight})", *product_exprs
    ).first()
    covariances = np.zeros((len(columns), len(columns)))
    if total_weight:
        covariances[upper_indices] = covariances.T[upper_indices] = (
            np.array(product_sums) / total_weight
        )
    return means, covariances
