"""Linear models fitted with MLlib, stored as small tables and applied as column expressions."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, expr

from dustline.functions.sql import quoted
from dustline.sources.partitioned import write_table
from dustline.sources.tables import read_table, create_small_table

INTERCEPT = "(intercept)"

_MODEL_SCHEMA = "term string, weight double"

# Round off floating-point noise from Spark's summation order, so a rerun saves the same model.
_SIGNIFICANT_DIGITS = 7


@dataclass(frozen=True)
class LinearModel:
    """Weights for each feature column and the ``INTERCEPT``; empty if there was no training data."""

    weights: Mapping[str, float]

    def score(self) -> Column:
        """Return the weighted sum of the features plus the intercept, or null if the model has no weights."""
        terms = [
            f"double('{weight}')" + ("" if name == INTERCEPT else f" * {quoted(name)}")
            for name, weight in sorted(self.weights.items())
        ]
        return expr(" + ".join(terms) or "double(NULL)")

    def save(self, spark: SparkSession, path: str) -> None:
        write_table(
            create_small_table(spark, list(self.weights.items()), _MODEL_SCHEMA), path
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LinearModel":
        return cls(dict(read_table(spark, path, _MODEL_SCHEMA).collect()))


def fit_least_squares(
    examples: DataFrame,
    features: Sequence[str],
    label: str,
    weight: str = "1",
    reg_param: float = 1e-4,
) -> LinearModel:
    """Fit a weighted ridge regression using the normal equations. ``label`` and ``weight`` are SQL expressions."""
    estimator = LinearRegression(
        solver="normal", regParam=reg_param, weightCol="weight"
    )
    return _fit(estimator, examples, features, label, weight)


def fit_logistic(
    examples: DataFrame, features: Sequence[str], label: str, reg_param: float = 0.02
) -> LinearModel:
    """Fit an L2-regularized logistic regression. The model's score is the log-odds."""
    estimator = GeneralizedLinearRegression(
        family="binomial", regParam=reg_param, tol=1e-4
    )
    return _fit(estimator, examples, features, label, "1")


def _fit(
    estimator: Estimator,
    examples: DataFrame,
    features: Sequence[str],
    label: str,
    weight: str,
) -> LinearModel:
    if examples.isEmpty():
        return LinearModel({})
    fitted = estimator.fit(
        examples.select(
            array_to_vector(array(*features)).alias("features"),
            expr(f"double({label}) AS label"),
            expr(f"double({weight}) AS weight"),
        )
    )
    weights = {
        INTERCEPT: fitted.intercept,
        **dict(zip(features, fitted.coefficients.toArray())),
    }
    return LinearModel(
        {name: float(f"{w:.{_SIGNIFICANT_DIGITS}g}") for name, w in weights.items()}
    )
