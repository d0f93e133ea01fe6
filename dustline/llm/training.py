"""Shared classifier training utilities: label joins, smoothed log-odds and probability calibration."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg

from dustline.operators.joins import prefiltered_join

_NEWTON_STEPS = 100
_RIDGE_PENALTY = 1e-3


def join_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for the documents labelled 0 or 1 in ``labels``.

    Conflicting labels are resolved by majority vote. Documents with a tied vote or a null id are dropped.
    Unlabelled texts are filtered out before any shuffle.
    """
    votes = (
        labels.filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(avg("label").alias("share"))
    )
    majority_labels = votes.filter("share != 0.5").selectExpr(
        "doc_id", "int(share > 0.5) AS label"
    )
    return prefiltered_join(docs.select("doc_id", "text"), majority_labels, "doc_id")


def log_odds(
    positive_counts: np.ndarray, negative_counts: np.ndarray, share: float, prior: float
) -> np.ndarray:
    """Return each feature's smoothed log-odds for class 1, whose fraction of all counts is ``share``.

    A Dirichlet prior splits ``prior`` pseudocounts per feature between the classes in proportion to their
    size. Unseen features therefore score 0 regardless of class imbalance, and rare ones shrink towards 0.
    """
    return np.log(positive_counts / share + prior) - np.log(
        negative_counts / (1 - share) + prior
    )


@dataclass(frozen=True)
class Sigmoid:
    """Maps a raw classifier score to the probability of label 1 (Platt scaling)."""

    slope: float
    intercept: float

    def __call__(self, values: np.ndarray) -> np.ndarray:
        return (1 + np.tanh((self.slope * values + self.intercept) / 2)) / 2

    @classmethod
    def fit(
        cls, values: np.ndarray, labels: np.ndarray, weights: np.ndarray
    ) -> "Sigmoid":
        """Fit a weighted univariate logistic regression. A small L2 penalty prevents divergence on separable data."""
        design_matrix = np.column_stack([values, np.ones(len(values))])

        def loss(coefs: np.ndarray) -> float:
            logits = design_matrix @ coefs
            return (
                weights @ (np.logaddexp(0, logits) - labels * logits)
                + _RIDGE_PENALTY * coefs @ coefs / 2
            )

        coefs = np.zeros(2)
        for _ in range(_NEWTON_STEPS):
            probs = cls(*coefs)(values)
            gradient = (
                design_matrix.T @ (weights * (probs - labels)) + _RIDGE_PENALTY * coefs
            )
            hessian = design_matrix.T * (
                weights * probs * (1 - probs)
            ) @ design_matrix + _RIDGE_PENALTY * np.eye(2)
            step = np.linalg.solve(hessian, gradient)
            if gradient @ step <= 1e-9 * (1 + loss(coefs)):
                return cls(*coefs.tolist())
            while loss(coefs - step) > loss(coefs):
                step /= 2
            coefs -= step
        raise ArithmeticError("the calibration did not converge")
