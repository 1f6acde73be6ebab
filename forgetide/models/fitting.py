"""Fitting iterative Spark ML estimators to convergence."""

from __future__ import annotations

from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame

MAX_ITERATIONS = 1_000


def fit_until_converged(estimator: Estimator, dataset: DataFrame) -> Model:
    """Fit the estimator, raising ``RuntimeError`` if it reaches ``MAX_ITERATIONS``."""
    model = estimator.setMaxIter(MAX_ITERATIONS).fit(dataset)
    summary = model.summary
    if (
        summary.numIter if hasattr(summary, "numIter") else summary.totalIterations
    ) >= MAX_ITERATIONS:
        raise RuntimeError(
            f"{type(estimator).__name__} did not converge in {MAX_ITERATIONS} iterations"
        )
    return model
