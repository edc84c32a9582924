"""Linear regression from moments: least squares, ridge, and gradient descent on the squared error.

Every function takes the moments of rows that hold the features followed by the target. These are sufficient
statistics for the squared error, so a single scan supports any number of hyperparameter settings, folds and epochs.
"""

from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from tallyforge.functions.literals import literal
from tallyforge.models.moments import Moments
from tallyforge.operators.encoding import FittedStage, with_expressions

# Singular values below this fraction of the largest are treated as floating-point noise.
RANK_TOLERANCE = 1e-11


class LeastSquaresResult(NamedTuple):
    """A least-squares solution, with the rank of its design matrix and its mean squared error."""

    coefficients: np.ndarray
    rank: int
    mse: float


class RidgeModel(NamedTuple):
    """A ridge model with weights on the original feature scale."""

    weights: np.ndarray
    intercept: float

    def mse(self, moments: Moments) -> float:
        """Return the mean squared error on the rows summarised by `moments`."""
        return moments.mean_square(np.r_[self.weights, -1.0], self.intercept)


def fit_least_squares(
    moments: Moments, feature_indices: Sequence[int]
) -> LeastSquaresResult:
    """Return the minimum-norm least-squares fit on the selected features, without adding an intercept."""
    design = moments.factor[:, 1:][:, feature_indices]
    target = moments.factor[:, -1]
    coefficients, _, rank, _ = np.linalg.lstsq(design, target, rcond=RANK_TOLERANCE)
    return LeastSquaresResult(
        coefficients,
        int(rank),
        float(((design @ coefficients - target) ** 2).sum() / moments.n),
    )


def fit_ridge(moments: Moments, alpha: float) -> RidgeModel:
    """Fit ridge regression on columns centred and scaled to unit norm, with an unpenalised intercept."""
    design = moments.centred[:, :-1]
    target = moments.centred[:, -1]
    norms = np.linalg.norm(design, axis=0)
    inv_norms = np.divide(1.0, norms, out=np.zeros_like(norms), where=norms > 0)
    u, s, vt = np.linalg.svd(design * inv_norms, full_matrices=False)
    weights = np.where(
        norms > 0, vt.T @ (s / (s * s + alpha) * (u.T @ target)) * inv_norms, 0.0
    )
    return RidgeModel(weights, float(moments.mean[-1] - moments.mean[:-1] @ weights))


def ridge_cv_errors(
    folds: Sequence[Moments], alphas: Sequence[float]
) -> dict[float, float]:
    """Return the mean cross-validation MSE for each alpha, or an empty dict if there are fewer than two folds."""
    train_moments = [
        Moments.merge(other for other in folds if other is not fold) for fold in folds
    ]
    return {
        alpha: float(
            np.mean(
                [
                    fit_ridge(train, alpha).mse(fold)
                    for train, fold in zip(train_moments, folds)
                ]
            )
        )
        for alpha in (alphas if len(folds) > 1 else ())
    }


def gradient_descent(
    moments: Moments,
    start: Sequence[float],
    rate: float,
    momentum: float = 0.0,
    look_ahead: bool = False,
) -> Iterator[tuple[np.ndarray, float]]:
    """Run full-batch gradient descent on half the MSE, yielding (weights, loss) initially and after every step.

    With `look_ahead`, use Nesterov momentum: evaluate the gradient after applying the momentum step.
    """
    design = moments.factor[:, 1:-1]
    target = moments.factor[:, -1]
    weights = np.array(start, float)
    velocity = np.zeros(len(start))
    while True:
        yield weights, moments.mean_square(np.r_[weights, -1.0]) / 2
        eval_weights = weights + momentum * velocity if look_ahead else weights
        velocity = (
            momentum * velocity
            - rate * design.T @ (design @ eval_weights - target) / moments.n
        )
        weights = weights + velocity


class LinearRegressionStage(FittedStage):
    """Adds a linear model's prediction as a JVM expression. The prediction is null if any feature is null."""

    @classmethod
    def of(
        cls, features: Mapping[str, str], model: RidgeModel, output_col: str
    ) -> "LinearRegressionStage":
        """Create a stage from a model and a mapping of feature names to SQL expressions."""
        terms = {
            name: [expr, weight]
            for (name, expr), weight in zip(features.items(), model.weights.tolist())
        }
        return cls({"terms": terms, "intercept": model.intercept, "output": output_col})

    def _transform(self, dataset: DataFrame) -> DataFrame:
        terms = [
            f"{literal(weight)} * ({expr})"
            for expr, weight in self.learned["terms"].values()
        ]
        prediction = " + ".join([literal(self.learned["intercept"]), *terms])
        return with_expressions(dataset, {self.learned["output"]: prediction})
