"""Classifiers that model each class as a normal distribution. All are fitted from per-class moments."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np

from tallyforge.functions.literals import array, literal
from tallyforge.models.linear import LinearModel
from tallyforge.models.moments import Moments
from tallyforge.models.stages import Predictor, sigmoid, storable
from tallyforge.models.training import FitSpec, TrainingSet

VARIANCE_FLOOR = 1e-9
# Treat a covariance matrix as singular if its square root has a singular value at most this fraction of the largest.
SINGULAR_TOLERANCE = 1e-7


@storable
@dataclass(frozen=True)
class NaiveBayes:
    """A Gaussian model with independent features within each class. Arrays have one row per class."""

    classes: list[int]
    means: np.ndarray
    variances: np.ndarray
    log_priors: np.ndarray

    def log_scores(self, features_expr: str) -> list[str]:
        """Return a SQL expression for each class's joint log-likelihood, up to a shared constant."""
        scores = []
        for means, variances, constant in zip(
            self.means, self.variances, self._constants()
        ):
            diffs = [
                f"{features_expr}[{i}] - {literal(mean)}"
                for i, mean in enumerate(means)
            ]
            squares = (
                f"pow({diff}, 2) * {literal(0.5 / variance)}"
                for diff, variance in zip(diffs, variances)
            )
            scores.append(f"({literal(constant)} - ({' + '.join(squares)}))")
        return scores

    def likeliest(self, features_expr: str) -> str:
        """Return a SQL expression for the highest-scoring class. Ties go to the lowest label."""
        class_scores = zip(self.log_scores(features_expr), self.classes)
        costs = array(
            f"struct(-{score} AS cost, {label} AS label)"
            for score, label in class_scores
        )
        return f"array_min({costs}).label"

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Return the probability of the second class in a binary model."""
        scores = self._constants() - (
            (x[:, None] - self.means) ** 2 / (2 * self.variances)
        ).sum(axis=2)
        return sigmoid(scores[:, 1] - scores[:, 0])

    def _constants(self) -> np.ndarray:
        return self.log_priors - np.log(self.variances).sum(axis=1) / 2


@storable
@dataclass(frozen=True)
class QuadraticDiscriminant:
    """A binary QDA model with one mean and whitening matrix per class."""

    means: np.ndarray
    whiteners: np.ndarray
    constant: float

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        """Return the posterior log odds of label 1."""
        sq_dist_neg, sq_dist_pos = (
            (((x - m) @ w) ** 2).sum(axis=1) for m, w in zip(self.means, self.whiteners)
        )
        return self.constant + (sq_dist_neg - sq_dist_pos) / 2

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Return the probability of label 1."""
        return sigmoid(self.log_odds(x))


def naive_bayes(classes: Mapping[int, Moments], priors: bool = False) -> NaiveBayes:
    """Fit Gaussian naive Bayes. Priors are the class frequencies if `priors` is true, and uniform otherwise."""
    counts = np.array([moments.n for moments in classes.values()])
    return NaiveBayes(
        list(classes),
        np.array([moments.mean for moments in classes.values()]),
        np.array(
            [
                np.maximum(moments.variance, VARIANCE_FLOOR)
                for moments in classes.values()
            ]
        ),
        np.log(counts / counts.sum()) if priors else np.zeros(len(counts)),
    )


def linear_discriminant(
    classes: Mapping[int, Moments], tol: float | None = None
) -> LinearModel | None:
    """Fit LDA for labels 0 and 1 with a pooled covariance. Return None if either class has fewer than two rows.

    A singular covariance is pseudo-inverted. If `tol` is given, the features are standardised first and
    components with a standard deviation of at most `tol` are dropped.
    """
    if not _has_min_class_counts(classes, 2):
        return None
    negative, positive = classes[0], classes[1]
    cov_root = np.vstack([negative.centred, positive.centred]) / np.sqrt(
        negative.n + positive.n - 2
    )
    norms = np.linalg.norm(cov_root, axis=0)
    scale = np.where((norms > 0) & (tol is not None), norms, 1.0)
    _, stds, components = np.linalg.svd(cov_root / scale, full_matrices=False)
    above_tol = stds > max(SINGULAR_TOLERANCE * stds[0], tol or 0.0)
    whitener = components[above_tol] / stds[above_tol, None] / scale
    weights = whitener.T @ (whitener @ (positive.mean - negative.mean))
    return LinearModel(
        weights,
        np.log(positive.n / negative.n) - weights @ (positive.mean + negative.mean) / 2,
    )


def quadratic_discriminant(
    classes: Mapping[int, Moments], shrinkage: float = 0.0
) -> QuadraticDiscriminant | None:
    """Fit QDA for labels 0 and 1 with per-class sample covariances. Return None if either is singular.

    `shrinkage` adds that fraction of each variance to the diagonal, which is needed for indicator features.
    """
    if not _has_min_class_counts(classes, 2):
        return None
    whiteners, log_scales = [], []
    for moments in (classes[0], classes[1]):
        _, stds, components = np.linalg.svd(
            moments.centred / moments.scale / np.sqrt(moments.n - 1)
        )
        stds = np.sqrt(stds**2 + shrinkage)
        if stds[-1] <= SINGULAR_TOLERANCE * stds[0]:
            return None
        whiteners.append((components / stds[:, None] / moments.scale).T)
        log_scales.append(
            np.log(moments.n) - np.log(stds).sum() - np.log(moments.scale).sum()
        )
    means = np.array([classes[0].mean, classes[1].mean])
    return QuadraticDiscriminant(
        means, np.array(whiteners), log_scales[1] - log_scales[0]
    )


@dataclass(frozen=True)
class GaussianLearner:
    """A learner that wraps one of the fitting functions above for use in model selection."""

    estimate: Callable[[Mapping[int, Moments]], Predictor | None]


def fit_gaussians(data: TrainingSet, fits: Sequence[FitSpec]) -> list[Predictor]:
    """Fit binary Gaussian classifiers, falling back to smoothed class priors when there is too little data."""
    models = []
    for learner, held_out in fits:
        classes = data.class_moments(held_out)
        negatives, positives = (
            classes[label].n if label in classes else 0 for label in (0, 1)
        )
        model = learner.estimate(classes) if negatives and positives else None
        models.append(
            model
            or LinearModel(
                np.zeros(data.width), np.log((positives + 0.5) / (negatives + 0.5))
            )
        )
    return models


def _has_min_class_counts(classes: Mapping[int, Moments], min_count: int) -> bool:
    return all(label in classes and classes[label].n >= min_count for label in (0, 1))
