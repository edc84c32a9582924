"""Binary classifier families for model selection, and their hyperparameter search spaces."""

from collections.abc import Callable, Mapping
from functools import partial
from typing import NamedTuple

import numpy as np

from tallyforge.models.forests import AdaBoost, Bagging, GradientBoosting
from tallyforge.models.gaussian import (
    GaussianLearner,
    linear_discriminant,
    naive_bayes,
    quadratic_discriminant,
)
from tallyforge.models.linear import MarginLearner, RadialKernel
from tallyforge.models.networks import NetworkLearner
from tallyforge.models.selection import KnnClassifier
from tallyforge.models.trees import TreeParams


def decision_tree(
    depth: int = 5, min_leaf: int = 1, criterion: str = "gini", splitter: str = "best"
) -> Bagging:
    """Create a learner for a single classification tree."""
    return Bagging(TreeParams(depth, criterion, splitter, min_leaf=min_leaf))


def gradient_boosting(
    trees: int = 100,
    rate: float = 0.1,
    depth: int = 3,
    min_leaf: int = 1,
    feature_share: float | None = None,
) -> GradientBoosting:
    """Create a learner for gradient-boosted regression trees, with optional feature subsampling per split."""
    tree_params = TreeParams(
        depth, "squared_error", features=feature_share, min_leaf=min_leaf
    )
    return GradientBoosting(tree_params, trees, rate)


def adaboost(
    trees: int = 50,
    rate: float = 1.0,
    variant: str = "SAMME.R",
    criterion: str = "gini",
    splitter: str = "best",
) -> AdaBoost:
    """Create an AdaBoost learner that uses decision stumps."""
    return AdaBoost(TreeParams(1, criterion, splitter), trees, rate, variant)


def logistic_regression(
    C: float = 1.0, penalty: str = "l2", iterations: int = 100, tol: float = 1e-4
) -> MarginLearner:
    """Create a logistic regression learner that uses unscaled features."""
    return MarginLearner("logistic", C, penalty, max_steps=iterations, tolerance=tol)


def gaussian_process(length_scale: float = 1.0, iterations: int = 100) -> MarginLearner:
    """Create a learner for the posterior mode of a Gaussian process with a logistic link and an RBF kernel."""
    kernel = RadialKernel(gamma=0.5 / length_scale**2)
    return MarginLearner(
        "logistic", kernel=kernel, max_steps=iterations, tolerance=1e-4
    )


def lda(tol: float = 1e-4) -> GaussianLearner:
    """Create a linear discriminant analysis learner."""
    return GaussianLearner(partial(linear_discriminant, tol=tol))


# Learner factory for each family. The default hyperparameters are used in the initial model comparison.
FAMILIES: dict[str, Callable] = {
    "nearest_neighbors": partial(KnnClassifier, k=3),
    "linear_svm": partial(MarginLearner, "hinge", c=0.025, tolerance=1e-3),
    "rbf_svm": partial(
        MarginLearner, "hinge", c=1.0, kernel=RadialKernel(gamma=2.0), tolerance=1e-3
    ),
    "gaussian_process": gaussian_process,
    "decision_tree": decision_tree,
    "random_forest": partial(
        Bagging, TreeParams(depth=5, features=1), trees=10, resample=True
    ),
    "neural_net": partial(
        NetworkLearner,
        (100,),
        "logistic",
        epochs=1000,
        rate=0.01,
        penalty=1e-3,
        batch_rows=64,
        tolerance=2e-3,
    ),
    "adaboost": adaboost,
    "naive_bayes": partial(GaussianLearner, partial(naive_bayes, priors=True)),
    "extra_trees": partial(
        Bagging, TreeParams(depth=8, splitter="random", features=3), trees=100
    ),
    "gradient_boosting": gradient_boosting,
    "logistic_regression": logistic_regression,
    "lda": lda,
    "qda": partial(GaussianLearner, partial(quadratic_discriminant, shrinkage=0.01)),
}


class LogRange(NamedTuple):
    """A log-uniform range. Values are rounded to integers if `low` is an integer."""

    low: float
    high: float

    def at(self, quantile: float) -> float:
        """Return the value at `quantile`, interpolating between the bounds on a log scale."""
        value = self.low * (self.high / self.low) ** quantile
        return round(value) if isinstance(self.low, int) else value


_STRIDES = np.sqrt([13, 2, 3, 7, 11, 19, 29, 31])
_SPLIT_CHOICES = {"criterion": ["gini", "entropy"], "splitter": ["best", "random"]}

# The range or choices for each hyperparameter of the tuned families.
SEARCH_SPACES: dict[str, Mapping] = {
    "gradient_boosting": {
        "trees": LogRange(100, 300),
        "rate": LogRange(1e-5, 0.1),
        "depth": LogRange(2, 10),
        "min_leaf": LogRange(2, 50),
        "feature_share": LogRange(0.1, 0.5),
    },
    "logistic_regression": {
        "iterations": LogRange(50, 350),
        "C": LogRange(1.0, 1000.0),
        "tol": LogRange(1e-5, 1.0),
        "penalty": ["l2", "none"],
    },
    "gaussian_process": {"iterations": LogRange(50, 350)},
    "lda": {"tol": LogRange(1e-5, 1.0)},
    "adaboost": {
        "trees": LogRange(1, 50),
        "rate": LogRange(1e-4, 1.5),
        "variant": ["SAMME", "SAMME.R"],
        **_SPLIT_CHOICES,
    },
    "decision_tree": {
        "min_leaf": LogRange(2, 50),
        "depth": LogRange(2, 10),
        **_SPLIT_CHOICES,
    },
}


def draw_trial(trial_id: int, seed: int) -> tuple[str, dict]:
    """Return a trial's family (chosen round-robin) and hyperparameters, independent of the trial budget.

    Sampling uses a low-discrepancy sequence: from a seeded random offset, each hyperparameter advances by an
    irrational fraction of its range. This covers a family's search space more evenly than independent samples.
    """
    round_index, family_index = divmod(trial_id, len(SEARCH_SPACES))
    family, spaces = list(SEARCH_SPACES.items())[family_index]
    quantiles = (
        (
            np.random.default_rng([seed, family_index]).random(len(_STRIDES))
            + round_index * _STRIDES
        )
        % 1
    ).tolist()
    return family, {
        name: (
            space.at(quantile)
            if isinstance(space, LogRange)
            else space[int(quantile * len(space))]
        )
        for (name, space), quantile in zip(spaces.items(), quantiles)
    }
