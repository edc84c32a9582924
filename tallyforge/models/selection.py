"""Fitting and cross-validating many classifiers on shared scans."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np

from tallyforge.models.blocks import BLOCK_ROWS, Block, aggregate_blocks
from tallyforge.models.forests import AdaBoost, Bagging, GradientBoosting, fit_forests
from tallyforge.models.gaussian import GaussianLearner, fit_gaussians
from tallyforge.models.linear import MarginLearner, fit_margin_models
from tallyforge.models.networks import NetworkLearner, fit_networks
from tallyforge.models.stages import Predictor
from tallyforge.models.training import FitSpec, TrainingSet
from tallyforge.operators.metrics import accuracy
from tallyforge.operators.neighbours import majority_vote, nearest_neighbours
from tallyforge.runtime import concurrently, spread

TRAINERS = {
    Bagging: fit_forests,
    GradientBoosting: fit_forests,
    AdaBoost: fit_forests,
    MarginLearner: fit_margin_models,
    GaussianLearner: fit_gaussians,
    NetworkLearner: fit_networks,
}


@dataclass(frozen=True)
class KnnClassifier:
    """Predicts the majority label of the `k` nearest neighbours. Scoring uses a join, so no fitting is needed."""

    k: int


def fit_all(data: TrainingSet, specs: Sequence[FitSpec]) -> list[Predictor]:
    """Fit one model per spec. Learners with the same trainer share scans, and trainers run concurrently."""
    trainers = [TRAINERS[type(spec.learner)] for spec in specs]
    batches = {
        trainer: [spec for spec, fit_fn in zip(specs, trainers) if fit_fn is trainer]
        for trainer in trainers
    }
    fitted = concurrently(
        data.spark,
        *(partial(trainer, data, batch) for trainer, batch in batches.items()),
    )
    models_by_trainer = dict(zip(batches, map(iter, fitted)))
    return [next(models_by_trainer[trainer]) for trainer in trainers]


def fold_accuracies(
    data: TrainingSet, models: Sequence[Predictor]
) -> list[list[float | None]]:
    """Score groups of `data.folds` models in one scan, each group's i-th model on fold i. Empty folds yield None."""
    folds = data.folds

    def count_correct(block: Block) -> list[np.ndarray]:
        correct = np.zeros(len(models))
        for fold in np.unique(block["fold"]):
            x, y = (
                block["features"][block["fold"] == fold],
                block["label"][block["fold"] == fold],
            )
            correct[fold::folds] = [
                ((model.predict(x) > 0.5) == y).sum() for model in models[fold::folds]
            ]
        return [correct.reshape(-1, folds), np.bincount(block["fold"], minlength=folds)]

    zeros = np.zeros((len(models) // folds, folds)), np.zeros(folds)
    correct, sizes = (
        aggregate_blocks(
            spread(data.rows.drop("id")), count_correct, rows=folds * BLOCK_ROWS
        )
        or zeros
    )
    return [
        [float(n_correct / n) if n else None for n_correct, n in zip(group, sizes)]
        for group in correct
    ]


def cross_validate(
    data: TrainingSet, learners: Sequence[object]
) -> list[list[float | None]]:
    """Return each learner's accuracy on every held-out fold."""
    knns = [learner for learner in learners if isinstance(learner, KnnClassifier)]
    specs = [
        FitSpec(learner, fold)
        for learner in learners
        if learner not in knns
        for fold in range(data.folds)
    ]
    model_scores, *knn_scores = concurrently(
        data.spark,
        lambda: fold_accuracies(data, fit_all(data, specs)),
        *(partial(_knn_accuracies, data, knn.k) for knn in knns),
    )
    return [
        (knn_scores if learner in knns else model_scores).pop(0) for learner in learners
    ]


def cross_validate_and_refit(
    data: TrainingSet, learners: Sequence[object]
) -> tuple[list[list[float | None]], list[Predictor]]:
    """Cross-validate trainable learners and refit each on the full dataset, using the same scans."""
    fold_specs = [
        FitSpec(learner, fold) for learner in learners for fold in range(data.folds)
    ]
    models = fit_all(data, [*fold_specs, *map(FitSpec, learners)])
    return fold_accuracies(data, models[: len(fold_specs)]), models[len(fold_specs) :]


def mean_and_std(scores: Sequence[float | None]) -> tuple[float | None, float | None]:
    """Return the mean and population standard deviation of the scores, ignoring None."""
    valid_scores = [score for score in scores if score is not None]
    return (
        (float(np.mean(valid_scores)), float(np.std(valid_scores)))
        if valid_scores
        else (None, None)
    )


def _knn_accuracies(data: TrainingSet, k: int) -> list[float | None]:
    df = data.rows.withColumnRenamed("features", "vector")
    predictions_df = majority_vote(nearest_neighbours(df, df, k, apart="fold"))
    accuracy_by_fold = dict(
        accuracy(df.join(predictions_df, "id"), by=["fold"])
        .select("fold", "accuracy")
        .collect()
    )
    return [accuracy_by_fold.get(fold) for fold in range(data.folds)]
