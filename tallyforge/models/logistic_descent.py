"""Logistic regression by full-batch gradient descent, with per-epoch metrics."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from tallyforge.functions.literals import array, literal
from tallyforge.models.training import TrainingSet
from tallyforge.runtime import materialize


class DescentEpoch(NamedTuple):
    """A logistic model's weights and metrics at one epoch. `test_accuracy` is None if there are no test rows."""

    weights: np.ndarray
    loss: float
    train_accuracy: float
    test_accuracy: float | None


def logistic_descent(
    data: TrainingSet, initial_weights: Sequence[float], rate: float, epochs: int
) -> list[DescentEpoch]:
    """Minimise the mean cross-entropy on fold 0, without an intercept, and evaluate on fold 1.

    Each epoch runs one aggregation.
    """
    df = materialize(data.rows.drop("id"))
    weights = np.array(initial_weights, float)
    history = []
    is_correct = "int((p > 0.5) = (label = 1))"
    gradient_expr = array(
        f"avg((p - label) * features[{i}]) FILTER (WHERE fold = 0)"
        for i in range(data.width)
    )
    while len(history) <= epochs:
        # Weights in an array literal are not inlined into generated code, so all epochs share one compiled plan.
        margin = f"aggregate(zip_with(features, {literal(weights)}, (x, w) -> x * w), 0D, (total, x) -> total + x)"
        gradient, loss, *accuracies = (
            df.selectExpr(
                "*",
                f"1 / (1 + exp(-{margin})) AS p",
                "least(greatest(p, 1e-15), 1 - 1e-15) AS clipped",
            )
            .selectExpr(
                gradient_expr,
                "avg(-ln(if(label = 1, clipped, 1 - clipped))) FILTER (WHERE fold = 0)",
                f"avg({is_correct}) FILTER (WHERE fold = 0)",
                f"avg({is_correct}) FILTER (WHERE fold = 1)",
            )
            .collect()[0]
        )
        if loss is None:
            break
        history.append(DescentEpoch(weights, loss, *accuracies))
        weights = weights - rate * np.array(gradient)
    return history
