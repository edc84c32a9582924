"""Logistic regression and support vector classifiers with a linear or radial basis function (RBF) kernel.

Models are fitted by Newton's method. Each iteration is one scan that sums the loss, gradient and Hessian of every
active fit. About ten iterations suffice, regardless of the number of folds and hyperparameter settings.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from typing import NamedTuple

import numpy as np

from tallyforge.functions.arrays import linear
from tallyforge.models.blocks import Block
from tallyforge.models.stages import sigmoid, storable
from tallyforge.models.training import FitSpec, TrainingSet

# The hinge smoothing width is divided by this factor whenever a fit is close to convergence.
SMOOTHING_DECAY = 2


@storable
@dataclass(frozen=True)
class RadialBasis:
    """RBF kernel features computed against a small set of landmark rows (the Nystroem method).

    A kernel machine restricted to the landmarks is a linear model in these features. Every training row still
    contributes to the loss, but the n by n kernel matrix is never materialised.
    """

    landmarks: np.ndarray
    stretch: np.ndarray

    def expand(self, x: np.ndarray, out: np.ndarray | None = None) -> np.ndarray:
        """Compute the kernel between each row and each landmark, writing to `out` if provided."""
        a = x * self.stretch
        b = self.landmarks * self.stretch
        exponent = np.matmul(a, 2 * b.T, out=out)
        exponent -= (a * a).sum(axis=1)[:, None]
        exponent -= (b * b).sum(axis=1)
        # The lower bound avoids slow subnormal arithmetic in products of kernel values.
        return np.exp(np.clip(exponent, -100.0, 0.0, out=exponent), out=exponent)


@storable
@dataclass(frozen=True)
class LinearModel:
    """A linear model over the input features or their radial basis expansion."""

    weights: np.ndarray
    intercept: float
    basis: RadialBasis | None = None

    def margin(self, features: str) -> str:
        """Return a Spark SQL expression for the decision function over an array column."""
        if self.basis:
            raise ValueError("a kernel model has no closed expression; use predict")
        return linear(features, self.weights, self.intercept)

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Return the sigmoid of the decision function for each row."""
        return sigmoid(
            (self.basis.expand(x) if self.basis else x) @ self.weights + self.intercept
        )


@dataclass(frozen=True)
class RadialKernel:
    """The RBF kernel, exp(-gamma * squared distance), optionally on standardised features."""

    gamma: float
    landmarks: int = 128
    standardize: bool = True


@dataclass(frozen=True)
class MarginLearner:
    """Minimises `c` times the summed loss plus a penalty on the weights; the intercept is not penalised.

    `loss` is 'logistic' or 'hinge'. `penalty` is 'l2' (half the squared norm), 'l1' or 'none'. The hinge loss is
    smoothed, and the smoothing width decays until it contributes at most the fraction `smoothing` of the objective.
    Classification is one-vs-rest, with `positive` as the positive label.
    """

    loss: str = "logistic"
    c: float = 1.0
    penalty: str = "l2"
    kernel: RadialKernel | None = None
    positive: int = 1
    smoothing: float = 0.05
    max_steps: int = 100
    tolerance: float = 1e-5


def fit_margin_models(data: TrainingSet, fits: Sequence[FitSpec]) -> list[LinearModel]:
    """Fit all models together, using one scan per Newton iteration."""
    return [solver.model() for solver in _optimise_jointly(data, fits)]


def fit_with_evidence(
    data: TrainingSet, fits: Sequence[FitSpec]
) -> list[tuple[LinearModel, float]]:
    """Fit L2-regularised logistic models and return each with its log marginal likelihood.

    The penalty is treated as a Gaussian prior with variance `c`, and the weights are marginalised using the
    Laplace approximation.
    """
    return [
        (solver.model(), solver.log_evidence())
        for solver in _optimise_jointly(data, fits)
    ]


def _optimise_jointly(data: TrainingSet, fits: Sequence[FitSpec]) -> list["_Newton"]:
    basis_keys = {(learner.kernel, held_out) for learner, held_out in fits}
    bases = {
        (kernel, held_out): _radial_basis(data, kernel, held_out)
        for kernel, held_out in basis_keys
    }
    solvers = [
        _Newton(learner, fold, bases[learner.kernel, fold], data.width)
        for learner, fold in fits
    ]
    # Sort by fold and kernel so that each scan builds a shared design matrix only once.
    sorted_solvers = sorted(
        solvers, key=lambda solver: (solver.held_out, repr(solver.learner.kernel))
    )
    with data.blocks(
        effort=sum(len(solver.trial) for solver in solvers) / data.width
    ) as blocks:
        blocks.expect(sum(solver.best_hessian.nbytes for solver in solvers))
        while active := [solver for solver in sorted_solvers if not solver.finished]:
            sums = blocks.reduce(
                partial(_newton_sums, [solver.probe() for solver in active])
            )
            if sums is None:
                break
            for solver, solver_sums in zip(active, sums):
                solver.advance(*solver_sums)
    return solvers


class _LossTerms(NamedTuple):
    """The loss at each signed margin, its first and second derivatives, and the excess loss due to smoothing."""

    loss: np.ndarray
    slope: np.ndarray
    curvature: np.ndarray
    excess: np.ndarray | float = 0.0


def _logistic_terms(margin: np.ndarray) -> _LossTerms:
    error_prob = sigmoid(-margin)
    return _LossTerms(
        np.logaddexp(0, -margin), -error_prob, error_prob * (1 - error_prob)
    )


def _hinge_terms(corner: float, margin: np.ndarray) -> _LossTerms:
    """Evaluate a hyperbolic approximation that approaches the hinge loss as the smoothing width `corner` shrinks."""
    slack = 1 - margin
    root = np.sqrt(slack * slack + corner * corner)
    return _LossTerms(
        (slack + root) / 2,
        -(1 + slack / root) / 2,
        (corner / root) ** 2 / root / 2,
        (root - abs(slack)) / 2,
    )


class _EvaluationRequest(NamedTuple):
    """The inputs needed to evaluate one fit during a scan."""

    weights: np.ndarray
    basis: RadialBasis | None
    held_out: int
    positive: int
    terms: Callable[[np.ndarray], _LossTerms]


def _newton_sums(probes: Sequence[_EvaluationRequest], block: Block) -> list:
    # For CPU cache locality, all design matrices share a buffer, which the last fit in each group scales in place.
    sums = []
    buffers = np.empty(
        (2, len(block["fold"]) * max(len(request.weights) for request in probes))
    )
    for _, group in groupby(
        probes, lambda request: (id(request.basis), request.held_out)
    ):
        *others, last = group
        train_mask = block["fold"] != last.held_out
        x, labels, width = (
            block["features"][train_mask],
            block["label"][train_mask],
            len(last.weights),
        )
        design, basis_values = (
            buf[: len(x) * n].reshape(len(x), n)
            for buf, n in zip(buffers, (width, width - 1))
        )
        design[:, 0], design[:, 1:] = 1, (
            last.basis.expand(x, basis_values) if last.basis else x
        )
        for request in (*others, last):
            sign = np.where(labels == request.positive, 1.0, -1.0)
            terms = request.terms(sign * (design @ request.weights))
            gradient = (sign * terms.slope) @ design
            weighted = np.multiply(
                design,
                np.sqrt(terms.curvature)[:, None],
                out=design if request is last else None,
            )
            sums.append(
                (
                    terms.loss.sum(),
                    gradient,
                    weighted.T @ weighted,
                    np.sum(terms.excess),
                )
            )
    return sums


class _Iterate(NamedTuple):
    """A weight vector (intercept first) with its objective value and gradient."""

    weights: np.ndarray
    objective: float = np.inf
    gradient: np.ndarray | None = None


class _Newton:
    """A damped Newton solver that tracks the `best` iterate so far and the `trial` weights for the next scan."""

    def __init__(
        self,
        learner: MarginLearner,
        held_out: int,
        basis: RadialBasis | None,
        features: int,
    ):
        self.learner = learner
        self.held_out = held_out
        self.basis = basis
        gram = basis.expand(basis.landmarks) if basis else np.eye(features)
        self.l2 = np.pad(gram, (1, 0)) * (learner.penalty == "l2") / learner.c
        self.l1 = np.r_[0.0, np.ones(len(gram))] * (learner.penalty == "l1") / learner.c
        self.trial = np.zeros(len(gram) + 1)
        self.best, self.best_hessian = _Iterate(self.trial), np.zeros_like(self.l2)
        self.corner = 1.0 if learner.loss == "hinge" else 0.0
        self.steps, self.finished = 0, False

    def probe(self) -> _EvaluationRequest:
        loss_fn = (
            partial(_hinge_terms, self.corner)
            if self.learner.loss == "hinge"
            else _logistic_terms
        )
        return _EvaluationRequest(
            self.trial, self.basis, self.held_out, self.learner.positive, loss_fn
        )

    def model(self) -> LinearModel:
        return LinearModel(self.best.weights[1:], self.best.weights[0], self.basis)

    def log_evidence(self) -> float:
        precisions, eigenvectors = np.linalg.eigh(self.l2[1:, 1:])
        # Near-duplicate landmarks create degenerate directions that neither the prior nor the data constrains.
        is_significant = precisions > 1e-10 * precisions.max()
        whitening = eigenvectors[:, is_significant] / np.sqrt(
            precisions[is_significant]
        )
        hessian_eigenvalues = np.linalg.eigvalsh(
            whitening.T @ self.best_hessian[1:, 1:] @ whitening
        )
        return float(
            -self.best.objective - np.log1p(hessian_eigenvalues.clip(0)).sum() / 2
        )

    def advance(
        self,
        loss: float,
        gradient: np.ndarray,
        hessian: np.ndarray,
        smoothing_error: float,
    ) -> None:
        """Update the solver with the aggregates at the trial weights and choose the next trial."""
        self.steps += 1
        self.finished = self.steps > self.learner.max_steps
        smooth_grad = gradient + self.l2 @ self.trial
        current = _Iterate(
            self.trial,
            loss + self._penalty(self.trial),
            smooth_grad + self.l1 * np.sign(self.trial),
        )
        if current.objective > self.best.objective:
            self.trial = _backtrack(self.best, current)
            return
        curvature = hessian + self.l2
        curvature += np.diag(1e-10 * curvature.diagonal() + 1e-12)
        self.best, self.best_hessian = current, hessian
        self.trial = _minimise_quadratic(
            curvature,
            curvature @ current.weights - smooth_grad,
            self.l1,
            current.weights,
        )
        step = self.trial - current.weights
        decrease = current.objective - (
            loss
            + gradient @ step
            + step @ hessian @ step / 2
            + self._penalty(self.trial)
        )
        if smoothing_error > self.learner.smoothing * current.objective:
            self.corner /= SMOOTHING_DECAY if decrease < 0.05 * current.objective else 1
        elif self.steps > 1 and decrease <= self.learner.tolerance * current.objective:
            self.finished = True
        self.finished |= current.objective < 1e-9

    def _penalty(self, weights: np.ndarray) -> float:
        return weights @ self.l2 @ weights / 2 + self.l1 @ np.abs(weights)


def _backtrack(start: _Iterate, end: _Iterate) -> np.ndarray:
    """Backtrack after an overshoot, using the intersection of the tangents at the step's endpoints."""
    step = end.weights - start.weights
    start_slope = start.gradient @ step
    end_slope = end.gradient @ step
    step_size = (end_slope - end.objective + start.objective) / max(
        end_slope - start_slope, 1e-300
    )
    return start.weights + np.clip(step_size, 1e-6, 0.5) * step


def _minimise_quadratic(
    hessian: np.ndarray, rhs: np.ndarray, l1: np.ndarray, start: np.ndarray
) -> np.ndarray:
    """Minimise w'Hw / 2 - rhs . w + l1 . |w| by feature-sign search (Lee, Battle, Raina and Ng, 2006)."""
    weights, signs = start, np.sign(start) * (l1 > 0)
    for _ in range(10 * len(start)):
        active = (signs != 0) | (l1 == 0)
        target = np.zeros_like(weights)
        target[active] = np.linalg.solve(
            hessian[np.ix_(active, active)], (rhs - l1 * signs)[active]
        )
        if (flipped := np.flatnonzero(target * signs < 0)).size:
            step_sizes = weights[flipped] / (weights[flipped] - target[flipped])
            weights = weights + step_sizes.min() * (target - weights)
            signs[flipped[step_sizes.argmin()]] = weights[
                flipped[step_sizes.argmin()]
            ] = 0.0
            continue
        weights, residual = target, rhs - hessian @ target
        violations = np.where(active, 0.0, np.abs(residual) - l1)
        if violations.max() <= 0:
            break
        signs[violations.argmax()] = np.sign(residual[violations.argmax()])
    return weights


def _radial_basis(
    data: TrainingSet, kernel: RadialKernel | None, held_out: int
) -> RadialBasis | None:
    if kernel is None or not len(data.sample(held_out)):
        return None
    scale = (
        data.feature_moments(held_out).scale
        if kernel.standardize
        else np.ones(data.width)
    )
    return RadialBasis(
        np.unique(data.sample(held_out)[: kernel.landmarks], axis=0),
        np.sqrt(kernel.gamma) / scale,
    )
