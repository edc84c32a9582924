"""Tune the length scale and amplitude of a Gaussian process classifier by maximising the marginal likelihood.

The kernel is restricted to landmark rows, and the posterior uses the Laplace approximation (Rasmussen and Williams,
2006). The search hill-climbs a logarithmic grid: it fits all unevaluated neighbours of the current best point using
shared scans, and stops when none of them improves on it.
"""

from dataclasses import replace
from typing import NamedTuple

from tallyforge.models.families import gaussian_process
from tallyforge.models.linear import LinearModel, fit_with_evidence
from tallyforge.models.training import FitSpec, TrainingSet

STEP = 3.0
LOWEST, HIGHEST = 1e-5, 1e5

# (length scale, amplitude) steps. Longer length scales need larger amplitudes, so diagonal moves follow that ridge.
MOVES = ((0, 0), (1, 0), (-1, 0), (0, 1), (0, -1), (1, 2), (0, 2), (-1, -2))


class KernelTrial(NamedTuple):
    """A trial's kernel hyperparameters, log marginal likelihood and fitted classifier."""

    length_scale: float
    amplitude: float
    log_evidence: float
    model: LinearModel


def tune_kernel(data: TrainingSet) -> list[KernelTrial]:
    """Search from (1, 1) and return all trials, best first. Ties go to the smaller length scale, then amplitude."""
    trials: dict[tuple[int, int], KernelTrial] = {}
    ranking = [(0, 0)]
    while candidates := [
        point for point in _neighbouring_points(*ranking[0]) if point not in trials
    ]:
        kernel_params = [
            (STEP**length_exp, STEP**amplitude_exp)
            for length_exp, amplitude_exp in candidates
        ]
        fits = [
            FitSpec(replace(gaussian_process(length), c=amplitude))
            for length, amplitude in kernel_params
        ]
        for point, params, (model, log_evidence) in zip(
            candidates, kernel_params, fit_with_evidence(data, fits)
        ):
            trials[point] = KernelTrial(*params, log_evidence, model)
        ranking = sorted(trials, key=lambda point: (-trials[point].log_evidence, point))
    return [trials[point] for point in ranking]


def _neighbouring_points(length_exp: int, amplitude_exp: int) -> list[tuple[int, int]]:
    points = (
        (length_exp + length_step, amplitude_exp + amplitude_step)
        for length_step, amplitude_step in MOVES
    )
    return [
        point
        for point in points
        if all(LOWEST <= STEP**exponent <= HIGHEST for exponent in point)
    ]
