"""Small feed-forward networks, trained with one Spark job per epoch."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import batched, count, groupby, pairwise
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from tallyforge.models.blocks import BLOCK_ROWS, Block, Blocks
from tallyforge.models.stages import sigmoid, storable
from tallyforge.models.training import FitSpec, TrainingSet
from tallyforge.operators.relational import concat

ROWS_BETWEEN_AVERAGES = 2048
# A mini-batch needs very little compute, so updates are vectorised over up to this many networks sharing a learner.
NETWORKS_PER_STACK = 5

# Fold ID for rows used only for evaluation.
VALIDATION_FOLD = -2

# Stop early after this many epochs without improvement, not necessarily consecutive.
PATIENCE = 4

# Activation functions and their derivatives. Each derivative takes the activation's output.
ACTIVATIONS = {
    "relu": (lambda z: np.maximum(z, 0), lambda a: a > 0),
    "sigmoid": (sigmoid, lambda a: a * (1 - a)),
    "linear": (lambda z: z, np.ones_like),
}


class Loss(NamedTuple):
    """Functions that compute predictions, per-row losses and loss gradients from raw network outputs."""

    link: Callable
    value: Callable
    slope: Callable


def _log_softmax(z: np.ndarray) -> np.ndarray:
    shifted = z - z.max(axis=-1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=-1, keepdims=True))


LOSSES = {
    "squared": Loss(
        np.ravel, lambda z, y: (z[:, 0] - y) ** 2, lambda z, y: 2 * (z - y[..., None])
    ),
    "absolute": Loss(
        np.ravel,
        lambda z, y: np.abs(z[:, 0] - y),
        lambda z, y: np.sign(z - y[..., None]),
    ),
    "logistic": Loss(
        lambda z: sigmoid(z[:, 0]),
        lambda z, y: np.logaddexp(0, z[:, 0]) - y * z[:, 0],
        lambda z, y: sigmoid(z) - y[..., None],
    ),
    "softmax": Loss(
        lambda z: np.exp(_log_softmax(z)),
        lambda z, y: -_log_softmax(z)[np.arange(len(y)), y],
        lambda z, y: np.exp(_log_softmax(z)) - (y[..., None] == np.arange(z.shape[-1])),
    ),
}


@storable
@dataclass(frozen=True)
class Network:
    """Dense layers of the given `sizes` on standardised inputs. All parameters are stored in one flat array."""

    sizes: Sequence[int]
    activation: str
    loss: str
    biased: bool
    parameters: np.ndarray
    centre: np.ndarray
    scale: np.ndarray

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Predict a value, a probability or class probabilities for each input row, depending on the loss."""
        return LOSSES[self.loss].link(self._forward(x)[-1])

    def losses(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Return the loss for each row."""
        return LOSSES[self.loss].value(self._forward(x)[-1], y)

    def gradient(
        self, x: np.ndarray, y: np.ndarray, penalty: float = 0.0
    ) -> np.ndarray:
        """Return the gradient, summed over rows, of the loss plus `penalty` times the squared hidden weights."""
        return self._backward(self._forward(x), y, penalty)

    def loss_and_gradient(
        self, x: np.ndarray, y: np.ndarray, penalty: float = 0.0
    ) -> tuple[float, np.ndarray]:
        """Compute the total loss and the gradient with a single forward pass."""
        values = self._forward(x)
        return LOSSES[self.loss].value(values[-1], y).sum(), self._backward(
            values, y, penalty
        )

    def _backward(
        self, values: list[np.ndarray], y: np.ndarray, penalty: float
    ) -> np.ndarray:
        *inputs, output = values
        delta = LOSSES[self.loss].slope(output, y)
        grads = []
        for depth, (weights, _) in reversed(list(enumerate(self._layers()))):
            decay = 2 * penalty * y.shape[-1] * weights if penalty and grads else 0.0
            grads += [
                delta.sum(axis=-2) * self.biased,
                (inputs[depth].mT @ delta + decay).reshape(*y.shape[:-1], -1),
            ]
            if depth:
                delta = (
                    delta * weights.mT if delta.shape[-1] == 1 else delta @ weights.mT
                )
                delta *= ACTIVATIONS[self.activation][1](inputs[depth])
        return np.concatenate(grads[::-1], axis=-1)

    def _layers(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each layer's weights and bias. Stacked networks add a leading axis to these and to the inputs."""
        end = 0
        for fan_in, fan_out in pairwise(self.sizes):
            start, end = end, end + (fan_in + 1) * fan_out
            layer = self.parameters[..., start:end].reshape(
                *self.parameters.shape[:-1], fan_in + 1, fan_out
            )
            yield layer[..., :-1, :], layer[..., -1:, :]

    def _forward(self, x: np.ndarray) -> list[np.ndarray]:
        values = [(x - self.centre) / self.scale]
        for weights, bias in self._layers():
            z = values[-1] @ weights
            z += bias
            values.append(
                ACTIVATIONS[self.activation][0](z)
                if len(values) < len(self.sizes) - 1
                else z
            )
        return values


@dataclass(frozen=True)
class NetworkLearner:
    """A network architecture and the hyperparameters for training it with Adam.

    Without `batch_rows`, each epoch is one full-batch gradient step. With it, every block takes mini-batch steps
    from the epoch's weights and the results are averaged (Zinkevich et al., 2010), which needs far fewer scans.
    Setting `tolerance` enables early stopping with a `PlateauDetector`, making `epochs` an upper bound. Weights are
    initialised uniformly within +/- `start_range`, which defaults to the Glorot bound. With `centre_labels`, the
    output bias is initialised to the mean label.
    """

    hidden: tuple[int, ...]
    loss: str
    epochs: int
    rate: float
    outputs: int = 1
    activation: str = "relu"
    biased: bool = True
    standardize: bool = True
    penalty: float = 0.0
    batch_rows: int | None = None
    start_range: float | None = None
    centre_labels: bool = False
    tolerance: float | None = None


class PlateauDetector:
    """Tracks the training loss for early stopping and learning rate decay.

    An epoch counts as stalled unless it improves the best loss by more than `tolerance` times the initial loss.
    """

    def __init__(self, tolerance: float | None):
        self.tolerance = tolerance
        self.losses: list[float] = []
        self.stalls = 0

    def observe(self, loss: float) -> None:
        """Record an epoch's loss. Stall detection is disabled if `tolerance` is None."""
        if self.tolerance is not None and self.losses:
            self.stalls += not loss < min(self.losses) - self.tolerance * self.losses[0]
        self.losses.append(loss)

    @property
    def pace(self) -> float:
        """The learning rate multiplier, halved after each stalled epoch."""
        return 0.5**self.stalls

    @property
    def is_reached(self) -> bool:
        """Whether training has converged."""
        return self.stalls >= PATIENCE


class Adam(NamedTuple):
    """Adam optimiser state: parameters and running moment estimates (Kingma and Ba, 2015)."""

    parameters: np.ndarray
    first: np.ndarray | float = 0.0
    second: np.ndarray | float = 0.0
    steps: float = 0.0

    def step(self, gradient: np.ndarray, rate: float) -> "Adam":
        """Return the optimiser state after one update."""
        steps = self.steps + 1
        m = 0.9 * self.first + 0.1 * gradient
        v = 0.999 * self.second + 0.001 * gradient * gradient
        update = rate / (1 - 0.9**steps) * m / (np.sqrt(v / (1 - 0.999**steps)) + 1e-8)
        return Adam(self.parameters - update, m, v, steps)


class EpochLoss(NamedTuple):
    """A network's mean training and holdout losses at one epoch."""

    epoch: int
    train: float | None
    held_out: float | None


class TrainingHistory(list[Network]):
    """Network snapshots at initialisation and after every epoch, with their corresponding `losses`."""

    def __init__(self, start: Network):
        super().__init__([start])
        self.losses: list[EpochLoss] = []


def train_networks(
    data: TrainingSet, fits: Sequence[FitSpec], watched: DataFrame | None = None
) -> list[TrainingHistory]:
    """Train all networks together. Each epoch's scan also computes the losses before that epoch's update.

    `watched` is an optional validation set with `id`, `features` and `label` columns. Its rows count towards every
    fit's holdout loss and are never used for training.
    """
    histories = [
        TrainingHistory(_start(data, learner, held_out)) for learner, held_out in fits
    ]
    states = [Adam(history[0].parameters) for history in histories]
    cost_factor = sum(len(state.parameters) for state in states) / (32 * data.width)
    block_rows = (
        ROWS_BETWEEN_AVERAGES
        if any(fit.learner.batch_rows for fit in fits)
        else BLOCK_ROWS
    )
    detectors, active = [
        PlateauDetector(learner.tolerance) for learner, _ in fits
    ], range(len(fits))
    validation_dfs = (
        [watched.selectExpr("id", "features", "label", f"{VALIDATION_FOLD} AS fold")]
        if watched
        else []
    )
    with Blocks.pack(
        concat(data.rows, *validation_dfs),
        "id",
        data.size,
        data.width,
        cost_factor,
        block_rows,
    ) as blocks:
        for epoch in count():
            unfinished = (
                i
                for i in active
                if epoch < fits[i].learner.epochs and not detectors[i].is_reached
            )
            training = list(unfinished) if data.size else []
            work = [
                (
                    fits[i],
                    histories[i][-1],
                    states[i],
                    detectors[i].pace * (i in training),
                )
                for i in active
            ]
            results = blocks.reduce(partial(_epoch_sums, work, epoch, data.seed)) or []
            for i, (row_counts, losses, sums) in zip(active, results):
                n, learner = row_counts[0], fits[i].learner
                mean_losses = (
                    float(loss / size) if size else None
                    for loss, size in zip(losses, row_counts)
                )
                histories[i].losses.append(EpochLoss(epoch, *mean_losses))
                if i not in training:
                    continue
                if n and learner.batch_rows:
                    states[i] = Adam(*(part / n for part in sums))
                elif n:
                    states[i] = states[i].step(
                        sums / n, learner.rate * detectors[i].pace
                    )
                detectors[i].observe(losses[0] / max(n, 1))
                histories[i].append(
                    replace(histories[i][-1], parameters=states[i].parameters)
                )
            if not (active := training):
                return histories


def fit_networks(data: TrainingSet, fits: Sequence[FitSpec]) -> list[Network]:
    """Train all networks and return the final state of each."""
    return [history[-1] for history in train_networks(data, fits)]


def _start(data: TrainingSet, learner: NetworkLearner, held_out: int) -> Network:
    rng = np.random.default_rng(data.seed)
    sizes = (data.width, *learner.hidden, learner.outputs)
    params = []
    for fan_in, fan_out in pairwise(sizes):
        bound = learner.start_range or np.sqrt(6 / (fan_in + fan_out))
        params += [rng.uniform(-bound, bound, fan_in * fan_out), np.zeros(fan_out)]
    params[-1] += data.label_mean(held_out) if learner.centre_labels else 0.0
    moments = data.feature_moments(held_out) if learner.standardize else None
    centre, scale = (
        (moments.mean, moments.scale)
        if moments
        else (np.zeros(data.width), np.ones(data.width))
    )
    return Network(
        sizes,
        learner.activation,
        learner.loss,
        learner.biased,
        np.concatenate(params),
        centre,
        scale,
    )


def _epoch_sums(
    work: Sequence[tuple[FitSpec, Network, Adam, float]],
    epoch: int,
    seed: int,
    block: Block,
) -> list:
    """Return each fit's training and holdout row counts, summed losses and update for one block.

    The update is the summed gradient for full-batch fits, or the Adam state weighted by row count for mini-batch
    fits. Fits with a learning rate multiplier of 0 are only evaluated.
    """
    sums = []
    minibatch_work = [
        (fit, *rest, lr_scale)
        for fit, *rest, lr_scale in work
        if lr_scale and fit.learner.batch_rows
    ]
    groups = (
        batched(group, NETWORKS_PER_STACK)
        for _, group in groupby(minibatch_work, lambda item: item[0].learner)
    )
    new_states = (
        state
        for stacks in groups
        for stack in stacks
        for state in _train_stacked_minibatches(stack, epoch, seed, block)
    )
    for (learner, held_out), network, state, lr_scale in work:
        is_holdout = _holdout_mask(held_out, block)
        x, y = block["features"][~is_holdout], block["label"][~is_holdout]
        if lr_scale and not learner.batch_rows:
            loss, update = network.loss_and_gradient(x, y, learner.penalty)
        else:
            loss = network.losses(x, y).sum()
            update = [
                len(x) * part for part in (next(new_states) if lr_scale else state)
            ]
        holdout_loss = network.losses(
            block["features"][is_holdout], block["label"][is_holdout]
        ).sum()
        sums.append(((len(x), int(is_holdout.sum())), (loss, holdout_loss), update))
    return sums


def _holdout_mask(held_out: int, block: Block) -> np.ndarray:
    return (block["fold"] == held_out) | (block["fold"] == VALIDATION_FOLD)


def _train_stacked_minibatches(
    work: Sequence[tuple[FitSpec, Network, Adam, float]],
    epoch: int,
    seed: int,
    block: Block,
) -> list[Adam]:
    """Train one learner's fits on a block's mini-batches and return their optimiser states.

    Updates are vectorised across fits while all have full mini-batches. Each fit then processes its remaining rows
    separately.
    """
    fits, networks, states, lr_scales = zip(*work)
    learner = fits[0].learner
    train_indices = (
        np.flatnonzero(~_holdout_mask(fit.held_out, block)) for fit in fits
    )
    orders = [
        indices[np.random.default_rng([seed, epoch]).permutation(len(indices))]
        for indices in train_indices
    ]

    def run_minibatches(
        network: Network, state: Adam, lr_scale: np.ndarray | float, order: np.ndarray
    ) -> Adam:
        for start in range(0, order.shape[-1], learner.batch_rows):
            batch = order[..., start : start + learner.batch_rows]
            x = block["features"][batch]
            y = block["label"][batch]
            gradient = replace(network, parameters=state.parameters).gradient(
                x, y, learner.penalty
            )
            state = state.step(gradient / batch.shape[-1], learner.rate * lr_scale)
        return state

    stacked_rows = (
        min(map(len, orders)) // learner.batch_rows * learner.batch_rows
        if len(work) > 1
        else 0
    )
    if stacked_rows:
        centre, scale = (
            np.array(part)[:, None]
            for part in zip(*((net.centre, net.scale) for net in networks))
        )
        stack = replace(networks[0], centre=centre, scale=scale)
        state = Adam(*(np.vstack(np.broadcast_arrays(*part)) for part in zip(*states)))
        state = run_minibatches(
            stack,
            state,
            np.vstack(lr_scales),
            np.array([order[:stacked_rows] for order in orders]),
        )
        states = [Adam(*arrays, steps.item()) for *arrays, steps in zip(*state)]
    return list(
        map(
            run_minibatches,
            networks,
            states,
            lr_scales,
            (order[stacked_rows:] for order in orders),
        )
    )
