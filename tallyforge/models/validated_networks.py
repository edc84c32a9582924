"""Resumable cross-validated network training that checkpoints the best epoch of each fit."""

import hashlib
import json
from collections.abc import Sequence
from dataclasses import replace
from itertools import batched
from statistics import median_high
from typing import NamedTuple

from pyspark.sql import DataFrame

from tallyforge.models.networks import (
    EpochLoss,
    Network,
    NetworkLearner,
    train_networks,
)
from tallyforge.models.stages import Panel, from_state, to_state
from tallyforge.models.training import NO_FOLD, FitSpec, TrainingSet
from tallyforge.runtime import create_local_df
from tallyforge.sources import files
from tallyforge.sources.outputs import Outputs

FIT_SCHEMA = """
    held_out int, best_epoch int, network string,
    losses array<struct<epoch: int, train_loss: double, val_loss: double>>"""


class BestCheckpoint(NamedTuple):
    """A snapshot of a network after its best epoch."""

    epoch: int
    network: Network


def fit_validated_networks(
    data: TrainingSet,
    test: DataFrame,
    learner: NetworkLearner,
    out: Outputs,
    name: str,
    parallelism: int = 2,
) -> Panel:
    """Fit one network per held-out fold, then a final network on all rows.

    Each fold keeps the network from its best validation epoch. The final fit has no validation set, so it trains for
    the median of the folds' best epochs; its loss on `test` is recorded for monitoring only. Each fit is checkpointed
    with its per-epoch losses under a fingerprint of the data and hyperparameters, and existing checkpoints are reused.
    `parallelism` folds are trained together: higher values need fewer scans, lower values lose less if interrupted.
    """
    checkpoint_dir = f"{name}/{data.fingerprint()}-{hashlib.sha256(repr(learner).encode()).hexdigest()[:8]}"
    saved = files.read_complete_tables(
        data.spark, f"{out.path(checkpoint_dir)}/*", FIT_SCHEMA
    ).collect()
    checkpoints = {
        fit.held_out: BestCheckpoint(
            fit.best_epoch, from_state(json.loads(fit.network))
        )
        for fit in saved
    }
    fold_ids = [*range(data.folds), NO_FOLD]

    def train_and_save(
        folds: Sequence[int], learner: NetworkLearner, eval_df: DataFrame | None = None
    ) -> None:
        histories = train_networks(
            data, [FitSpec(learner, held_out) for held_out in folds], eval_df
        )
        for held_out, history in zip(folds, histories):
            last_epoch = len(history) - 1
            losses = history.losses
            epoch = (
                last_epoch if held_out == NO_FOLD else best_epoch(losses) or last_epoch
            )
            checkpoints[held_out] = BestCheckpoint(epoch, history[epoch])
            row = (
                held_out,
                epoch,
                json.dumps(to_state(checkpoints[held_out].network)),
                list(map(tuple, losses)),
            )
            fit_name = "all_rows" if held_out == NO_FOLD else f"fold_{held_out}"
            out.store(
                f"{checkpoint_dir}/{fit_name}",
                create_local_df(data.spark, [row], FIT_SCHEMA),
            )

    for folds in batched(
        [fold for fold in range(data.folds) if fold not in checkpoints], parallelism
    ):
        train_and_save(folds, learner)
    if NO_FOLD not in checkpoints:
        final_learner = replace(
            learner, epochs=median_high(fit.epoch for fit in checkpoints.values())
        )
        train_and_save([NO_FOLD], final_learner, test)
    return Panel(fold_ids, [checkpoints[held_out].network for held_out in fold_ids])


def best_epoch(losses: Sequence[EpochLoss]) -> int | None:
    """Return the trained epoch with the lowest validation loss (earliest on ties), or None if none was validated."""
    val_losses = [
        (loss.held_out, loss.epoch)
        for loss in losses
        if loss.epoch and loss.held_out is not None
    ]
    return min(val_losses)[1] if val_losses else None
