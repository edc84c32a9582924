"""Labelled training data, prepared once and reused across fits."""

import threading
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from tallyforge.models.blocks import BLOCK_ROWS, Block, Blocks
from tallyforge.models.moments import Moments, grouped_moments
from tallyforge.operators.batches import to_numpy
from tallyforge.operators.sampling import fixed_size_sample

NO_FOLD = -1
SAMPLE_ROWS = 2048


class FitSpec(NamedTuple):
    """The learner configuration and held-out fold for a single fit."""

    learner: object
    held_out: int = NO_FOLD


class TrainingSet:
    """Training rows with a unique `id`, a `features` array of `width` finite values, a `label` and a zero-based `fold`.

    Summary statistics are computed lazily, cached and shared between trainers. Each requires a scan, so
    the rows should be read directly from a stored table or a checkpoint.
    """

    def __init__(self, rows: DataFrame, width: int, folds: int = 1, seed: int = 0):
        fold_expr = "fold" if folds > 1 else "0 AS fold"
        self.rows = rows.selectExpr("id", "features", "label", fold_expr)
        self.spark = rows.sparkSession
        self.width = width
        self.folds = folds
        self.seed = seed
        self._summaries: dict[str, object] = {}
        self._locks = {
            name: threading.Lock()
            for name in ("size", "features", "classes", "labels", "sample")
        }

    @property
    def size(self) -> int:
        """The number of rows."""
        return self._once("size", self.rows.count)

    def blocks(self, effort: float = 1, rows: int = BLOCK_ROWS) -> Blocks:
        """Pack the rows into cached blocks. Use the result as a context manager."""
        return Blocks.pack(self.rows, "id", self.size, self.width, effort, rows)

    def feature_moments(self, held_out: int = NO_FOLD) -> Moments | None:
        """Return the feature moments, excluding the held-out fold."""
        by_fold = self._once(
            "features", lambda: grouped_moments(self.rows, "features", ["fold"])
        )
        return Moments.merge(
            moments for (fold,), moments in by_fold.items() if fold != held_out
        )

    def class_moments(self, held_out: int = NO_FOLD) -> dict[int, Moments]:
        """Return the feature moments per class in ascending label order, excluding the held-out fold."""
        by_label_and_fold = self._once(
            "classes", lambda: grouped_moments(self.rows, "features", ["label", "fold"])
        )
        by_label: dict[int, list[Moments]] = {}
        for (label, fold), moments in by_label_and_fold.items():
            if fold != held_out:
                by_label.setdefault(label, []).append(moments)
        return {
            label: Moments.merge(fold_moments)
            for label, fold_moments in by_label.items()
        }

    def label_mean(self, held_out: int = NO_FOLD) -> float:
        """Return the mean label excluding the held-out fold, or 0 if no rows remain."""
        by_fold = self._once(
            "labels", lambda: grouped_moments(self.rows, "array(label)", ["fold"])
        )
        merged = Moments.merge(
            moments for (fold,), moments in by_fold.items() if fold != held_out
        )
        return merged.mean[0] if merged else 0.0

    def sample(self, held_out: int = NO_FOLD) -> np.ndarray:
        """Return a bounded random sample of features for choosing kernel landmarks, excluding the held-out fold."""

        def collect_sample() -> Block:
            table = (
                fixed_size_sample(self.rows, "id", SAMPLE_ROWS, self.seed)
                .select("features", "fold")
                .toArrow()
            )
            return {name: to_numpy(table[name]) for name in table.column_names}

        sampled = self._once("sample", collect_sample)
        return sampled["features"].reshape(-1, self.width)[sampled["fold"] != held_out]

    def fingerprint(self) -> str:
        """Return a short hash of the rows and seed, for use as a checkpoint key for resumable work."""
        return self.rows.selectExpr(
            f"hex(xxhash64({self.seed}, bit_xor(xxhash64(*))))"
        ).first()[0]

    def _once(self, key: str, compute: Callable):
        with self._locks[key]:
            if key not in self._summaries:
                self._summaries[key] = compute()
            return self._summaries[key]
