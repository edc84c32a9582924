"""Per-group counts, means and scatter matrices, computed in a single scan.

These are sufficient statistics for least squares, ridge regression and the Gaussian classifiers. Moments of
different groups can be merged, so one scan covers every cross-validation fold.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from tallyforge.functions.literals import array
from tallyforge.models.blocks import Block, aggregate_blocks
from tallyforge.runtime import SizeLimitExceededError

MAX_GROUPS = 10_000
# Variation this small relative to a column's norm is floating-point noise, so the column is treated as constant.
CONSTANT_TOLERANCE = 1e-12


@dataclass(frozen=True)
class Moments:
    """A summary of `n` rows, stored as the triangular factor R of the QR decomposition of [1, X].

    R'R is the Gram matrix, but working with R directly preserves twice as many significant digits.
    """

    n: int
    factor: np.ndarray

    @staticmethod
    def merge(parts: Iterable["Moments"]) -> "Moments | None":
        """Merge partial moments into one summary, or return None if `parts` is empty."""
        parts = list(parts)
        if not parts:
            return None
        return Moments(
            sum(part.n for part in parts),
            _qr_r_factor(np.vstack([part.factor for part in parts])),
        )

    @property
    def mean(self) -> np.ndarray:
        """The mean of each column."""
        return self.factor[0, 1:] / self.factor[0, 0]

    @property
    def centred(self) -> np.ndarray:
        """A square matrix with the same Gram matrix as the centred rows. Constant columns are exactly 0."""
        centred = self.factor[1:, 1:]
        is_varying = np.linalg.norm(
            centred, axis=0
        ) > CONSTANT_TOLERANCE * np.linalg.norm(self.factor[:, 1:], axis=0)
        return centred * is_varying

    @property
    def variance(self) -> np.ndarray:
        """The population variance of each column."""
        return (self.centred**2).sum(axis=0) / self.n

    @property
    def scale(self) -> np.ndarray:
        """The population standard deviation of each column, or 1 for constant columns."""
        return np.sqrt(np.where(self.variance > 0, self.variance, 1.0))

    def mean_square(self, weights: np.ndarray, intercept: float = 0.0) -> float:
        """Return the mean of `(intercept + weights @ row) ** 2` over all rows."""
        return float(((self.factor @ np.r_[intercept, weights]) ** 2).sum() / self.n)


def grouped_moments(
    df: DataFrame, vector_expr: str, group_by: Sequence[str] = ()
) -> dict[tuple[int, ...], Moments]:
    """Compute the moments of an array expression, grouped by a few non-null integer expressions."""

    def summarise(block: Block) -> dict:
        keys, group_indices = np.unique(block["group"], axis=0, return_inverse=True)
        design = np.c_[np.ones(len(group_indices)), block["vector"]]
        grouped_rows = (design[group_indices == i] for i in range(len(keys)))
        return {
            tuple(key[1:].tolist()): (len(x), _qr_r_factor(x))
            for key, x in zip(keys, grouped_rows)
        }

    def combine(left: dict, right: dict) -> dict:
        merged = left | right
        if len(merged) > MAX_GROUPS:
            raise SizeLimitExceededError(f"more than {MAX_GROUPS} groups of {group_by}")
        for key in left.keys() & right.keys():
            (left_count, left_factor), (right_count, right_factor) = (
                left[key],
                right[key],
            )
            merged[key] = left_count + right_count, _qr_r_factor(
                np.vstack([left_factor, right_factor])
            )
        return merged

    keyed_df = df.selectExpr(
        f"{array(['0L', *group_by])} AS `group`", f"{vector_expr} AS vector"
    )
    return {
        key: Moments(*summary)
        for key, summary in sorted(
            (aggregate_blocks(keyed_df, summarise, combine) or {}).items()
        )
    }


def _qr_r_factor(matrix: np.ndarray) -> np.ndarray:
    factor = np.linalg.qr(matrix, mode="r")
    return np.pad(factor, ((0, matrix.shape[1] - len(factor)), (0, 0)))
