"""Bitsets over a block's rows, for splitting tree nodes and computing their statistics 64 rows at a time.

Rows are first sorted by their features, so each node spans few 64-bit words and its empty words can be dropped.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np


class RowSets(NamedTuple):
    """Sparse row bitsets as parallel arrays of `node`, `word` index and `bits`. A node's entries are contiguous."""

    node: np.ndarray
    word: np.ndarray
    bits: np.ndarray

    def where(self, mask: np.ndarray) -> "RowSets":
        """Return the entries selected by `mask`."""
        indices = np.flatnonzero(mask)
        return RowSets(self.node[indices], self.word[indices], self.bits[indices])


@dataclass(frozen=True)
class RankedRows:
    """A bitmap index over a block's rows in sorted `order`, on each feature's dense rank among its distinct `values`.

    `digits` holds the bit slices of each feature's ranks, most significant first. For comparisons, ranks are also split
    into coarse and fine components, range-encoded in `floors`. `floor_numbers` maps each of the `cuts` to the three
    bitmaps that determine the rows above it, so a feature with n distinct values needs only about 2 * sqrt(n) bitmaps.
    """

    order: np.ndarray
    values: tuple[np.ndarray, ...]
    digits: list[np.ndarray]
    cuts: np.ndarray
    floor_numbers: np.ndarray
    floors: np.ndarray

    @classmethod
    def of(cls, x: np.ndarray) -> "RankedRows":
        """Index a non-empty matrix of finite features, sorting rows by the lowest-cardinality features first."""
        values, ranks = zip(*(np.unique(column, return_inverse=True) for column in x.T))
        order = np.lexsort(sorted(ranks, key=np.max, reverse=True))
        bit_slices = []
        cuts = []
        bitmap_ids = []
        bitmaps = []
        for feature, distinct in enumerate(values):
            rank = ranks[feature][order]
            base = math.isqrt(len(distinct))
            offset = sum(map(len, bitmaps))
            bit_slices.append(
                _pack_bits(
                    (rank >> np.arange((len(distinct) - 1).bit_length())[::-1, None])
                    % 2
                    > 0
                )
            )
            cuts.append(_split_keys(feature, np.r_[-np.inf, distinct]))
            coarse, fine = np.divmod(np.arange(len(distinct) + 1), base)
            bitmap_ids.append(
                offset + np.array([coarse + 1, coarse, coarse[-1] + 2 + fine])
            )
            bitmaps.append(
                _pack_bits(rank // base >= np.arange(coarse[-1] + 2)[:, None])
            )
            bitmaps.append(_pack_bits(rank % base >= np.arange(base)[:, None]))
        return cls(
            order,
            values,
            bit_slices,
            np.concatenate(cuts),
            np.hstack(bitmap_ids),
            np.vstack(bitmaps),
        )

    def words(self, mask: np.ndarray) -> np.ndarray:
        """Pack a row mask into a dense bitset in sorted row order."""
        return _pack_bits(mask[self.order])

    def roots(self, mask: np.ndarray, count: int) -> RowSets:
        """Create `count` root nodes, each containing the rows selected by `mask`."""
        bits = self.words(mask)
        return RowSets(
            np.arange(count).repeat(len(bits)),
            np.tile(np.arange(len(bits)), count),
            np.tile(bits, count),
        )

    def above(
        self, sets: RowSets, features: np.ndarray, thresholds: np.ndarray
    ) -> np.ndarray:
        """Return bitmasks of the rows that exceed their node's threshold on its split feature."""
        cut_indices = (
            self.cuts.searchsorted(_split_keys(features, thresholds), "right") - 1
        )
        offsets = self.floor_numbers[:, cut_indices] * self.floors.shape[1]
        coarse_gt, coarse_ge, fine_ge = (
            self.floors.ravel()[offset[sets.node] + sets.word] for offset in offsets
        )
        return sets.bits & (coarse_gt | coarse_ge & fine_ge)

    def split(
        self, sets: RowSets, features: np.ndarray, thresholds: np.ndarray
    ) -> RowSets:
        """Split the nodes that have a finite threshold and return their children, numbered in left/right pairs."""
        is_split = np.isfinite(thresholds)
        sets = sets if is_split.all() else sets.where(is_split[sets.node])
        left = (2 * is_split.cumsum() - 2)[sets.node]
        above = self.above(sets, features, thresholds)
        children = RowSets(
            *map(
                np.concatenate,
                ([left, left + 1], [sets.word] * 2, [sets.bits ^ above, above]),
            )
        )
        return children.where(children.bits > 0)

    def extremes(
        self, sets: RowSets, feature: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the node IDs and each node's minimum and maximum of a feature. All words must be non-empty."""
        values = self.values[feature]
        slices = self.digits[feature].take(sets.word, axis=1)
        starts = np.flatnonzero(np.diff(sets.node, prepend=-1))
        max_inverted, max_rank = (
            np.maximum.reduceat(_bit_sliced_max(s, sets.bits), starts)
            for s in (~slices, slices)
        )
        return (
            sets.node[starts],
            values[2 ** len(slices) - 1 - max_inverted],
            values[max_rank],
        )


def _pack_bits(mask: np.ndarray) -> np.ndarray:
    """Pack a boolean array into 64-bit words along its last axis, which indexes the rows."""
    packed = np.zeros((*mask.shape[:-1], 8 * math.ceil(mask.shape[-1] / 64)), np.uint8)
    packed[..., : math.ceil(mask.shape[-1] / 8)] = np.packbits(mask, axis=-1)
    return packed.view(np.uint64)


def _split_keys(features: np.ndarray | int, thresholds: np.ndarray) -> np.ndarray:
    """Encode splits as complex numbers, which sort by feature and then by threshold."""
    keys = np.empty(len(thresholds), complex)
    keys.real, keys.imag = features, thresholds
    return keys


def _bit_sliced_max(bit_slices: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Return the maximum value per word. Each slice narrows the candidates to rows with that bit set, if any."""
    maximum = np.zeros(len(candidates), np.min_scalar_type(2 ** len(bit_slices)))
    for position, bit_slice in enumerate(bit_slices, start=1):
        matches = candidates & bit_slice
        is_set = matches > 0
        maximum = 2 * maximum + is_set
        if position < len(bit_slices):
            candidates = matches | candidates * ~is_set
    return maximum
