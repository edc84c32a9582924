"""Suffix sorting by merge sort with logarithmic-time comparisons (Karp and Rabin, 1987).

Two suffixes are compared by binary searching their polynomial hashes for the longest common prefix (LCP), then
comparing the next byte. The final order is verified against the raw bytes, and the sort is retried with another base
if a hash collision corrupted it, so the result is always exact.
"""

from itertools import count

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

MODULUS = (1 << 31) - 1


def suffix_array(
    data: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    buckets: np.ndarray,
    modulus: int = MODULUS,
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes of `data` at `starts`, truncated to `lengths` bytes, within each bucket.

    `buckets` must be sorted. Returns the sort order and the LCP array: the length of the prefix each suffix shares
    with its predecessor, or -1 at the start of a bucket.
    """
    width = lengths.max(initial=0) + 1
    padded = np.append(data.astype(np.uint16) + 1, np.zeros(width, np.uint16))
    symbols = sliding_window_view(padded, width)[starts] * (
        np.arange(width) < lengths[:, None]
    )
    is_bucket_start = np.append(True, buckets[1:] != buckets[:-1])
    for attempt in count():
        base = int(np.random.default_rng(attempt).integers(2, modulus))
        order = _merge_sort(HashedSuffixes(symbols, base, modulus), buckets)
        previous = np.roll(order, 1)
        lcp = ((symbols[previous] != symbols[order]) | (symbols[order] == 0)).argmax(
            axis=1
        )
        if (is_bucket_start | (symbols[previous, lcp] <= symbols[order, lcp])).all():
            return order, np.where(is_bucket_start, -1, lcp)


class HashedSuffixes:
    """Suffixes stored as zero-padded rows of symbols, with a polynomial hash for every prefix."""

    def __init__(self, symbols: np.ndarray, base: int, modulus: int):
        self.width = symbols.shape[1]
        terms = symbols[:, :-1] * np.array(
            [pow(base, i, modulus) for i in range(self.width - 1)], np.uint64
        )
        hashes = np.zeros(symbols.shape, np.uint32)
        hashes[:, 1:] = np.remainder(
            terms.cumsum(axis=1, out=terms), modulus, out=terms
        )
        self.symbols = symbols.ravel()
        self.hashes = hashes.ravel()

    def precedes(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return whether each suffix in `a` sorts strictly before the corresponding suffix in `b`."""
        a = a * self.width
        b = b * self.width
        remaining = self.width
        while remaining > 1:
            half = remaining // 2
            step = half * (self.hashes[a + half] == self.hashes[b + half])
            a = a + step
            b = b + step
            remaining = remaining - half
        return self.symbols[a] < self.symbols[b]


def _merge_sort(suffixes: HashedSuffixes, buckets: np.ndarray) -> np.ndarray:
    """Run a bottom-up merge sort on all buckets at once, binary searching the left run for each right-run suffix."""
    order = np.arange(len(buckets))
    bucket_offsets = order - np.searchsorted(buckets, buckets)
    for run_size in (
        1 << level for level in range(int(bucket_offsets.max(initial=0)).bit_length())
    ):
        right_idx = np.flatnonzero(bucket_offsets & run_size)
        right_suffixes = order[right_idx]
        run_offsets = bucket_offsets[right_idx] % run_size
        insert_pos = right_idx - run_offsets - run_size
        remaining = run_size + 1
        while remaining > 1:
            half = remaining // 2
            insert_pos = insert_pos + half * ~suffixes.precedes(
                right_suffixes, order[insert_pos + half - 1]
            )
            remaining = remaining - half
        # Insert positions are non-decreasing unless hashes collide; the running maximum keeps `order` a permutation.
        is_target = np.zeros(len(order), bool)
        is_target[np.maximum.accumulate(insert_pos) + run_offsets] = True
        order[~is_target], order[is_target] = (
            np.delete(order, right_idx),
            right_suffixes,
        )
    return order
