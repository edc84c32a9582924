"""A count table backed by a minimal perfect hash (Limasset et al., 2017), used as one shard of a larger index.

Each level is a bit array. Keys that hash to a unique position set that bit, and colliding keys move to the next level.
A key's slot is its rank, the number of set bits before its own, so n keys map to exactly the slots 0 to n - 1 at about
3 bits per key. An unknown key may also map to a slot, and is rejected by the fingerprint stored there.
"""

from typing import NamedTuple, Self

import numpy as np

from tallyforge.llm.arrays import mix64

BITS_PER_KEY = 2
MAX_COUNT = np.iinfo(np.uint16).max

# Schema of a serialized `CountTable`, with one binary column per array.
SCHEMA = (
    "level_words binary, bits binary, ranks binary, fingerprints binary, counts binary"
)
DTYPES = (np.int64, np.uint64, np.uint32, np.uint64, np.uint16)


class CountTable(NamedTuple):
    """Counts, capped at `MAX_COUNT`, for 128-bit keys given as two uint64 halves. The low half is the fingerprint."""

    level_words: np.ndarray
    bits: np.ndarray
    ranks: np.ndarray
    fingerprints: np.ndarray
    counts: np.ndarray

    @classmethod
    def build(cls, high: np.ndarray, low: np.ndarray, counts: np.ndarray) -> Self:
        """Build a table from one or more keys, which must be distinct."""
        levels = []
        keys_by_level = []
        pending = np.arange(len(high))
        while len(pending):
            n_words = -(-BITS_PER_KEY * len(pending) // 64)
            positions = _bit_positions(
                high[pending], low[pending], len(levels), n_words
            )
            has_one_key = np.bincount(positions, minlength=64 * n_words) == 1
            is_collision_free = has_one_key[positions]
            levels.append(np.packbits(has_one_key, bitorder="little").view(np.uint64))
            keys_by_level.append(
                pending[is_collision_free][positions[is_collision_free].argsort()]
            )
            pending = pending[~is_collision_free]
        bits = np.concatenate(levels)
        slot_order = np.concatenate(keys_by_level)
        ranks = np.cumsum(np.bitwise_count(bits), dtype=np.uint32) - np.bitwise_count(
            bits
        )
        capped_counts = np.minimum(counts[slot_order], MAX_COUNT).astype(np.uint16)
        return cls(
            np.array([len(level) for level in levels], np.int64),
            bits,
            ranks,
            low[slot_order],
            capped_counts,
        )

    @classmethod
    def from_row(cls, row: dict) -> Self:
        """Return a zero-copy view of a row that matches `SCHEMA`."""
        return cls(
            *(
                np.frombuffer(row[name], dtype)
                for name, dtype in zip(cls._fields, DTYPES, strict=True)
            )
        )

    def to_row(self) -> dict[str, bytes]:
        """Serialize the table to a row that matches `SCHEMA`."""
        return {name: values.tobytes() for name, values in self._asdict().items()}

    def slots(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """Return each key's slot. Unknown keys get an arbitrary slot or -1."""
        slots = np.full(len(high), -1)
        pending = np.arange(len(high))
        level_offset = 0
        for level, n_words in enumerate(self.level_words.tolist()):
            positions = _bit_positions(high[pending], low[pending], level, n_words)
            word_idx = level_offset + (positions >> 6)
            mask = np.uint64(1) << (positions & 63).astype(np.uint64)
            is_set = self.bits[word_idx] & mask != 0
            slots[pending[is_set]] = (
                self.ranks[word_idx] + np.bitwise_count(self.bits[word_idx] & mask - 1)
            )[is_set]
            pending = pending[~is_set]
            level_offset = level_offset + n_words
        return slots

    def get(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """Return each key's count, or 0 for unknown keys."""
        slots = self.slots(high, low)
        return np.where(
            (slots >= 0) & (self.fingerprints[slots] == low), self.counts[slots], 0
        )


def _bit_positions(
    high: np.ndarray, low: np.ndarray, level: int, n_words: int
) -> np.ndarray:
    return (mix64(high + mix64(low + level)) % (64 * n_words)).astype(np.int64)
