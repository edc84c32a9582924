"""Vectorized, score-ordered BPE merging for batches of short texts.

Each text has one merge candidate per adjacent symbol pair, and the candidates of all texts share one flat array. In
each iteration, every text merges its highest-scoring pair (leftmost on ties) and adds the two resulting pairs as
candidates. An iteration scans all candidates of every unfinished text, so a heap is more efficient for long texts.
"""

import sys
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa

from tallyforge.llm.arrays import lengths_to_offsets, concat_ranges
from tallyforge.operators.batches import to_list_array

# A candidate packs the pair's rank above this many position bits, so the smallest candidate is the next merge.
POSITION_BITS = 32
NO_PIECE = 1 << 62
NO_SYMBOL = -1


class PiecePairs:
    """Lookup table of symbol pairs that merge into a piece. Pieces use their ids; other characters get higher ids."""

    def __init__(
        self,
        ids: Mapping[str, int],
        ranks: Mapping[str, int],
        byte_ids: Mapping[int, int],
    ):
        self.n_ids = max(ids.values(), default=0) + 1
        self.byte_ids = np.array([byte_ids[byte] for byte in range(256)])
        extra_chars = sorted(set("".join(ids)) - ids.keys())
        symbol_ids = {
            **ids,
            **{
                char: symbol_id
                for symbol_id, char in enumerate(extra_chars, self.n_ids)
            },
        }
        self.foreign = self.n_ids + len(extra_chars)
        self.of_code_point = np.full(sys.maxunicode + 1, self.foreign, np.int32)
        chars = [symbol for symbol in symbol_ids if len(symbol) == 1]
        self.of_code_point[list(map(ord, chars))] = list(map(symbol_ids.get, chars))
        pairs = [
            (
                self._key(symbol_ids[left], symbol_ids[right]),
                rank << POSITION_BITS,
                ids[piece],
            )
            for piece, rank in ranks.items()
            for split in range(1, len(piece))
            if (left := piece[:split]) in symbol_ids
            and (right := piece[split:]) in symbol_ids
        ]
        sentinel = self._key(self.foreign, self.foreign), NO_PIECE, NO_SYMBOL
        self.keys, self.entries, self.pieces = np.array(
            [*sorted(pairs), sentinel]
        ).T.copy()

    def encode(self, texts: Sequence[str]) -> pa.ListArray:
        """Return the token ids of each text, using byte fallback for characters not covered by a piece."""
        joined = " ".join([*texts, ""])
        offsets = lengths_to_offsets(np.fromiter(map(len, texts), np.int64) + 1)
        symbols = self.of_code_point[
            np.frombuffer(joined.encode("utf-32-le"), "<u4")
        ].astype(np.int64)
        separators = offsets[1:] - 1
        symbols[separators] = self.foreign
        self._merge(symbols, offsets[:-1], np.diff(offsets))
        symbols[separators] = NO_SYMBOL

        data = np.frombuffer(joined.encode(), np.uint8)
        is_char_start = data >> 6 != 2
        char_index = is_char_start.cumsum() - 1
        needs_fallback = symbols[char_index] >= self.n_ids
        emits_token = needs_fallback | is_char_start & (
            symbols[char_index] != NO_SYMBOL
        )
        ids = np.where(needs_fallback, self.byte_ids[data], symbols[char_index])[
            emits_token
        ]
        return to_list_array(
            ids.astype(np.int32),
            np.diff(np.searchsorted(char_index[emits_token], offsets)),
        )

    def _merge(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Merge in place, storing each piece at its first character. Every text must end with `self.foreign`."""
        changed = np.arange(len(symbols))
        prev_pos = np.roll(changed, 1)
        next_pos = np.roll(changed, -1)
        candidates, merged_ids = np.empty((2, len(symbols)), np.int64)
        while len(starts):
            keys = self._key(symbols[changed], symbols[next_pos[changed]])
            pair_indices = np.searchsorted(self.keys, keys)
            pair_indices[self.keys[pair_indices] != keys] = -1
            candidates[changed], merged_ids[changed] = (
                self.entries[pair_indices] | changed,
                self.pieces[pair_indices],
            )

            best = np.minimum.reduceat(
                candidates[concat_ranges(starts, lengths)],
                lengths_to_offsets(lengths)[:-1],
            )
            is_active = best < NO_PIECE
            starts = starts[is_active]
            lengths = lengths[is_active]
            left = best[is_active] % (1 << POSITION_BITS)
            right = next_pos[left]
            symbols[left], symbols[right], candidates[right] = (
                merged_ids[left],
                NO_SYMBOL,
                NO_PIECE,
            )
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            changed = np.concatenate([prev_pos[left], left])

    def _key(self, left, right):
        return left * (self.foreign + 1) + right
