"""Word n-gram extraction over a chunk of texts, with Rabin-Karp fingerprints (Karp and Rabin, 1987)."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tallyforge.llm.arrays import (
    build_binary_array,
    flatten_binary_array,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
)
from tallyforge.operators.batches import to_list_array

# N-grams never span a character in BREAKS. Characters in SPACES only separate words.
BREAKS = b".,;:!?\n\v\f\r"
SPACES = b" \t"

# The base of the polynomial hash is odd, so it is invertible modulo 2**64.
HASH_BASE = 0x9E3779B97F4A7C15

PHRASE_COLUMNS = ["fingerprint", "cohort", "phrase", "n_words", "frequency"]


class NGrams:
    """All n-grams of 1 to `max_words` words in a table of `cohort` and `data`. Each text must end in one of `BREAKS`.

    An occurrence is stored as the position of its first word and its length. Occurrences are sorted by fingerprint,
    and those with equal fingerprints form a run. A run index therefore identifies its occurrences, and is stable
    across reads of the same chunk.
    """

    def __init__(self, chunk: pa.Table, max_words: int, bits: int = 64):
        data, offsets = flatten_binary_array(chunk["data"].combine_chunks())
        lowercased = data.tobytes().lower()
        class_table = bytes(
            2 if byte in BREAKS else byte in SPACES for byte in range(256)
        )
        byte_classes = np.frombuffer(lowercased.translate(class_table), np.uint8)
        starts, stops = (
            np.flatnonzero(np.diff(byte_classes == 0, prepend=False)).reshape(-1, 2).T
        )
        words = build_binary_array(
            lowercased.translate(None, BREAKS + SPACES),
            lengths_to_offsets(stops - starts),
        ).dictionary_encode()
        cohorts = chunk["cohort"].combine_chunks().dictionary_encode()
        self.vocabulary = words.dictionary
        self.words = words.indices.to_numpy()
        self.cohort_names = cohorts.dictionary
        self.cohorts = cohorts.indices.to_numpy().repeat(
            np.diff(np.searchsorted(starts, offsets))
        )

        segment_ends = np.searchsorted(starts, np.flatnonzero(byte_classes == 2))
        remaining_words = segment_ends.repeat(
            np.diff(segment_ends, prepend=0)
        ) - np.arange(len(starts))
        prefix_hashes = np.zeros(len(starts) + 1, np.uint64)
        np.cumsum(
            _hash_values(self.vocabulary)[self.words] * _powers(HASH_BASE, len(starts)),
            out=prefix_hashes[1:],
        )
        inverse_powers = _powers(pow(HASH_BASE, -1, 1 << 64), len(starts))
        seeds = _hash_values(self.cohort_names)[self.cohorts]
        positions_by_length = {
            n: np.flatnonzero(remaining_words >= n).astype(np.int32)
            for n in range(1, max_words + 1)
        }
        hashes = [
            mix64(
                (prefix_hashes[pos + n] - prefix_hashes[pos]) * inverse_powers[pos]
                + seeds[pos]
            )
            for n, pos in positions_by_length.items()
        ]
        fingerprints = np.concatenate(hashes) >> 64 - bits << 64 - bits

        self.order = fingerprints.argsort()
        self.places = np.concatenate(list(positions_by_length.values()))
        self.lengths = np.arange(1, max_words + 1, dtype=np.uint8).repeat(
            list(map(len, hashes))
        )
        fingerprints = fingerprints[self.order]
        self.firsts = run_starts(fingerprints)
        self.fingerprints, self.counts = fingerprints[self.firsts], np.diff(
            self.firsts, append=len(fingerprints)
        )

    def word_counts(self) -> pa.Table:
        """Return the word count of each cohort, represented as the frequency of the empty phrase."""
        totals = np.bincount(self.cohorts, minlength=len(self.cohort_names))
        zeros = np.zeros(len(totals), np.int32)
        columns = [
            _hash_values(self.cohort_names),
            self.cohort_names,
            self._spelled(zeros, zeros),
            zeros,
            totals,
        ]
        return pa.table(columns, PHRASE_COLUMNS)

    def phrases(self, run_idx: np.ndarray) -> pa.Table:
        """Return the `PHRASE_COLUMNS` for the n-grams in the given runs.

        Each occurrence is compared word by word with the first in its run. A mismatch is a hash collision and gets
        its own row.
        """
        counts = self.counts[run_idx]
        occurrences = self.order[concat_ranges(self.firsts[run_idx], counts)]
        positions = self.places[occurrences]
        lengths = self.lengths[occurrences]
        first_idx = lengths_to_offsets(counts)[:-1].repeat(counts)
        matches_first = (lengths == lengths[first_idx]) & (
            self.cohorts[positions] == self.cohorts[positions[first_idx]]
        )
        for offset in range(lengths.max(initial=0)):
            word_ids = self.words[positions + np.minimum(offset, lengths - 1)]
            matches_first &= word_ids == word_ids[first_idx]
        frequency = np.bincount(
            np.where(matches_first, first_idx, np.arange(len(positions)))
        )
        output_idx = np.flatnonzero(frequency)
        positions = positions[output_idx]
        lengths = lengths[output_idx].astype(np.int32)
        text_columns = self.cohort_names.take(self.cohorts[positions]), self._spelled(
            positions, lengths
        )
        fingerprints = self.fingerprints[run_idx].repeat(counts)[output_idx]
        return pa.table(
            [fingerprints, *text_columns, lengths, frequency[output_idx]],
            PHRASE_COLUMNS,
        )

    def _spelled(self, positions: np.ndarray, lengths: np.ndarray) -> pa.Array:
        words = self.vocabulary.take(
            self.words[concat_ranges(positions, lengths)]
        ).cast(pa.binary())
        return pc.binary_join(to_list_array(words, lengths), b" ")


def _hash_values(values: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, values.to_numpy(zero_copy_only=False)), np.uint64
    )


def _powers(base: int, count: int) -> np.ndarray:
    return np.full(count, base, np.uint64).cumprod()
