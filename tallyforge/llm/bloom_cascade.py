"""Exact set membership using a Bloom filter cascade (Larisch et al., 2017).

Level 0 contains the listed keys. Level 1 contains level 0's false positives from a known universe, level 2 contains
level 1's false positives among the listed keys, and so on until none remain. A key in the universe is listed if and
only if the first level that rejects it is odd. The cascade uses about log2(universe / listed) bits per listed key.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyforge.llm.arrays import mix64
from tallyforge.runtime import concurrently, materialize, materialize_with_total, sql

MAX_LEVELS = 64

# False positive rate for levels after the first. A rate of 1/2 would minimize size but require more levels.
LATER_ERROR_RATE = 1 / 16

# One Bloom filter: (number of probes per key, bit array).
Level = tuple[int, np.ndarray]


def hash_key(key: str) -> str:
    """Build a SQL expression for the two 64-bit hashes that identify a string key in the Bloom filters."""
    return f"named_struct('first', xxhash64(1, {key}), 'second', xxhash64(2, {key}))"


def build_cascades(
    key_lists: Sequence[DataFrame], universe: DataFrame
) -> list[list[Level]]:
    """Build a cascade for each key list, with no levels for an empty list. All inputs need a string `key` column.

    The universe may contain duplicates and listed keys. It is scanned twice regardless of the number of lists and is
    never shuffled in full: only keys that match the first level of at least one cascade are shuffled.
    """
    run_all = partial(concurrently, universe.sparkSession)
    (n_universe,), *materialized = run_all(
        universe.selectExpr("approx_count_distinct(key)").first,
        *(
            partial(
                materialize_with_total, _with_hashes(key_list.select("key").distinct())
            )
            for key_list in key_lists
        ),
    )
    non_empty = [(keys, n) for keys, n in materialized if n]
    first_levels = run_all(
        *(
            partial(_build_level, keys, n, n / max(n_universe, 2 * n), 0)
            for keys, n in non_empty
        )
    )
    positives = materialize(
        _filter_by_levels(_with_hashes(universe), first_levels, 0).distinct()
    )
    cascades = iter(
        run_all(
            *(
                partial(_complete_cascade, first, keys, positives)
                for first, (keys, _) in zip(first_levels, non_empty)
            )
        )
    )
    return [next(cascades) if n else [] for _, n in materialized]


def _complete_cascade(
    first: Level, included: DataFrame, positives: DataFrame
) -> list[Level]:
    """Build the cascade for `included` from its `first` level. `positives` must contain all of that level's matches."""
    levels = [first]
    false_positives, n_errors = materialize_with_total(
        _filter_by_levels(positives, levels, 0).join(included, "key", "left_anti")
    )
    while n_errors:
        depth = len(levels)
        if depth == MAX_LEVELS:
            raise RuntimeError(
                "a listed key and an unlisted one have the same 128-bit hash"
            )
        levels.append(_build_level(false_positives, n_errors, LATER_ERROR_RATE, depth))
        included, (false_positives, n_errors) = false_positives, materialize_with_total(
            _filter_by_levels(included, levels[-1:], depth)
        )
    return levels


def is_listed(levels: Sequence[Level], hashes: pa.StructArray) -> np.ndarray:
    """Test each hashed key for membership. The result is exact for listed keys and keys in the universe."""
    is_member = np.zeros(len(hashes), bool)
    candidates = np.arange(len(hashes))
    for depth, level in enumerate(levels):
        candidates = candidates[_probe_level(level, depth, hashes.take(candidates))]
        is_member[candidates] = depth % 2 == 0
    return is_member


def _with_hashes(keys: DataFrame) -> DataFrame:
    return keys.selectExpr("key", f"{hash_key('key')} AS hashes")


def _bit_positions(
    hashes: pa.StructArray, depth: int, probe: int, n_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's word index and bit mask for the given level and probe."""
    first, second = (field.to_numpy().view(np.uint64) for field in hashes.flatten())
    bit_indices = mix64(first + mix64(second + (depth << 8 | probe))) % (64 * n_words)
    return (bit_indices >> 6).astype(np.int64), np.uint64(1) << (bit_indices & 63)


def _probe_level(level: Level, depth: int, hashes: pa.StructArray) -> np.ndarray:
    """Return the indices of keys that match a level, including false positives."""
    n_probes, words = level
    matches = np.arange(len(hashes))
    for probe in range(n_probes):
        word_indices, bit_masks = _bit_positions(
            hashes.take(matches), depth, probe, len(words)
        )
        matches = matches[words[word_indices] & bit_masks != 0]
    return matches


def _filter_by_levels(
    keys: DataFrame, levels: Sequence[Level], depth: int
) -> DataFrame:
    """Keep keys that match any of the given levels, all of which are at the same depth."""
    broadcast_levels = keys.sparkSession.sparkContext.broadcast(levels)

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            mask = np.zeros(batch.num_rows, bool)
            for level in broadcast_levels.value:
                mask[_probe_level(level, depth, batch["hashes"])] = True
            yield batch.filter(mask)

    return keys.mapInArrow(filter_batches, keys.schema)


def _build_level(keys: DataFrame, n_keys: int, error_rate: float, depth: int) -> Level:
    n_probes = math.ceil(-math.log2(error_rate))
    n_words = math.ceil(n_keys * n_probes / math.log(2) / 64)

    def set_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = np.zeros(n_words, np.uint64)
        for batch in batches:
            for probe in range(n_probes):
                np.bitwise_or.at(
                    words, *_bit_positions(batch["hashes"], depth, probe, n_words)
                )
        nonzero_indices = np.flatnonzero(words)
        yield pa.record_batch(
            {"word": nonzero_indices, "bits": words[nonzero_indices].view(np.int64)}
        )

    partial_filters = keys.select("hashes").mapInArrow(
        set_bits, "word bigint, bits bigint"
    )
    merged = sql(
        "SELECT word, bit_or(bits) AS bits FROM parts GROUP BY word",
        parts=partial_filters,
    ).toArrow()
    words = np.zeros(n_words, np.uint64)
    words[merged["word"].to_numpy()] = merged["bits"].to_numpy().view(np.uint64)
    return n_probes, words
