"""Text segmentation by winnowing (Schleimer et al., 2003), which gives identical windows the same anchor.

A window is any fixed-length byte range. Its anchor (minimizer) is the n-gram in it with the smallest hash, taking the
leftmost on ties, so it depends only on the window's contents. A segment is a run of consecutive windows with
the same anchor. Every window of a text belongs to exactly one segment.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from tallyforge.llm.arrays import (
    build_binary_array,
    flatten_binary_array,
    lengths_to_offsets,
    concat_ranges,
    runs,
)
from tallyforge.llm.rows import split_batches

# Hash texts in chunks of at most this many windows so that each chunk fits in the CPU cache.
CHUNK_SIZE = 1 << 15
POSITION_MASK = np.uint64((1 << 20) - 1)
HASH_BASE = 0x9E3779B97F4A7C15


def segment_texts(
    texts_df: DataFrame, window_size: int, gram_size: int, with_bytes: bool
) -> DataFrame:
    """Split the binary column `data` into one row per segment, passing the other columns through.

    A segment spans `length` bytes from `start`, with its `anchor` at offset `lead`. Periodic text produces consecutive
    identical segments. These are collapsed into the first, whose `stop` then extends past its own bytes.
    """
    passthrough_schema = texts_df.drop("data").schema
    schema = f"{passthrough_schema.toDDL()}, start bigint, stop bigint, length bigint, lead bigint, anchor bigint"
    passthrough_cols = passthrough_schema.names

    def segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        winnower = Winnower(window_size, gram_size)
        for batch in split_batches(batches, "data", 1 << 18 if with_bytes else 1 << 20):
            data, offsets = flatten_binary_array(batch["data"])
            start, stop, length, lead, anchor = winnower.cut(data, offsets)
            row_idx = np.searchsorted(offsets, start, "right") - 1
            columns = {name: batch[name].take(row_idx) for name in passthrough_cols}
            columns |= {
                "start": start - offsets[row_idx],
                "stop": stop - offsets[row_idx],
            }
            columns |= {"length": length, "lead": lead, "anchor": anchor}
            if with_bytes:
                columns["data"] = build_binary_array(
                    data[concat_ranges(start, length)], lengths_to_offsets(length)
                ).cast(pa.binary())
            yield pa.record_batch(columns)

    return texts_df.mapInArrow(segment_batches, schema + ", data binary" * with_bytes)


class Winnower:
    """Segments texts that are concatenated in a single byte array."""

    def __init__(self, window_size: int, gram_size: int):
        self.window, self.gram = window_size, gram_size
        max_length = 2 * CHUNK_SIZE + window_size
        self.positions = np.arange(max_length, dtype=np.uint64)
        self.powers = np.full(max_length, HASH_BASE, np.uint64).cumprod()
        self.inverse_powers = (
            np.full(max_length, pow(HASH_BASE, -1, 1 << 64), np.uint64).cumprod()
            * HASH_BASE
        )

    def cut(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the start, stop, length, lead and anchor of every segment. Each text is segmented independently."""
        n_windows = np.maximum(np.diff(offsets) - self.window + 1, 0)
        n_chunks = -(-n_windows // CHUNK_SIZE)
        chunk_starts = offsets[:-1].repeat(n_chunks) + CHUNK_SIZE * concat_ranges(
            np.zeros_like(n_chunks), n_chunks
        )
        chunk_stops = np.minimum(
            chunk_starts + CHUNK_SIZE, (offsets[:-1] + n_windows).repeat(n_chunks)
        )
        segments = [np.zeros((5, 0), np.int64)]
        for group in runs(chunk_starts // CHUNK_SIZE):
            low = chunk_starts[group][0]
            high = chunk_stops[group][-1] + self.window - 1
            segments.append(
                self._cut_stretches(
                    data[low:high], chunk_starts[group] - low, chunk_stops[group] - low
                )
            )
            segments[-1][:2] += low
        return np.hstack(segments)

    def _cut_stretches(
        self, data: np.ndarray, chunk_starts: np.ndarray, chunk_stops: np.ndarray
    ) -> np.ndarray:
        hashes = self._gram_hashes(data)
        hashes_with_pos = hashes & ~POSITION_MASK | self.positions[: len(hashes)]
        minimizers = _sliding_minimum(hashes_with_pos, self.window - self.gram + 1)
        is_boundary = np.ones(len(minimizers) + 1, bool)
        is_boundary[1:-1] = minimizers[1:] != minimizers[:-1]
        is_boundary[chunk_starts] = is_boundary[chunk_stops] = True
        boundaries = np.flatnonzero(is_boundary)
        is_inside_text = (
            boundaries[:-1]
            < chunk_stops[np.searchsorted(chunk_starts, boundaries[:-1], "right") - 1]
        )
        start = boundaries[:-1][is_inside_text]
        n_windows = np.diff(boundaries)[is_inside_text]
        anchor_pos = (minimizers[start] & POSITION_MASK).astype(np.int64)
        anchor = hashes[anchor_pos].view(np.int64)
        length = n_windows + self.window - 1

        chunk_ids = np.searchsorted(chunk_starts, start, "right")
        duplicate_idx = 1 + np.flatnonzero(
            (np.diff(anchor) == 0)
            & (np.diff(n_windows) == 0)
            & (np.diff(chunk_ids) == 0)
        )
        windows = sliding_window_view(data, self.window)
        for window_idx in (start, start + n_windows - 1):
            duplicate_idx = duplicate_idx[
                (
                    windows[window_idx[duplicate_idx]]
                    == windows[window_idx[duplicate_idx - 1]]
                ).all(axis=1)
            ]
        keep_idx = np.delete(np.arange(len(start)), duplicate_idx)
        stop = np.maximum.reduceat(start + length, keep_idx)
        return np.stack(
            [
                start[keep_idx],
                stop,
                length[keep_idx],
                (anchor_pos - start)[keep_idx],
                anchor[keep_idx],
            ]
        )

    def _gram_hashes(self, data: np.ndarray) -> np.ndarray:
        prefix_sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(data * self.powers[: len(data)], out=prefix_sums[1:])
        return (
            prefix_sums[self.gram :] - prefix_sums[: -self.gram]
        ) * self.inverse_powers[: len(prefix_sums) - self.gram]


def _sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = np.minimum(values[:-step], values[step:])
        current_size = current_size + step
    return values
