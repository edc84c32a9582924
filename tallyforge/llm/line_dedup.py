"""Line-level deduplication across documents, using a sharded minimal perfect hash instead of a join on lines.

A single aggregation over 128-bit line hashes computes each line's document frequency. The distinct hashes are
partitioned into shards of bounded size, and one task per shard builds a perfect hash with a fingerprint and a count
per slot. Lines below the threshold need no slot, since a fingerprint mismatch already identifies them as rare.

Documents probe a broadcast copy of the shards and are never shuffled. Each pass broadcasts as many shards as fit a
measured size limit, about six million common lines. Larger indexes take multiple passes.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from tallyforge.llm import perfect_hash
from tallyforge.llm.arrays import lengths_to_offsets, runs
from tallyforge.llm.perfect_hash import CountTable
from tallyforge.llm.rows import (
    split_batches,
    unnest_columns,
    nest_columns,
    map_column,
    utf8,
)
from tallyforge.operators.batches import to_list_array
from tallyforge.runtime import (
    repartition_and_group,
    materialize,
    materialize_with_total,
)

LINES_PER_SHARD = 1 << 18
MAX_BROADCAST_BYTES = 64 << 20

CLEANED_SCHEMA = "kept binary, n_lines bigint, n_dropped bigint"


@dataclass(frozen=True)
class LineIndex:
    """Document frequencies of lines in at least `min_documents` documents: one row per shard, `n_bytes` in total."""

    shards: DataFrame
    n_shards: int
    n_bytes: int
    min_documents: int


def index_lines(
    df: DataFrame,
    text_col: str = "text",
    min_documents: int = 2,
    min_length: int = 1,
    lines_per_shard: int = LINES_PER_SHARD,
) -> LineIndex:
    """Build a document frequency index of the lines whose key has at least `min_length` code points.

    The key is the line with ASCII whitespace trimmed and ASCII letters lowercased. Each key counts once per row.
    """

    def hash_distinct_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "data"):
            keys = [
                key
                for data in batch["data"].to_pylist()
                for key in set(_line_keys(data))
            ]
            # A code point takes at most four bytes, so only short keys need to be decoded.
            keys = [
                k
                for k in keys
                if len(k) >= 4 * min_length
                or len(k.decode(errors="replace")) >= min_length
            ]
            yield pa.record_batch(
                [half.view(np.int64) for half in _hash_keys(keys)],
                names=["high", "low"],
            )

    hashes_df = df.selectExpr(f"{utf8(text_col)} AS data").mapInArrow(
        hash_distinct_keys, "high bigint, low bigint"
    )
    common_df, n_lines = materialize_with_total(
        hashes_df.groupBy("high", "low").count().where(f"count >= {min_documents}")
    )
    n_shards = max(math.ceil(n_lines / lines_per_shard), 1)

    def build_shard(shard: pa.Table) -> pa.Table:
        table = CountTable.build(*_get_hash_halves(shard), shard["count"].to_numpy())
        return pa.Table.from_pylist(
            [{"shard": shard["shard"][0].as_py(), **table.to_row()}]
        )

    grouped = repartition_and_group(
        common_df.selectExpr("*", f"pmod(high, {n_shards}) AS shard"),
        ["shard"],
        n_shards,
    )
    size_expr = " + ".join(
        f"bigint(octet_length({name}))" for name in CountTable._fields
    )
    shards_df, n_bytes = materialize_with_total(
        grouped.applyInArrow(build_shard, f"shard bigint, {perfect_hash.SCHEMA}"),
        size_expr,
    )
    return LineIndex(shards_df, n_shards, n_bytes, min_documents)


def drop_common_lines(
    df: DataFrame,
    text_col: str = "text",
    min_documents: int = 10,
    index: LineIndex | None = None,
    keep: Sequence[str] | None = None,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Remove lines whose key occurs in at least `min_documents` rows from `text_col`, and add `n_lines` and `n_dropped`.

    Texts are split on line feeds, and the remaining lines are rejoined unchanged. A null or empty text counts as one
    empty line and becomes an empty string. Blank lines are preserved. If `index` is omitted, it is built from `df`.
    An index can be reused for any DataFrame and any threshold at or above its own. Empty input produces empty output.
    """
    min_threshold = max(index.min_documents if index else 0, 2)
    if not min_threshold <= min_documents <= perfect_hash.MAX_COUNT:
        raise ValueError(
            f"min_documents must lie between {min_threshold} and {perfect_hash.MAX_COUNT}, not at {min_documents}"
        )
    index = index or index_lines(df, text_col, min_documents)
    n_passes = min(index.n_bytes // max(max_broadcast_bytes, 1) + 1, index.n_shards)
    first_part, *other_parts = (
        replace(index, shards=index.shards.where(f"shard % {n_passes} = {i}"))
        for i in range(n_passes)
    )
    cleaned_df = _probe_index(
        nest_columns(df, keep, data=utf8(text_col)), first_part, min_documents
    )
    for part in other_parts:
        previous_df = materialize(cleaned_df).selectExpr(
            "carried", "struct(n_lines, n_dropped) AS earlier", "kept AS data"
        )
        cleaned_df = _probe_index(previous_df, part, min_documents).selectExpr(
            "carried",
            "kept",
            "earlier.n_lines",
            "earlier.n_dropped + n_dropped AS n_dropped",
        )
    return unnest_columns(
        cleaned_df, "n_lines", "n_dropped", **{text_col: "string(kept)"}
    )


def _probe_index(df: DataFrame, index: LineIndex, min_documents: int) -> DataFrame:
    shards = {row["shard"]: row for row in index.shards.toArrow().to_pylist()}
    broadcast_shards = df.sparkSession.sparkContext.broadcast(shards)
    n_shards = index.n_shards

    def clean_batch(batch: pa.RecordBatch) -> list:
        high, low = _hash_keys(
            [key for data in batch["data"].to_pylist() for key in _line_keys(data)]
        )
        shard_ids = high.view(np.int64) % n_shards
        is_common = np.zeros(len(high), bool)
        shard_order = shard_ids.argsort()
        for line_idx in (shard_order[run] for run in runs(shard_ids[shard_order])):
            if row := broadcast_shards.value.get(shard_ids[line_idx[0]]):
                is_common[line_idx] = (
                    CountTable.from_row(row).get(high[line_idx], low[line_idx])
                    >= min_documents
                )
        return _drop_flagged_lines(pc.split_pattern(batch["data"], "\n"), is_common)

    return map_column(df, "data", clean_batch, CLEANED_SCHEMA)


def _line_keys(data: bytes) -> list[bytes]:
    return [line.strip() for line in data.lower().split(b"\n")]


def _hash_keys(keys: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    halves = np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, keys)), np.uint64)
    return halves[::2].copy(), halves[1::2].copy()


def _get_hash_halves(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return table["high"].to_numpy().view(np.uint64), table["low"].to_numpy().view(
        np.uint64
    )


def _drop_flagged_lines(lines: pa.ListArray, is_dropped: np.ndarray) -> list:
    """Remove the flagged lines from each text and return the `CLEANED_SCHEMA` columns."""
    line_offsets = lines.offsets.to_numpy()
    n_lines = np.diff(line_offsets)
    n_dropped = np.diff(lengths_to_offsets(is_dropped)[line_offsets])
    retained_lines = to_list_array(
        lines.flatten().filter(~is_dropped), n_lines - n_dropped
    )
    return [pc.binary_join(retained_lines, b"\n"), n_lines, n_dropped]
