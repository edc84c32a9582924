"""Exact top-k search by integer inner product, score-at-a-time over an impact-ordered index (Anh and Moffat, 2006).

The index is hash-partitioned by ID into shards of bounded size. Within a shard, the postings for each dimension and
sign are split into segments by quantised impact. A query processes segments in descending order of their potential
score contribution and maintains an upper bound for every row. It terminates early once the exact scores of its top
candidates rule out all but a few rows, which are then rescored exactly.

Searching never shuffles the shards. Queries are broadcast one bounded block at a time, and only k rows per query and
task are shuffled.
"""

import io
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyforge.functions.literals import quote
from tallyforge.llm.arrays import (
    build_binary_array,
    flatten_binary_array,
    run_starts,
    runs,
)
from tallyforge.operators.relational import concat, top_per_group
from tallyforge.runtime import materialize, materialize_with_total, sql

# Target and minimum shard sizes. Shards shrink below the target only to provide one per core.
VALUES_PER_SHARD = 1 << 20
MIN_VALUES_PER_SHARD = 1 << 16
SHARDS_PER_TASK = 4
VALUES_PER_BLOCK = 1 << 22
IMPACT_LEVELS = 48

# Postings are read in PROOF_ATTEMPTS equal batches. Candidates are pruned after each batch, and reading stops once at
# most RESCORE_FRACTION of the rows remain.
PROOF_ATTEMPTS = 8
RESCORE_FRACTION = 1 / 16

# The arrays of a shard, each stored in the smallest dtype that fits. The last four describe the segments.
SHARD_ARRAYS = (
    "ids",
    "vectors",
    "postings",
    "offsets",
    "dimensions",
    "lowest",
    "highest",
)
MATCH_SCHEMA = "query_id bigint, match_id bigint, score bigint"


@dataclass(frozen=True)
class ImpactIndex:
    """An impact-ordered index, stored as one row per non-empty shard."""

    shards: DataFrame
    n_shards: int


def quantise(vector_col: str, scale: int) -> str:
    """Build a SQL expression for element-wise floor(scale * x), which is null if any component is null or not finite."""
    column = quote(vector_col)
    all_finite = f"forall({column}, x -> abs(x) < double('inf'))"
    scaled = f"{scale} * double(x)"
    overflow_error = "raise_error('a quantised component overflows 64 bits')"
    component = f"if(abs({scaled}) < {2.0**63}D, floor({scaled}), {overflow_error})"
    return f"if({all_finite}, transform({column}, x -> {component}), NULL)"


def build_index(
    df: DataFrame,
    key_col: str,
    vector_col: str,
    values_per_shard: int = VALUES_PER_SHARD,
) -> ImpactIndex:
    """Index the integer vectors in `vector_col` by the integer keys in `key_col`.

    Rows with a null key, vector or component are dropped. Duplicate keys are deduplicated by keeping the greatest
    vector. Short vectors are zero-padded. Empty input produces an index that returns no matches.
    """
    vectors, n_values = materialize_with_total(
        _prepare_vectors(df, key_col, vector_col), "size(vector) + 1"
    )
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    n_shards = max(
        math.ceil(n_values / values_per_shard),
        min(n_values // MIN_VALUES_PER_SHARD, parallelism),
        1,
    )

    def build_shard(table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        arrays = _build_index_arrays(
            table["id"].to_numpy(), _to_matrix(table["vector"])
        )
        return pa.Table.from_pylist(
            [
                {
                    "shard": table["shard"][0].as_py(),
                    **dict(zip(SHARD_ARRAYS, map(_serialize_compact_array, arrays))),
                }
            ]
        )

    with_shard = vectors.selectExpr(
        "*", f"int(pmod(xxhash64(id), {n_shards})) AS shard"
    )
    grouped = with_shard.repartitionById(
        max(n_shards // SHARDS_PER_TASK, min(n_shards, parallelism)), "shard"
    ).groupBy("shard")
    schema = "shard bigint, " + ", ".join(f"{name} binary" for name in SHARD_ARRAYS)
    return ImpactIndex(materialize(grouped.applyInArrow(build_shard, schema)), n_shards)


def search(
    index: ImpactIndex,
    queries: DataFrame,
    key_col: str,
    vector_col: str,
    k: int,
    values_per_block: int = VALUES_PER_BLOCK,
) -> DataFrame:
    """Return up to `k` top-scoring matches per query as `query_id`, `rank` (1-based), `match_id` and `score`.

    Ties are broken by the smaller ID, and the row with the query's own key is excluded. Queries get the same null
    handling, deduplication and padding as rows in `build_index`. Scores are exact regardless of component magnitude;
    the search fails only if one of a shard's top scores overflows 64 bits.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    query_vectors, n_values = materialize_with_total(
        _prepare_vectors(queries, key_col, vector_col), "size(vector) + 1"
    )
    n_blocks = n_values // values_per_block + 1
    blocks = (
        query_vectors.where(f"pmod(xxhash64(id), {n_blocks}) = {block_id}").toArrow()
        for block_id in range(n_blocks)
    )
    return concat(*(_search_block(index, block, k) for block in blocks)).select(
        "query_id", "rank", "match_id", "score"
    )


def _search_block(index: ImpactIndex, block: pa.Table, k: int) -> DataFrame:
    broadcast_queries = index.shards.sparkSession.sparkContext.broadcast(block)

    def search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (Shard(row) for batch in batches for row in batch.to_pylist()):
            results = [np.zeros((3, 0), np.int64)]
            vectors = _to_matrix(
                broadcast_queries.value["vector"], shard.vectors.shape[1]
            )
            for query_id, query in zip(
                broadcast_queries.value["id"].to_pylist(), vectors
            ):
                ids, scores = shard.top(query, query_id, k)
                results.append(np.stack([np.full(len(ids), query_id), ids, scores]))
            yield pa.record_batch(
                list(np.hstack(results)), names=["query_id", "match_id", "score"]
            )

    matches = index.shards.mapInArrow(search_shards, MATCH_SCHEMA)
    top_matches = materialize(
        top_per_group(matches, ["query_id"], "score DESC, match_id", k, "rank")
    )
    broadcast_queries.unpersist()
    return top_matches


class Shard:
    """A deserialized index shard, with rows sorted by ID and postings grouped by segment."""

    def __init__(self, row: dict):
        arrays = (
            np.load(io.BytesIO(row[name])).astype(np.int64) for name in SHARD_ARRAYS
        )
        (
            self.ids,
            self.vectors,
            postings,
            offsets,
            self.dimensions,
            self.lowest,
            self.highest,
        ) = arrays
        self.sizes = np.diff(offsets)
        self.postings = build_binary_array(postings, 8 * offsets)
        self.largest = np.abs(self.vectors, dtype=float).max(initial=0)

    def top(
        self, query: np.ndarray, query_id: int, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the IDs and exact scores of the top `k` rows."""
        candidates, _ = self.possible_members(query, query_id, k)
        scores = self._scores(candidates, query)
        top_k = np.argsort(-scores, kind="stable")[:k]
        return self.ids[candidates[top_k]], scores[top_k].astype(np.int64)

    def possible_members(
        self, query: np.ndarray, query_id: int, k: int
    ) -> tuple[np.ndarray, int]:
        """Return candidate row indices guaranteed to include the top `k`, and the number of postings read."""
        bounds = np.where(self.ids == query_id, -np.inf, 0.0)
        candidates = np.flatnonzero(bounds == 0)
        n_read = 0
        weights = query[self.dimensions].astype(float)
        gain_limits = weights * self.lowest, weights * self.highest
        max_gains = np.maximum(*gain_limits)
        impacts = np.maximum(*np.abs(gain_limits))
        order = np.argsort(-impacts)[: np.count_nonzero(impacts)]
        tolerance = 1e-12 * len(query) * float(impacts.max(initial=0))
        cumulative_sizes = np.cumsum(self.sizes[order])
        for batch_slice in runs(
            (cumulative_sizes - 1) * PROOF_ATTEMPTS // cumulative_sizes.max(initial=1)
        ):
            if len(candidates) <= max(k, RESCORE_FRACTION * len(bounds)):
                break
            segments = order[batch_slice]
            remaining_segments = order[batch_slice.stop :]
            rows = flatten_binary_array(self.postings.take(segments))[0].view(np.int64)
            bounds += np.bincount(
                rows, max_gains[segments].repeat(self.sizes[segments]), len(bounds)
            )
            n_read += len(rows)
            # A row has at most one posting per dimension, so each dimension's best unread segment bounds its gain.
            remaining_gains = np.zeros(len(query))
            np.maximum.at(
                remaining_gains,
                self.dimensions[remaining_segments],
                max_gains[remaining_segments],
            )
            threshold = float(
                self._scores(np.argpartition(bounds, -k)[-k:], query).min()
            )
            candidates = np.flatnonzero(
                bounds >= threshold - remaining_gains.sum() - tolerance
            )
        return candidates, n_read

    def _scores(self, rows: np.ndarray, query: np.ndarray) -> np.ndarray:
        """Compute exact scores, using arbitrary-precision integers if a partial sum could overflow 64 bits."""
        if self.largest * np.abs(query, dtype=float).sum() < 2.0**62:
            return self.vectors[rows] @ query
        return self.vectors[rows].astype(object) @ query.astype(object)


def _serialize_compact_array(values: np.ndarray) -> bytes:
    max_magnitude = max(int(values.max(initial=0)), -1 - int(values.min(initial=0)))
    buffer = io.BytesIO()
    np.save(buffer, values.astype(np.min_scalar_type(-1 - max_magnitude)))
    return buffer.getvalue()


def _prepare_vectors(df: DataFrame, key_col: str, vector_col: str) -> DataFrame:
    return sql(
        """
        SELECT id, max(vector) AS vector FROM rows
        WHERE id IS NOT NULL AND forall(vector, x -> x IS NOT NULL) GROUP BY id
        """,
        rows=df.selectExpr(
            f"bigint({quote(key_col)}) AS id",
            f"cast({quote(vector_col)} AS array<bigint>) AS vector",
        ),
    )


def _to_matrix(vectors: pa.ChunkedArray, width: int | None = None) -> np.ndarray:
    """Stack vectors into a matrix, zero-padded or truncated to `width` (by default the longest vector's length).

    Truncation is safe because the dropped components would only be multiplied by zeros.
    """
    vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=width or 1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :width]


def _build_index_arrays(ids: np.ndarray, vectors: np.ndarray) -> list[np.ndarray]:
    """Build the arrays for one shard, in `SHARD_ARRAYS` order."""
    rows, dimensions = np.nonzero(vectors)
    values = vectors[rows, dimensions]
    step = np.abs(values).max(initial=0) // IMPACT_LEVELS + 1
    segment_ids = (2 * dimensions + (values < 0)) * IMPACT_LEVELS + np.abs(
        values
    ) // step
    order = segment_ids.argsort(kind="stable")
    starts = run_starts(segment_ids[order])
    min_values, max_values = (
        ufunc.reduceat(values[order], starts) for ufunc in (np.minimum, np.maximum)
    )
    return [
        ids,
        vectors,
        rows[order],
        np.append(starts, len(order)),
        dimensions[order][starts],
        min_values,
        max_values,
    ]
