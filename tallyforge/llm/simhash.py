"""Near-duplicate detection with SimHash (Charikar, 2002), using a grid range join over segment popcounts.

Each fingerprint maps to a point whose coordinates are its segment popcounts. Flipping a bit moves that point by one
unit, so the Manhattan distance between two points is a lower bound on the fingerprints' Hamming distance. Each point
is replicated to the grid cells within half the maximum distance, and fingerprints that share a cell are compared.

Fingerprints are deduplicated before the join, so exact duplicates add no comparisons. Skewed cells are split into
bounded-size tiles that together cover every pair, and each task emits a spanning forest instead of all its edges.
"""

from collections.abc import Iterator, Sequence
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from tallyforge.functions.literals import literal, quote
from tallyforge.llm.components import connected_components
from tallyforge.llm.rows import (
    unnest_columns,
    nest_columns,
    lot,
    map_column,
    utf8,
    rebatch_by_key,
)
from tallyforge.llm.screened_join import prefiltered_lookup
from tallyforge.operators.graphs import merge_components
from tallyforge.operators.relational import lookup
from tallyforge.runtime import materialize, sql

SEED = 42
SEGMENTS = 16
SHINGLES_PER_STEP = 1 << 15
POINTS_PER_SLICE = 1024
POINTS_PER_BATCH = 1 << 15


def group_near_duplicates(
    df: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = 3,
    max_distance: int = 2,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Cluster near duplicates, adding a 64-bit `fingerprint`, a `component_id` and an `is_representative` flag.

    Rows are connected if their fingerprints differ in at most `max_distance` bits, and each connected component is
    identified by its smallest key. Exactly one row with that key is the representative, even with duplicate rows or
    keys. Null keys sort last, so an id is null only if all keys in the component are. Texts with no words, including
    nulls, get fingerprint 0 and are matched like any other. Empty input returns an empty DataFrame.
    """
    if shingle_words < 1:
        raise ValueError(f"a shingle needs at least one word, not {shingle_words}")

    def compute_fingerprints(batch: pa.RecordBatch) -> list[list[int]]:
        return [
            [fingerprint(data, shingle_words) for data in batch["data"].to_pylist()]
        ]

    rows = map_column(
        nest_columns(df, keep, id=quote(key), data=utf8(text)),
        "data",
        compute_fingerprints,
        "fingerprint bigint",
    )
    precedence_expr = f"struct(id IS NULL, id, fingerprint, {lot(rows)}, monotonically_increasing_id() AS serial)"
    rows = materialize(rows.selectExpr("*", f"{precedence_expr} AS precedence"))
    distinct_df = materialize(
        sql(
            "SELECT fingerprint, min(precedence) AS head, count(*) AS n_rows FROM rows GROUP BY ALL",
            rows=rows,
        )
    )
    components_df = connected_components(
        links(distinct_df, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    members_df = materialize(
        distinct_df.join(components_df, "fingerprint", "left").where(
            "n_rows > 1 OR component IS NOT NULL"
        )
    )
    component_min_df = (
        members_df.where("component IS NOT NULL")
        .groupBy("component")
        .agg({"head": "min"})
        .toDF("component", "best")
    )
    joined_df = lookup(members_df, component_min_df, ["component"], ["fingerprint"])
    representatives_df = joined_df.selectExpr(
        "fingerprint", "coalesce(best, head) AS best"
    )
    return unnest_columns(
        prefiltered_lookup(rows, representatives_df, "fingerprint", ["precedence"]),
        "fingerprint",
        component_id="coalesce(best, precedence).id",
        is_representative="coalesce(best, precedence).serial = precedence.serial",
    )


def fingerprint(data: bytes, shingle_words: int) -> int:
    """Return a text's SimHash as a signed integer: the bits set in more than half of its XXH64 shingle hashes.

    The text is ASCII-lowercased and split on ASCII whitespace. A text shorter than one shingle is used as its only one.
    """
    words = data.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), SHINGLES_PER_STEP):
        bits = np.unpackbits(hashes[start : start + SHINGLES_PER_STEP].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()


def links(
    distinct_df: DataFrame,
    max_distance: int,
    n_segments: int = SEGMENTS,
    points_per_slice: int = POINTS_PER_SLICE,
) -> DataFrame:
    """Return edges (`a`, `b`) with the same connected components as all fingerprint pairs within `max_distance` bits.

    A larger `n_segments` gives a finer grid, with fewer comparisons per cell but more cells per point.
    """
    if max_distance < 0 or n_segments not in (2, 4, 8, 16, 32):
        raise ValueError(
            "the distance must not be negative, and segments must be a power of two from 2 to 32"
        )
    cells_df = _explode_neighbour_cells(
        distinct_df, (max_distance + 1) // 2, n_segments
    )
    skewed_cells_df = (
        cells_df.groupBy("cell").count().where(f"count > {points_per_slice}")
    )
    tiled_df = sql(
        f"""
        WITH sliced AS (
            SELECT *, coalesce(ceil(count / {points_per_slice}), 1) AS slices,
                   pmod(xxhash64(fingerprint), slices) AS own
            FROM counted
        )
        SELECT xxhash64(cell, least(own, other), greatest(own, other)) AS tile, fingerprint
        FROM sliced LATERAL VIEW explode(sequence(0L, slices - 1)) AS other
        """,
        counted=lookup(cells_df, skewed_cells_df, ["cell"], ["fingerprint"]),
    )

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "tile", POINTS_PER_BATCH):
            yield _spanning_forest(
                batch["tile"].to_numpy(), batch["fingerprint"].to_numpy(), max_distance
            )

    return (
        tiled_df.repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(verify_candidates, "a bigint, b bigint")
    )


def _explode_neighbour_cells(
    distinct_df: DataFrame, radius: int, n_segments: int
) -> DataFrame:
    """Explode each fingerprint into one row per grid `cell` within Manhattan distance `radius` of its point."""
    segment_bits = 64 // n_segments
    # If the grid exceeds 62 bits, out-of-range cell ids collide with others, which only adds candidates.
    side_length = min(segment_bits + 1 + 2 * radius, int(2 ** (62 / n_segments)))
    strides = [side_length**axis for axis in range(n_segments)]
    popcounts = (
        f"bit_count(fingerprint >> {segment_bits * axis} & {(1 << segment_bits) - 1})"
        for axis in range(n_segments)
    )
    point_expr = " + ".join(
        f"{stride}L * {popcount}" for stride, popcount in zip(strides, popcounts)
    )
    offsets = {0}
    for _ in range(radius):
        offsets |= {
            offset + sign * stride
            for offset in offsets
            for stride in strides
            for sign in (-1, 1)
        }
    points_df = distinct_df.selectExpr("fingerprint", f"{point_expr} AS point")
    return points_df.selectExpr(
        "*", f"explode({literal(sorted(offsets))}) AS move"
    ).selectExpr("fingerprint", "point + move AS cell")


def _spanning_forest(
    tiles: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Compare fingerprints within each tile and return edges to their component roots. `tiles` must be sorted."""
    shares_tile = np.append(tiles[1:] == tiles[:-1], False)
    shares_tile |= np.roll(shares_tile, 1)
    tiles = tiles[shares_tile]
    bits = fingerprints[shares_tile].view(np.uint64)
    nodes, node_idx = np.unique(bits.view(np.int64), return_inverse=True)
    roots = np.arange(len(nodes))
    left_idx = np.arange(len(tiles))
    n_following = np.searchsorted(tiles, tiles, "right") - left_idx - 1
    for offset in range(1, n_following.max(initial=0) + 1):
        left_idx = left_idx[n_following[left_idx] >= offset]
        match_idx = left_idx[
            np.bitwise_count(bits[left_idx] ^ bits[left_idx + offset]) <= max_distance
        ]
        roots = merge_components(
            roots, node_idx[match_idx], node_idx[match_idx + offset]
        )
    has_parent = roots != np.arange(len(nodes))
    return pa.record_batch({"a": nodes[has_parent], "b": nodes[roots[has_parent]]})
