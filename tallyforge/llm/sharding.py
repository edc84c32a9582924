"""Size-balanced sharding that keeps groups intact, using the largest differencing method (Karmarkar and Karp, 1982).

Each group starts as a partial partition with one non-empty subset. The two partial partitions with the largest spread
are merged, pairing the largest subset of one with the smallest of the other, until only one remains.

Groups are sorted by descending size and split into blocks that fit in one task. The blocks run in three waves: the
first block, all middle blocks in parallel, and the last block. Shard loads from earlier waves enter each block as an
extra partial partition, scaled by the block's share of the wave's bytes. All blocks thus jointly compensate for an
oversized group, and the smallest groups even out the remaining skew.
"""

import heapq
from collections.abc import Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyforge.functions.literals import literal, quote
from tallyforge.llm.rows import unnest_columns, nest_columns
from tallyforge.operators.ordering import with_position
from tallyforge.operators.relational import concat, lookup
from tallyforge.runtime import repartition_and_group, materialize, sql

GROUPS_PER_BLOCK = 1 << 15


def assign_shards(
    df: DataFrame,
    n_shards: int,
    size: str,
    group_by: str,
    order_by: str,
    keep: Sequence[str] | None = None,
    groups_per_block: int = GROUPS_PER_BLOCK,
) -> DataFrame:
    """Add each row's zero-based `shard` and its consecutive `slot` within that shard, ordered by `order_by`.

    Rows with the same `group_by` value share a shard regardless of their total size; null is a regular group key. A
    null or negative `size` counts as 0. Duplicate rows each get a slot. With fewer groups than shards, some shards
    stay empty. Empty input produces empty output.
    """
    if n_shards < 1:
        raise ValueError(f"there must be at least one shard, not {n_shards}")
    exprs = {
        "size": f"greatest(bigint({quote(size)}), 0)",
        "unit": f"array({quote(group_by)})",
        "turn": quote(order_by),
    }
    rows = materialize(
        nest_columns(df, keep, **exprs, serial="monotonically_increasing_id()")
    )
    groups = sql(
        "SELECT unit, sum(size) AS bytes, count(*) AS n_rows FROM rows GROUP BY unit",
        rows=rows,
    )
    assignments, row_counts = _assign_groups(
        groups, n_shards, max(groups_per_block // n_shards, 1) * n_shards
    )
    ordered = with_position(
        lookup(rows, assignments, ["unit"], ["serial"], "inner"), "shard, turn, serial"
    )
    return unnest_columns(
        ordered,
        "shard",
        slot=f"position - {literal(accumulate(row_counts, initial=0))}[shard]",
    )


def write_shards(df: DataFrame, output_dir: str) -> None:
    """Write the output of `assign_shards` as Parquet, with a new directory per shard and each file sorted by slot."""
    df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )


def largest_differencing(sizes: np.ndarray, loads: np.ndarray) -> np.ndarray:
    """Return the shard index for each item in `sizes`, given the existing shard `loads`."""
    n, n_shards = len(sizes), len(loads)
    # Subsets are union-find trees identified by their roots. Nodes >= n represent the shards and always remain roots.
    parent = np.arange(n + n_shards)
    partitions = {n: (loads - loads.min(), np.arange(n, n + n_shards))}
    spread_heap = [(-float(size), item) for item, size in enumerate(sizes)] + [
        (-float(np.ptp(loads)), n)
    ]
    heapq.heapify(spread_heap)

    def pop_partition(partition_id: int) -> tuple[np.ndarray, np.ndarray]:
        if partition_id in partitions:
            sums, roots = partitions.pop(partition_id)
            ascending_order = sums.argsort(kind="stable")
            return sums[ascending_order], roots[ascending_order]
        sums = np.zeros(n_shards)
        roots = np.full(n_shards, -1)
        sums[-1], roots[-1] = sizes[partition_id], partition_id
        return sums, roots

    while len(spread_heap) > 1:
        source_id, target_id = sorted(
            (heapq.heappop(spread_heap)[1], heapq.heappop(spread_heap)[1])
        )
        (sums, roots), (other_sums, other_roots) = pop_partition(
            target_id
        ), pop_partition(source_id)
        sums, other_roots = sums + other_sums[::-1], other_roots[::-1]
        roots = np.where(roots < 0, other_roots, roots)
        is_nonempty = other_roots >= 0
        parent[other_roots[is_nonempty]] = roots[is_nonempty]
        partitions[target_id] = sums, roots
        heapq.heappush(spread_heap, (float(sums.min() - sums.max()), target_id))
    while (parent != (grandparent := parent[parent])).any():
        parent = grandparent
    return parent[:n] - n


def _assign_groups(
    groups: DataFrame, n_shards: int, block_size: int
) -> tuple[DataFrame, list[int]]:
    """Return the shard assignment of each group and the row count of each shard."""
    ranked = with_position(groups, "bytes DESC, unit").selectExpr(
        "*", f"position DIV {block_size} AS block"
    )
    last_block = ranked.selectExpr("coalesce(max(block), 0)").first()[0]
    ranked = ranked.selectExpr(
        "*", f"CASE block WHEN 0 THEN 0 WHEN {last_block} THEN 2 ELSE 1 END AS wave"
    )
    wave_bytes = {0: 0} | dict(ranked.groupBy("wave").sum("bytes").collect())
    loads = np.zeros(n_shards)
    row_counts = [0] * n_shards
    wave_assignments = []
    for wave, total_bytes in sorted(wave_bytes.items()):
        assignments = _assign_wave(
            ranked.where(f"wave = {wave}"), last_block + 1, loads / max(total_bytes, 1)
        )
        for shard, n_bytes, n_rows in (
            assignments.groupBy("shard").sum("bytes", "n_rows").collect()
        ):
            loads[shard] += n_bytes
            row_counts[shard] += n_rows
        wave_assignments.append(assignments.select("unit", "shard"))
    return concat(*wave_assignments), row_counts


def _assign_wave(
    groups: DataFrame, n_blocks: int, loads_per_byte: np.ndarray
) -> DataFrame:
    def assign_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("position")
        sizes = block["bytes"].to_numpy()
        shard_ids = largest_differencing(sizes, loads_per_byte * sizes.sum())
        return block.append_column("shard", pa.array(shard_ids, pa.int32()))

    schema = f"{groups.schema.toDDL()}, shard int"
    return materialize(
        repartition_and_group(groups, ["block"], n_blocks).applyInArrow(
            assign_block, schema
        )
    )
