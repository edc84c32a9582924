"""Pack documents into training sequences of several permitted lengths, using variable-sized best-fit bin packing.

Pieces are processed longest first, and each is assigned to the open sequence with the tightest fit (Ding et al.,
2024). If none has capacity, a new sequence is opened at the length with the lowest cost per token. Finally, each
sequence is shrunk to the shortest length that fits its contents (Friesen and Langston, 1986). Only ids and lengths
are shuffled. Pieces are hash-partitioned into pools of bounded size, so each pool reflects the length distribution of
the whole corpus, regardless of source.
"""

import math
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyforge.functions.literals import quote
from tallyforge.llm.rows import digest, unnest_columns, nest_columns
from tallyforge.operators.relational import lookup
from tallyforge.runtime import (
    repartition_and_group,
    materialize,
    materialize_with_total,
    sql,
)

PIECES_PER_POOL = 100_000

PLACEMENT_SCHEMA = "sequence_id bigint, sequence_length int, sequence_offset int"


@dataclass(frozen=True)
class SequenceLengths:
    """The permitted sequence lengths in tokens, and their training cost model.

    The cost of a sequence is a fixed `overhead`, plus one unit per position, plus a quadratic attention term that
    equals the linear term at length `attention_parity`. With the defaults, 2,048 has the lowest cost per token.
    """

    permitted: Sequence[int] = (256, 512, 1024, 2048, 4096, 8192)
    overhead: float = 128.0
    attention_parity: float = 32_768.0

    def __post_init__(self):
        if (
            not self.permitted
            or min(self.permitted) < 1
            or self.overhead < 0
            or self.attention_parity <= 0
        ):
            raise ValueError(f"lengths and costs must be positive: {self}")

    def cost(self, length: int) -> float:
        """Return the cost of one sequence, regardless of how much of it is padding."""
        return self.overhead + length + length * length / self.attention_parity

    def cheapest(self, piece_size: int, remaining_tokens: int) -> int:
        """Return the length that fits `piece_size` at the lowest cost per token, with `remaining_tokens` left to pack."""
        candidates = (length for length in self.permitted if length >= piece_size)
        return min(
            candidates,
            key=lambda length: (
                self.cost(length) / min(length, remaining_tokens),
                length,
            ),
        )


def pack(
    df: DataFrame,
    key_col: str,
    token_count_col: str,
    lengths: SequenceLengths = SequenceLengths(),
    pieces_per_pool: int = PIECES_PER_POOL,
) -> DataFrame:
    """Assign the tokens of every row to sequences, given its key and token count. Return one row per piece.

    Only rows that exceed the maximum length are split, into full-length pieces and a remainder. A piece covers
    `n_tokens` tokens from `token_start` of its row, and is placed at `sequence_offset` in sequence `sequence_id`,
    which has `sequence_length` positions. A zero, null or negative count produces one empty piece with no sequence.
    Duplicate rows are each packed and distinguished by `copy_no`. Null keys are treated like any other key. Ties are
    broken by key hash, so the result is independent of partitioning. Other columns are ignored, and empty input
    produces empty output. Raises ValueError if `key_col` conflicts with an output column name.
    """
    if key_col.lower() in (
        "copy_no",
        "piece_no",
        "token_start",
        "n_tokens",
        *PLACEMENT_SCHEMA.split()[::2],
    ):
        raise ValueError(f"the key {key_col} has the name of a result")
    max_length = max(lengths.permitted)
    sizes_df = (
        nest_columns(
            df, [key_col], size=f"greatest(bigint({quote(token_count_col)}), 0)"
        )
        .groupBy("carried", "size")
        .count()
    )
    last_piece_expr = f"greatest(size - 1, 0) DIV {max_length}"
    sizes_df, n_pieces = materialize_with_total(
        sizes_df, f"count * (1 + {last_piece_expr})"
    )
    n_pools = max(math.ceil(n_pieces / pieces_per_pool), 1)
    pieces_df = sql(
        f"""
        SELECT carried, copy_no, piece_no, piece_no * {max_length} AS token_start,
               int(least(size - piece_no * {max_length}, {max_length})) AS n_tokens,
               xxhash64(carried, size, copy_no, piece_no) AS lot, pmod(lot, {n_pools}) AS pool
        FROM sizes
        LATERAL VIEW explode(sequence(0L, count - 1)) AS copy_no
        LATERAL VIEW explode(sequence(0L, {last_piece_expr})) AS piece_no
        """,
        sizes=sizes_df,
    )

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by([("n_tokens", "descending"), ("lot", "ascending")])
        sequence_ids, sequence_lengths, offsets = pack_best_fit(
            pool["n_tokens"].to_pylist(), lengths
        )
        is_empty = sequence_ids < 0
        return (
            pool.append_column(
                "sequence_id",
                pa.array((pool["pool"][0].as_py() << 32) + sequence_ids, mask=is_empty),
            )
            .append_column(
                "sequence_length", pa.array(sequence_lengths, pa.int32(), mask=is_empty)
            )
            .append_column(
                "sequence_offset", pa.array(offsets, pa.int32(), mask=is_empty)
            )
        )

    placements_df = repartition_and_group(pieces_df, ["pool"], n_pools).applyInArrow(
        pack_pool, f"{pieces_df.schema.toDDL()}, {PLACEMENT_SCHEMA}"
    )
    return unnest_columns(
        placements_df,
        *(
            name
            for name in placements_df.columns
            if name not in ("carried", "lot", "pool")
        ),
    )


def pack_token_ids(
    df: DataFrame,
    pad_id: int,
    token_ids_col: str = "token_ids",
    lengths: SequenceLengths = SequenceLengths(),
) -> DataFrame:
    """Return one row per packed sequence, with its `sequence_id`, padded `token_ids` and `piece_lengths`.

    Null and empty arrays are skipped. Duplicate arrays are each packed.
    """
    tokens_df = df.selectExpr(
        f"{quote(token_ids_col)} AS ids", f"size({quote(token_ids_col)}) AS size"
    ).where("size > 0")
    tokens_df = materialize(
        tokens_df.selectExpr("*", f"{digest('string(ids)')} AS content")
    )
    placements_df = materialize(pack(tokens_df, "content", "size", lengths))
    return sql(
        f"""
        WITH gathered AS (
            SELECT sequence_id, int(sequence_length - sum(n_tokens)) AS padding,
                   sort_array(collect_list(
                       struct(sequence_offset, n_tokens, slice(ids, int(token_start) + 1, n_tokens) AS ids)
                   )) AS pieces
            FROM pieces GROUP BY sequence_id, sequence_length
        )
        SELECT sequence_id, concat(flatten(pieces.ids), array_repeat({pad_id}, padding)) AS token_ids,
               pieces.n_tokens AS piece_lengths
        FROM gathered
        """,
        pieces=lookup(
            placements_df,
            tokens_df.dropDuplicates(["content"]),
            ["content"],
            ["copy_no"],
            "inner",
        ),
    )


def pack_best_fit(
    sizes: Sequence[int], lengths: SequenceLengths
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run best-fit decreasing and return each piece's sequence id, final sequence length and offset in the sequence.

    `sizes` must be sorted in descending order. Empty pieces get sequence id -1.
    """
    sequence_ids = np.full(len(sizes), -1)
    offsets = np.zeros(len(sizes), int)
    used_tokens: list[int] = []
    free_capacities: list[int] = []
    sequences_by_capacity: dict[int, list[int]] = defaultdict(list)
    remaining_tokens = sum(sizes)
    for piece_idx, size in enumerate(sizes):
        if not size:
            break
        best_fit_idx = bisect_left(free_capacities, size)
        if best_fit_idx < len(free_capacities):
            capacity = free_capacities[best_fit_idx]
            sequence_id = sequences_by_capacity[capacity].pop()
            if not sequences_by_capacity[capacity]:
                del free_capacities[best_fit_idx]
        else:
            capacity = lengths.cheapest(size, remaining_tokens)
            sequence_id = len(used_tokens)
            used_tokens.append(0)
        sequence_ids[piece_idx], offsets[piece_idx] = (
            sequence_id,
            used_tokens[sequence_id],
        )
        used_tokens[sequence_id] += size
        remaining_tokens -= size
        if not sequences_by_capacity[capacity - size]:
            insort(free_capacities, capacity - size)
        sequences_by_capacity[capacity - size].append(sequence_id)
    permitted = np.sort(lengths.permitted)
    final_lengths = permitted[np.searchsorted(permitted, [*used_tokens, 0])]
    return sequence_ids, final_lengths[sequence_ids], offsets
