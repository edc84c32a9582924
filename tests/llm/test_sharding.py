"""Tests for balancing shards by byte size with the largest differencing method (Karmarkar-Karp)."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from tallyforge.llm import jobs
from tallyforge.llm.sharding import assign_shards, largest_differencing, write_shards
from tallyforge.runtime import create_local_df
from tests.llm.corpus import CONFLICTING_COLUMNS, make_documents_df, utf8
from tests.support import assert_rows, collect_dicts


def check_and_get_shard_sizes(
    rows: list[dict], size_col: str, get_group_key, num_shards: int
) -> list[int]:
    """Assert that slots are contiguous and no group spans shards, then return the bytes per shard."""
    shards_by_group = defaultdict(set)
    slots_by_shard = defaultdict(list)
    shard_sizes = [0] * num_shards
    for row in rows:
        shards_by_group[get_group_key(row)].add(row["shard"])
        slots_by_shard[row["shard"]].append(row["slot"])
        shard_sizes[row["shard"]] += row[size_col] or 0
    assert all(len(shard_ids) == 1 for shard_ids in shards_by_group.values())
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return shard_sizes


def reference_shard_sizes(sizes, num_shards: int) -> list[int]:
    partitions = [[0] * (num_shards - 1) + [size] for size in sizes]
    while len(partitions) > 1:
        partitions.sort(key=lambda sums: max(sums) - min(sums))
        partitions.append(
            sorted(a + b for a, b in zip(partitions.pop(), reversed(partitions.pop())))
        )
    return partitions[0]


@pytest.mark.parametrize("shards", [1, 2, 5, 24])
def test_largest_differencing_matches_reference(shards):
    sizes = np.random.default_rng(shards).integers(1, 10**9, 90)
    shard_sizes = np.bincount(
        largest_differencing(sizes, np.zeros(shards)), sizes, shards
    )
    assert sorted(shard_sizes) == reference_shard_sizes(sizes, shards)


def test_largest_differencing_balances_better_than_greedy():
    sizes = np.sort(np.random.default_rng(0).integers(1, 10**6, 500))[::-1]
    greedy_sizes = np.zeros(6)
    for size in sizes:
        greedy_sizes[greedy_sizes.argmin()] += size
    assert (
        np.ptp(np.bincount(largest_differencing(sizes, np.zeros(6)), sizes))
        < np.ptp(greedy_sizes) / 10
    )


@pytest.mark.parametrize("copies", [350, 1500])
def test_multi_block_assignment_compensates_for_skewed_group(
    spark, cluster_like, copies
):
    sizes = np.random.default_rng(1).lognormal(6, 1, 3000).astype(int).tolist()
    rows = [
        *((i, size, i) for i, size in enumerate(sizes)),
        *((-i, 700, None) for i in range(copies)),
    ]
    df = create_local_df(spark, rows, "id int, bytes int, unit int").repartition(5)
    assigned_rows = collect_dicts(
        assign_shards(df, 8, "bytes", "unit", "id", groups_per_block=400)
    )
    shard_sizes = sorted(
        check_and_get_shard_sizes(assigned_rows, "bytes", lambda row: row["unit"], 8)
    )
    if 700 * copies > sum(shard_sizes) / 8:
        assert shard_sizes.pop() == 700 * copies
    assert shard_sizes[-1] - shard_sizes[0] < 30


def test_preserves_columns_of_edge_case_rows(spark, documents):
    df = make_documents_df(spark, documents).selectExpr("*", "'old' AS SHARD")
    assigned_df = assign_shards(df, 4, "n_chars", "text", "doc_id")
    assert assigned_df.columns == [*documents[0], *CONFLICTING_COLUMNS, "shard", "slot"]
    rows = collect_dicts(assigned_df)
    check_and_get_shard_sizes(rows, "n_chars", lambda row: row["text"], 4)
    assert_rows([[row[name] for name in documents[0]] for row in rows], documents)
    assert assign_shards(
        make_documents_df(spark, []), 4, "n_chars", "text", "doc_id"
    ).isEmpty()


def test_job_produces_balanced_writable_shards(spark, sample, tmp_path):
    assigned_df = jobs.shard_documents(spark, sample.dir)
    rows = collect_dicts(assigned_df)
    texts = {row["doc_id"]: utf8(row["text"]) for row in sample.rows("documents")}
    assert_rows(
        [
            (
                row["doc_id"],
                row["size"],
                row["text_crc32"],
                row["law"],
                row["grown_shard"],
            )
            for row in rows
        ],
        [
            (doc_id, len(text) + 8, zlib.crc32(text), "bytes", None)
            for doc_id, text in texts.items()
        ],
    )
    shard_sizes = check_and_get_shard_sizes(
        rows, "size", lambda row: texts[row["doc_id"]], 24
    )
    assert max(shard_sizes) < 1.002 * min(shard_sizes)
    # Partitions with equal spread can merge in either order, so shard sizes may differ by one byte.
    group_sizes = [n * (len(text) + 8) for text, n in Counter(texts.values()).items()]
    assert sorted(shard_sizes) == pytest.approx(
        reference_shard_sizes(group_sizes, 24), abs=1
    )
    write_shards(assigned_df, str(tmp_path / "shards"))
    shard_table = pq.read_table(tmp_path / "shards" / "shard=3")
    assert shard_table["doc_id"].to_pylist() == sorted(
        row["doc_id"] for row in rows if row["shard"] == 3
    )
