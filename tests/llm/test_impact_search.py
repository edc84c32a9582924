"""Tests for exact top-k search over the impact-ordered index."""

import numpy as np
import pytest
from pyspark.errors import PythonException

from tallyforge.llm import jobs, jobs_sql
from tallyforge.llm.impact_search import Shard, build_index, search
from tallyforge.runtime import create_local_df
from tests.support import assert_matches_sql, assert_rows, collect_dicts

SCHEMA = "shard bigint, score array<bigint>"


def brute_force_top_k(
    vectors: dict[int, list[int]], query_ids: list[int], k: int
) -> list[tuple]:
    results = []
    for query_id in query_ids:
        scores = {
            i: sum(a * b for a, b in zip(vectors[query_id], vector))
            for i, vector in vectors.items()
        }
        ranked = sorted(scores.keys() - {query_id}, key=lambda i: (-scores[i], i))
        results += [
            (query_id, rank, i, scores[i]) for rank, i in enumerate(ranked[:k], 1)
        ]
    return results


@pytest.mark.parametrize("spread", [1, 30, 10**8])
def test_early_termination_returns_exact_top_k(spark, spread):
    matrix = (
        np.random.default_rng(spread).normal(0, spread, (2_000, 16)).round().astype(int)
    )
    (shard_row,) = collect_dicts(
        build_index(
            create_local_df(spark, enumerate(matrix.tolist()), SCHEMA), "shard", "score"
        ).shards
    )
    shard, postings_read = Shard(shard_row), []
    for query_id, query in enumerate(matrix[:100]):
        expected = [
            i for i in np.argsort(-(matrix @ query), kind="stable") if i != query_id
        ][:5]
        assert shard.top(query, query_id, 5)[0].tolist() == expected
        postings_read.append(shard.possible_members(query, query_id, 5)[1])
    assert 0 < np.mean(postings_read) < 0.75 * np.count_nonzero(matrix)


def test_handles_ties_and_edge_cases_across_shards_and_blocks(spark):
    vectors = dict(
        enumerate(np.random.default_rng(0).integers(-3, 4, (300, 6)).tolist(), -20)
    )
    vectors |= dict.fromkeys(range(300, 450), [3] * 6) | {
        500: [],
        510: [0] * 6,
        520: [-9],
        530: [1] * 9,
    }
    vectors[620] = [1 << 40] * 6
    invalid_rows = [(None, [9] * 6), (600, None), (610, [9, None])]
    df = create_local_df(
        spark, [*vectors.items(), *invalid_rows, (10, vectors[10]), (20, [-99])], SCHEMA
    ).repartition(3)
    index = build_index(df, "shard", "score", values_per_shard=700)
    matches_df = search(
        index, df.where("shard % 10 = 0"), "shard", "score", 4, values_per_block=140
    )
    assert index.n_shards > 3
    assert_rows(
        matches_df, brute_force_top_k(vectors, [i for i in vectors if i % 10 == 0], 4)
    )


@pytest.mark.parametrize("n", [0, 1, 3])
def test_fewer_than_k_rows(spark, n):
    vectors = {i: [0, 0] if i < 2 else [-1, 2] for i in range(n)}
    df = create_local_df(spark, vectors.items(), SCHEMA)
    matches_df = search(build_index(df, "shard", "score"), df, "shard", "score", 5)
    assert_rows(matches_df, brute_force_top_k(vectors, list(vectors), 5))


def test_job_matches_reference_sql(spark, sample, tmp_path):
    def inject_invalid_values(rows: list[dict]) -> list[dict]:
        for i, value in zip(
            (0, 1, 50, 51, 100),
            (None, float("nan"), float("inf"), float("-inf"), float("nan")),
        ):
            rows[i]["embedding"][3] = value
        rows[150]["embedding"] = None
        return rows

    tables = sample.changed(tmp_path, "embeddings", inject_invalid_values)
    assert_matches_sql(
        jobs.search_embeddings(spark, tables.dir), tables, jobs_sql.BEST_MATCHES_SQL
    )


def test_large_components_raise_only_on_score_overflow(spark):
    def search_top_match(vectors: dict[int, list[int]]):
        df = create_local_df(spark, vectors.items(), SCHEMA)
        return search(build_index(df, "shard", "score"), df, "shard", "score", 1)

    cancelling_vectors = {
        0: [1 << 60, 1 << 60, 3],
        1: [1 << 60, -(1 << 60), 5],
        2: [0, 0, 4],
        3: [-1, 0, 0],
    }
    assert_rows(
        search_top_match(cancelling_vectors),
        brute_force_top_k(cancelling_vectors, list(cancelling_vectors), 1),
    )
    with pytest.raises(PythonException, match="OverflowError"):
        search_top_match({0: [1 << 40], 1: [1 << 40]})


def test_search_does_not_shuffle_index(spark, request):
    df = spark.range(50).selectExpr("id", "array(id, 1) AS vector")
    index = build_index(df, "id", "vector")
    steps = request.getfixturevalue("steps")
    assert "partitioning(shard" not in steps(search(index, df, "id", "vector", 3))
