"""Tests for the threshold similarity join and band join against brute-force references."""

import math
import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tallyforge.operators import similarity_join
from tallyforge.operators.band_join import band_join
from tallyforge.operators.similarity_join import similar_pairs
from tallyforge.runtime import create_local_df
from tests.support import assert_rows, is_finite, max_partition_fraction

VECTOR_SCHEMA = (
    "scope string, lot int, cell struct<terms: array<int>, weights: array<double>>"
)


def vectors(n: int, scopes: list) -> list[tuple]:
    """Generate sparse vectors with a few frequent terms, many rare ones, and some negative weights."""
    rng = random.Random(n)
    bags = (
        {
            int(rng.paretovariate(0.4)): float(rng.choice([1, 1, 1, 2, -1]))
            for _ in range(8)
        }
        for _ in range(n)
    )
    return [
        (rng.choice(scopes), key, {term % 999: bag[term] for term in bag})
        for key, bag in enumerate(bags)
    ]


def make_vectors_df(spark, rows: list[tuple]):
    sparse_rows = (
        (scope, key, None if bag is None else (list(bag), list(bag.values())))
        for scope, key, bag in rows
    )
    return create_local_df(spark, sparse_rows, VECTOR_SCHEMA).repartition(3)


def brute_force_similar_pairs(rows: list[tuple], threshold: float) -> list[tuple]:
    pairs = []
    for (scope, left, a), (other_scope, right, b) in combinations(
        ((*row[:2], row[2] or {}) for row in rows), 2
    ):
        norm_product = math.hypot(*a.values()) * math.hypot(*b.values())
        cosine = (
            sum(weight * b.get(term, 0) for term, weight in a.items()) / norm_product
            if norm_product
            else 0.0
        )
        pairs += [(scope, left, right, cosine)] * (
            scope == other_scope and round(cosine, 9) >= threshold
        )
    return pairs


@pytest.fixture
def small_tiles(monkeypatch):
    for name, size in (
        ("ROWS_PER_CELL", 40),
        ("ROWS_PER_BLOCK", 50),
        ("ENTRIES_PER_STEP", 200),
        ("RANKED_TERMS", 5),
    ):
        monkeypatch.setattr(similarity_join, name, size)


@pytest.mark.usefixtures("small_tiles")
@pytest.mark.parametrize("threshold", [0, 0.3, 0.5, 0.9])
def test_similarity_join_has_no_missing_or_duplicate_pairs(spark, threshold):
    edge_cases = [
        None,
        {},
        {1: 0.0},
        {1: 1.0},
        {1: 1.0},
        dict.fromkeys(range(1, 5), 1.0),
        dict.fromkeys(range(3000), 1.0),
    ]
    rows = vectors(300, ["hot", "hot", "cold", None]) + [
        ("hot", 1000 + i, bag) for i, bag in enumerate(edge_cases)
    ]
    result_df = similar_pairs(
        make_vectors_df(spark, rows), "lot", "cell", threshold, within=["scope"]
    )
    assert_rows(result_df, brute_force_similar_pairs(rows, threshold))


@pytest.mark.usefixtures("small_tiles", "cluster_like")
def test_similarity_join_balances_hot_prefix_term_across_partitions(spark):
    rows = [(scope, key, bag | {0: 2.0}) for scope, key, bag in vectors(400, ["only"])]
    result_df = similar_pairs(make_vectors_df(spark, rows), "lot", "cell", 0.3)
    assert_rows(result_df, [pair[1:] for pair in brute_force_similar_pairs(rows, 0.3)])
    assert max_partition_fraction(result_df) < 0.35


def test_term_shared_by_all_vectors_generates_no_candidates():
    n, weights = 100, [1 / math.sqrt(5)] * 5
    rows = [
        {
            "terms": [*range(4 * i, 4 * i + 4), -1],
            "weights": weights,
            "postings": [*range(5)],
        }
        for i in range(n)
    ]
    tile = pa.Table.from_pylist(
        [row | {"low": 0, "high": 0} for row in (*rows, rows[7])]
    )
    assert np.transpose(similarity_join._Tile(tile).candidates(0.3)).tolist() == [
        [7, n]
    ]


@pytest.mark.parametrize("threshold", [0, 0.3])
def test_small_groups_are_batched_without_cross_group_matches(
    spark, monkeypatch, threshold
):
    search_count = spark.sparkContext.accumulator(0)
    tile_cls = similarity_join._Tile
    monkeypatch.setattr(
        similarity_join, "_Tile", lambda *args: search_count.add(1) or tile_cls(*args)
    )
    rows = vectors(600, [f"group {i}" for i in range(200)])
    result_df = similar_pairs(
        make_vectors_df(spark, rows), "lot", "cell", threshold, within=["scope"]
    )
    assert_rows(result_df, brute_force_similar_pairs(rows, threshold))
    assert search_count.value <= 2 * spark.sparkContext.defaultParallelism


def test_similarity_join_returns_no_pairs_for_empty_input(spark):
    assert similar_pairs(make_vectors_df(spark, []), "lot", "cell", 0.3).isEmpty()


@pytest.mark.parametrize(
    ("lower", "upper"), [(-0.5, 0.5), (0, 0), (None, -10), (3, None), (None, None)]
)
def test_band_join_matches_nested_loop_join(spark, lower, upper):
    rng = random.Random(0)
    values = [
        None,
        math.nan,
        math.inf,
        -1e300,
        0.0,
        -0.0,
        *[7.0] * 20,
        *(step / 2 for step in range(40)),
    ]
    left, right = (
        [(i, rng.choice(["a", "a", "b", None]), rng.choice(values)) for i in range(n)]
        for n in (90, 700)
    )
    left, right = [*left, left[0], (99, "alone", 1.0)], [*right, *right[:5]]

    def is_in_band(a: float | None, b: float | None) -> bool:
        if not is_finite(a):
            return True
        return (
            is_finite(b)
            and (lower is None or b >= a + lower)
            and (upper is None or b <= a + upper)
        )

    left_df = create_local_df(spark, left, "lot int, at string, n double")
    right_df = create_local_df(spark, right, "n int, at string, x double")
    result_df = band_join(
        left_df, right_df, ["at"], ("n", "x"), ("lot", "n"), lower, upper
    ).select("left.lot", "right.n")
    assert_rows(
        result_df,
        [
            (i, j)
            for i, key, a in left
            for j, right_key, b in right
            if key and key == right_key and is_in_band(a, b)
        ],
    )


@pytest.mark.usefixtures("cluster_like")
def test_band_join_balances_skewed_value_across_partitions(spark):
    skewed_df = spark.range(3000).selectExpr("id", "if(id % 3 = 0, -5, id) AS value")
    result_df = band_join(
        skewed_df, skewed_df, [], ("value", "value"), ("id", "id"), -0.5, 0.5
    )
    assert (
        result_df.count() == 1000**2 + 2000 and max_partition_fraction(result_df) < 0.2
    )


def count_shuffled_rows(plan) -> int:
    """Return the total number of shuffle records written by an executed plan."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        return count_shuffled_rows(plan.executedPlan())
    if plan.nodeName().endswith("QueryStage"):
        return count_shuffled_rows(plan.plan())
    records_written = plan.metrics().get("shuffleRecordsWritten")
    children = plan.children()
    child_total = sum(
        count_shuffled_rows(children.apply(i)) for i in range(children.size())
    )
    return child_total + (
        records_written.get().value() if records_written.isDefined() else 0
    )


@pytest.mark.usefixtures("cluster_like")
def test_wide_bands_do_not_shuffle_a_row_per_pair(spark):
    left_df, right_df = (
        spark.range(n).selectExpr("id", "id % 50 AS value") for n in (50, 4000)
    )
    count_df = band_join(
        left_df, right_df, [], ("value", "value"), ("id", "id"), -50, 50
    ).selectExpr("count(*)")
    assert count_df.collect()[0][0] == 50 * 4000
    assert (
        0
        < count_shuffled_rows(count_df._jdf.queryExecution().executedPlan())
        < 0.15 * 50 * 4000
    )


def test_band_join_accepts_empty_input_and_rejects_inverted_bounds(spark):
    input_dfs = spark.range(5), spark.range(0)
    assert band_join(*input_dfs, [], ("id", "id"), ("id", "id")).isEmpty()
    with pytest.raises(ValueError, match="empty"):
        band_join(*input_dfs, [], ("id", "id"), ("id", "id"), 1, 0)
