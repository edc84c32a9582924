"""Test the generic operators on hand-computed and generated data with cluster-like Spark settings."""

from collections import Counter
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pytest

from tallyforge.operators import (
    distributions,
    graphs,
    imputation,
    neighbours,
    ordering,
    relational,
    sampling,
)
from tallyforge.operators.batches import to_numpy
from tallyforge.operators.correlation import (
    correlation_matrix,
    null_pattern_ids,
    pearson_matrix,
)
from tallyforge.operators.encoding import CategoryEncoder, Standardizer, distinct_levels
from tallyforge.operators.metrics import class_scores, confusion_counts, overall_scores
from tallyforge.operators.quantiles import percentile_rank, quantiles
from tallyforge.runtime import SizeLimitExceededError, create_local_df
from tests.support import assert_rows, configured, correlation, max_partition_fraction

pytestmark = pytest.mark.usefixtures("cluster_like")


def test_lookup_join_spreads_hot_key_across_partitions(spark):
    df = spark.range(9000).selectExpr("id", "if(id % 3 > 0, -1, nullif(id, 0)) AS k")
    result_df = relational.with_group_size(df, ["k"], ["id"])
    assert_rows(result_df.groupBy("group_size").count(), [(6000, 6000), (1, 3000)])
    assert max_partition_fraction(result_df.where("group_size > 0")) < 0.3


def test_running_totals_spread_skewed_group_across_partitions(spark):
    df = spark.range(4000).selectExpr(
        "if(id < 3900, NULL, 'rare') AS g", "id", "id % 7 AS amount"
    )
    totals_df = ordering.running_totals(df, ["g"], ["id"], ["amount"])
    expected = []
    for group, ids in ((None, range(3900)), ("rare", range(3900, 4000))):
        prefix_sums = list(accumulate((i % 7 for i in ids), initial=0))
        expected += [
            (group, i, i % 7, prefix_sum, prefix_sums[-1])
            for i, prefix_sum in zip(ids, prefix_sums)
        ]
    assert_rows(totals_df, expected)
    assert max_partition_fraction(totals_df.where("amount_before >= 0")) < 0.6


def test_operators_do_not_unpersist_cached_input(spark):
    cached_df = spark.range(10).cache()
    ordering.head_and_tail(cached_df, {"id": True}, 1)
    assert cached_df.storageLevel.useMemory
    cached_df.unpersist()


def test_positions_are_consecutive_across_partitions(spark):
    assert_rows(
        ordering.with_position(spark.range(1000), "id DESC"),
        [(i, 999 - i) for i in range(1000)],
    )


def test_head_and_tail_both_return_all_rows_of_small_table(spark):
    result_df = ordering.head_and_tail(
        create_local_df(spark, [[None], [1]], "x int"), {"x": False}, 5
    )
    assert_rows(
        result_df,
        [
            (side, rank, x)
            for side in ("head", "tail")
            for rank, x in ((1, 1), (2, None))
        ],
    )


def test_distribution_statistics_match_known_values(spark):
    df = create_local_df(
        spark, enumerate([1, 2, 2, 3, 3, 20, None]), "id int, x int"
    ).selectExpr("*", "0 AS g")
    assert_rows(
        quantiles(df, "x", ["g"], {"a": 0.0, "b": 0.5, "c": 0.9, "d": 1.0}),
        [(0, 6, 1.0, 2.5, 11.5, 20.0)],
    )
    assert df.selectExpr(percentile_rank("x", 3)).first()[0] == 75
    assert_rows(
        distributions.find_outliers(df, "id", ["x"]), [("x", 5, 20.0, 0.5, 4.5)]
    )
    histogram_row = distributions.histograms(df, ["x"], []).first()
    assert histogram_row.log_scale and histogram_row.skew == pytest.approx(2.391305)
    assert_rows(distributions.normality(df, ["x"]), [("x", 6, *[None] * 5)])
    assert distributions.kernel_density(df, "g").isEmpty()


def test_correlations_of_tied_constant_and_all_null_columns(spark):
    df = create_local_df(
        spark, enumerate([10, 20, 20, 30]), "id int, a int"
    ).selectExpr("*", "exp(id) AS b", "0.1D AS c", "double(NULL) AS d")
    actual = {
        row[:2]: row[2:] for row in correlation_matrix(df, "id", list("abcd")).collect()
    }
    pearson = np.corrcoef([10, 20, 20, 30], np.exp(range(4)))[0, 1]
    assert actual["a", "b"] == pytest.approx(
        (4, pearson, np.corrcoef([1, 2.5, 2.5, 4], range(4))[0, 1])
    )
    assert (actual["a", "c"], actual["a", "d"], len(actual)) == (
        (4, None, None),
        (0, None, None),
        6,
    )
    assert_rows(pearson_matrix(df, ["a", "b"]), [("a", "b", 4, pearson)])


def test_columns_with_same_null_pattern_share_ranks(spark):
    exprs = (
        "sin(id)",
        "if(id % 7 = 0, NULL, id % 5)",
        "id % 11",
        "if(id % 7 = 0, NULL, cos(id))",
        "nullif(id % 9, 2)",
    )
    df = spark.range(200).selectExpr(
        "id", *(f"{expr} AS {name}" for expr, name in zip(exprs, "abcde"))
    )
    assert null_pattern_ids(df, list("abcde")) == [0, 1, 0, 1, 2]
    rows = df.collect()
    matrix = correlation_matrix(df, "id", list("abcde")).collect()
    assert len(matrix) == 10
    for a, b, n, _, spearman in matrix:
        x, y = zip(*((row[a], row[b]) for row in rows if None not in (row[a], row[b])))
        assert (n, spearman) == pytest.approx((len(x), correlation(x, y, ranked=True)))
    assert_rows(
        correlation_matrix(df.limit(0), "id", ["a", "b"]), [("a", "b", 0, None, None)]
    )


@pytest.mark.parametrize("n", [0, 1, 2, 5000])
def test_split_sizes_are_exact_regardless_of_search_depth(spark, n, monkeypatch):
    monkeypatch.setattr(sampling, "DIGITS_PER_SCAN", 1)
    ratios = {"test": Fraction(3, 10), "val": Fraction(1, 5)}
    actual = (
        sampling.holdout_split(spark.range(n), "id", ratios, seed=1)
        .groupBy("subset")
        .count()
        .collect()
    )
    expected = {
        0: {},
        1: {"test": 1},
        2: {"test": 1, "val": 1},
        5000: {"test": 1500, "val": 700, "train": 2800},
    }
    assert dict(actual) == expected[n]


def test_peer_median_intermediate_rows_scale_linearly_with_continuous_range_column(
    spark, monkeypatch
):
    row_counts = []
    running_totals = imputation.running_totals

    def running_totals_spy(df, *args):
        row_counts[-1] += df.count()
        return running_totals(df, *args)

    monkeypatch.setattr(imputation, "running_totals", running_totals_spy)
    for n in (800, 8000):
        row_counts.append(0)
        input_df = spark.range(n).selectExpr(
            "0 AS g", "sin(id) * 40 AS age", "if(id % 20 = 0, NULL, cos(id * id)) AS x"
        )
        imputation.peer_medians(input_df, "x", imputation.Peers("true", ("g",), "age"))
    assert row_counts[1] <= 10 * row_counts[0]


@pytest.mark.parametrize(
    ("lower", "upper", "fan_out"), [(-10, 10, 4), (None, -10, 32), (0, None, 400)]
)
def test_peer_imputation_with_continuous_range_column(
    spark, lower, upper, fan_out, monkeypatch
):
    monkeypatch.setattr(imputation, "FAN_OUT", fan_out)
    monkeypatch.setattr(imputation, "JOINED_CELLS", 6)
    rng = np.random.default_rng(0)
    rows = [
        (
            i,
            int(i % 5 == 0),
            rng.uniform(0, 80) if i % 11 else None,
            float(rng.integers(40)) if i % 3 else None,
        )
        for i in range(600)
    ]
    medians, modes = [], []
    for key, group, age, _ in rows[::3]:
        low, high = -np.inf if lower is None else lower, (
            np.inf if upper is None else upper
        )
        rows_in_range = [
            r
            for r in rows
            if age is None or (r[2] is not None and age + low <= r[2] <= age + high)
        ]
        values = sorted(
            r[3] for r in rows_in_range if r[1] == group and r[3] is not None
        )
        medians.append((key, np.median(values) if values else None, len(values)))
        modes.append(
            (key, Counter(values).most_common(1)[0][0] if values else None, len(values))
        )
    df = create_local_df(spark, rows, "id int, g int, age double, x double")
    criteria = imputation.Peers("true", ("g",), "age", lower, upper)
    for statistic, expected in (
        (imputation.peer_medians, medians),
        (imputation.peer_modes, modes),
    ):
        imputed_df = statistic(df, "x", criteria).fill(df, "id")
        assert_rows(
            imputed_df.where("n_peers IS NOT NULL").select("id", "x", "n_peers"),
            expected,
        )


def test_nearest_neighbours_with_ties_and_duplicate_points(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "CELL_ROWS", 20)
    monkeypatch.setattr(neighbours, "TILE_ROWS", 30)
    points = np.random.default_rng(0).integers(0, 6, (500, 3)).astype(float) + 1e6
    points[::3] = points[0]
    rows = [(i, point, 0, i % 4) for i, point in enumerate(points)]
    df = create_local_df(
        spark, rows, "id bigint, vector array<double>, label int, fold int"
    )
    expected = []
    for i, point in enumerate(points):
        candidates = sorted(
            (np.linalg.norm(point - points[j]), j) for j in range(500) if j % 4 != i % 4
        )
        expected += [
            (i, rank, j, distance, 0)
            for rank, (distance, j) in enumerate(candidates[:3], start=1)
        ]
    assert_rows(neighbours.nearest_neighbours(df, df, 3, apart="fold"), expected)


def test_centrality_matches_random_walk_steady_state(spark):
    weights = np.array([[1, 0.5, 0], [0.5, 1, 0.5], [0, 0.5, 1]])
    expected = np.ones(3) @ np.linalg.matrix_power(
        weights / weights.sum(axis=1, keepdims=True), 200
    )
    assert expected == pytest.approx([0.9, 1.2, 0.9])
    df = create_local_df(
        spark, [[np.linalg.cholesky(weights).tolist()]], "vectors array<array<double>>"
    )
    assert graphs.with_cosine_centrality(
        df, "vectors", to_numpy, []
    ).first().centrality == pytest.approx(expected)


def test_connected_components_of_long_permuted_path(spark):
    path = np.random.default_rng(0).permutation(500).tolist()
    rows = [
        (0, [*path, -7], path[:-1], path[1:]),
        (1, [], [], []),
        (2, [1, 2, None], [1, None], [5, 2]),
    ]
    df = create_local_df(
        spark, rows, "id int, nodes array<int>, a array<int>, b array<int>"
    )
    assert_rows(
        graphs.with_component_count(df, "nodes", "a", "b", ["id"]),
        [(0, 2), (1, 0), (2, 3)],
    )


def test_classification_metrics_match_known_values(spark):
    counts_df = confusion_counts(
        create_local_df(
            spark, [(0, 0), (0, 0), (0, 1), (1, 1)], "label int, predicted int"
        )
    )
    assert_rows(
        class_scores(counts_df).select("class", "recall"), [(0, 2 / 3), (1, 1.0)]
    )
    assert_rows(overall_scores(counts_df), [(0.75, 11 / 15)])


def test_fitted_stages_transform_unseen_data(spark):
    schema = "x double, flat double, pair string, many string"
    train_df = create_local_df(
        spark,
        [(1.0, 0.1, "b", "p"), (3.0, 0.1, "a", "q.r"), (None, 0.1, "a", "s")],
        schema,
    )
    test_df = create_local_df(
        spark, [(5.0, 1.1, "b", "q.r"), (2.0, 0.1, "unseen", "unseen")], schema
    )
    for estimator in (Standardizer(["x", "flat"]), CategoryEncoder(["pair", "many"])):
        test_df = estimator.fit(train_df).transform(test_df)
    assert test_df.columns[4:] == ["many_p", "many_q.r", "many_s"]
    assert_rows(
        test_df, [(3.0, 1.0, 1, "q.r", 0, 1, 0), (0.0, 0.0, None, "unseen", 0, 0, 0)]
    )


def test_oversized_vocabulary_raises_instead_of_truncating(spark):
    with pytest.raises(SizeLimitExceededError):
        distinct_levels(spark.range(20_000), "id")


def test_skewed_value_is_excluded_from_rank_join(spark):
    df = spark.range(3000).selectExpr(
        "id", "if(id % 3 = 0, id, 0) AS a", "sin(id) AS b"
    )
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        matrix_df = correlation_matrix(df, "id", ["a", "b"])
        (actual,) = matrix_df.collect()
    _, a, b = zip(*df.collect())
    assert actual.spearman == pytest.approx(correlation(a, b, ranked=True))

    plan_nodes = [matrix_df._jdf.queryExecution().executedPlan()]
    join_row_counts = []
    for node in plan_nodes:
        plan_nodes += [node.children().apply(i) for i in range(node.children().size())]
        if node.nodeName() == "SortMergeJoin":
            join_row_counts.append(node.metrics().apply("numOutputRows").value())
    assert max(join_row_counts) == 2 * 3000 - a.count(0)
