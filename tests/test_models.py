"""Test the trainers against finite differences, MLlib and each other."""

import json
from dataclasses import replace

import numpy as np
import pytest
from pyspark import RDD
from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression
from pyspark.ml.functions import array_to_vector

from tallyforge.models import blocks, forests, networks, trees
from tallyforge.models.families import FAMILIES
from tallyforge.models.linear import MarginLearner, RadialKernel, fit_with_evidence
from tallyforge.models.moments import Moments, grouped_moments
from tallyforge.models.networks import Network, NetworkLearner, train_networks
from tallyforge.models.selection import fit_all
from tallyforge.models.stages import from_state, to_state
from tallyforge.models.text_encoder import PairSimilarity
from tallyforge.models.training import FitSpec, TrainingSet
from tallyforge.models.trees import TreeParams
from tallyforge.runtime import concurrently, create_local_df

RNG = np.random.default_rng(0)
X = RNG.integers(-4, 5, (600, 3)).astype(float)
Y = (X[:, 0] + X[:, 1] ** 2 / 3 + RNG.normal(size=600) > 2).astype(int)


def make_training_set(spark, labels=Y, x=X) -> TrainingSet:
    rows = [(i, features, y, i % 3) for i, (features, y) in enumerate(zip(x, labels))]
    return TrainingSet(
        create_local_df(
            spark, rows, "id int, features array<double>, label int, fold int"
        ),
        3,
        3,
    )


@pytest.fixture
def many_partitions(monkeypatch):
    monkeypatch.setattr(blocks, "MAX_PARTITION_VALUES", 400)
    monkeypatch.setattr(blocks, "FAN_IN", 3)


def numeric_gradient(loss_fn, parameters: np.ndarray) -> np.ndarray:
    steps = np.eye(parameters.size).reshape(-1, *parameters.shape) * 1e-6
    partials = [
        (loss_fn(parameters + step) - loss_fn(parameters - step)) / 2e-6
        for step in steps
    ]
    return np.reshape(partials, parameters.shape)


@pytest.mark.parametrize("activation", ["relu", "sigmoid", "linear"])
@pytest.mark.parametrize(
    ("loss", "outputs"),
    [("squared", 1), ("absolute", 1), ("logistic", 1), ("softmax", 2)],
)
def test_network_gradient(activation, loss, outputs):
    parameters = np.random.default_rng(1).normal(size=16 + 5 * outputs)
    network = Network(
        (3, 4, outputs),
        activation,
        loss,
        True,
        parameters,
        X.mean(axis=0),
        X.std(axis=0),
    )

    def total_loss(candidate):
        return (
            replace(network, parameters=candidate).losses(X, Y)
            + 0.1 * (candidate[:12] ** 2).sum()
        ).sum()

    assert network.gradient(X, Y, penalty=0.1) == pytest.approx(
        numeric_gradient(total_loss, parameters), abs=1e-4
    )


def test_similarity_gradient():
    rng = np.random.default_rng(1)
    pairs = rng.normal(size=(20, 8))
    parameters = rng.normal(size=(2, 2, 4))
    pairs[0, :4] = 0

    def total_loss(candidate):
        return (
            (PairSimilarity(candidate[0].T, candidate[1]).predict(pairs) - Y[:20]) ** 2
        ).sum()

    gradient = PairSimilarity(parameters[0].T, parameters[1]).gradient(pairs, Y[:20])
    assert gradient == pytest.approx(numeric_gradient(total_loss, parameters), abs=1e-6)


@pytest.mark.usefixtures("many_partitions")
def test_moments_merge_across_partitions_and_groups_without_precision_loss(spark):
    df = make_training_set(spark).rows.repartition(7)
    merged = Moments.merge(
        grouped_moments(
            df, "transform(features, x -> x + 1e8)", ["fold", "label"]
        ).values()
    )
    assert merged.n == 600 and merged.mean - 1e8 == pytest.approx(
        X.mean(axis=0), abs=1e-6
    )
    assert merged.variance == pytest.approx(X.var(axis=0))


@pytest.mark.usefixtures("many_partitions")
def test_updated_blocks_survive_cache_eviction(spark, monkeypatch):
    monkeypatch.setattr(blocks, "UPDATES_PER_CHECKPOINT", 2)
    with make_training_set(spark).blocks() as data_blocks:
        for step in range(1, 4):
            data_blocks.update(lambda block: {"features": block["features"] + 1})
            assert (
                data_blocks.reduce(lambda block: block["features"].sum())
                == (X + step).sum()
            )
            for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
                cached_rdd.unpersist()


def test_large_partial_sums_are_merged_before_collect(spark, monkeypatch):
    collected, collect = [], RDD.collect
    monkeypatch.setattr(
        RDD, "collect", lambda rdd: collected.append(collect(rdd)) or collected[-1]
    )
    monkeypatch.setattr(blocks, "MAX_PARTITION_VALUES", X.size / 12)
    large_array = np.random.default_rng(1).random(50_000)
    with make_training_set(spark).blocks(rows=20) as data_blocks:
        first, second = (
            data_blocks.reduce(lambda block: large_array * len(block["label"]))
            for _ in range(2)
        )
    assert (
        data_blocks.partitions == 12
        and np.array_equal(first, second)
        and np.allclose(second, large_array * len(X))
    )
    assert sum(len(payload) for _, payload in collected[-1]) < 1.1 * large_array.nbytes


def test_small_partial_sums_are_merged_after_cumulative_size_limit(spark, monkeypatch):
    collected, collect = [], RDD.collect
    monkeypatch.setattr(
        RDD, "collect", lambda rdd: collected.append(collect(rdd)) or collected[-1]
    )
    monkeypatch.setattr(blocks, "MAX_PARTITION_VALUES", X.size / 6)
    monkeypatch.setattr(blocks, "MAX_UNMERGED_TOTAL", 60_000)
    small_array = np.random.default_rng(1).random(1000)
    with make_training_set(spark).blocks(rows=20) as data_blocks:
        sums = [
            data_blocks.reduce(lambda block: small_array * len(block["label"]))
            for _ in range(4)
        ]
    assert list(map(len, collected)) == [6, 6, 1, 1] and all(
        np.array_equal(total, sums[0]) for total in sums
    )


def test_large_partial_sums_are_merged_on_executors_when_partitions_exceed_fan_in(
    spark, monkeypatch
):
    monkeypatch.setattr(blocks, "MAX_PARTITION_VALUES", X.size / 12)
    monkeypatch.setattr(blocks, "FAN_IN", 4)
    large_array = np.random.default_rng(1).random(50_000)
    driver_calls = []

    def combine(left, right):
        driver_calls.append(None)
        return left + right

    with make_training_set(spark).blocks(rows=20) as data_blocks:
        first = data_blocks.reduce(
            lambda block: large_array * len(block["label"]), combine
        )
        driver_calls.clear()
        second = data_blocks.reduce(
            lambda block: large_array * len(block["label"]), combine
        )
    assert (
        not driver_calls
        and np.array_equal(first, second)
        and np.allclose(second, large_array * len(X))
    )


@pytest.mark.usefixtures("many_partitions")
def test_distributed_training_matches_single_node_adam(spark):
    learner = NetworkLearner(
        (4,), "squared", epochs=3, rate=0.01, biased=False, start_range=1.0
    )
    (history,) = train_networks(make_training_set(spark), [FitSpec(learner)])
    network, m, v = history[0], 0, 0
    for step in (1, 2, 3):
        gradient = network.gradient(X, Y) / len(X)
        m = 0.9 * m + 0.1 * gradient
        v = 0.999 * v + 0.001 * gradient**2
        update = 0.01 * m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
        network = replace(network, parameters=network.parameters - update)
    assert history[-1].parameters == pytest.approx(network.parameters)


@pytest.mark.parametrize("batch_rows", [None, 50])
def test_losses_are_recorded_per_epoch_and_validation_data_does_not_affect_training(
    spark, monkeypatch, batch_rows
):
    monkeypatch.setattr(networks, "ROWS_BETWEEN_AVERAGES", 200)
    data = make_training_set(spark)
    fits = [FitSpec(NetworkLearner((4,), "squared", 2, 0.01, batch_rows=batch_rows))]
    (baseline,), (history,) = train_networks(data, fits), train_networks(
        data, fits, make_training_set(spark, 1 - Y).rows
    )
    assert (
        history[-1].parameters == pytest.approx(baseline[-1].parameters)
        and baseline.losses[-1].held_out is None
    )
    expected = [
        (epoch, net.losses(X, Y).mean(), net.losses(X, 1 - Y).mean())
        for epoch, net in enumerate(history)
    ]
    assert len(expected) == 3 and np.array(history.losses) == pytest.approx(
        np.array(expected)
    )


def test_decision_tree_and_logistic_regression_match_mllib(spark):
    data = make_training_set(spark)
    vectors_df = data.rows.withColumn("features", array_to_vector("features"))
    mllib_estimators = {
        FAMILIES["decision_tree"](depth=3): DecisionTreeClassifier(maxDepth=3),
        FAMILIES["decision_tree"](
            depth=3, criterion="entropy", min_leaf=40
        ): DecisionTreeClassifier(
            maxDepth=3, impurity="entropy", minInstancesPerNode=40
        ),
        MarginLearner(c=0.1, tolerance=1e-12): LogisticRegression(
            regParam=1 / 60, standardization=False, tol=1e-10
        ),
    }
    for model, estimator in zip(
        fit_all(data, list(map(FitSpec, mllib_estimators))), mllib_estimators.values()
    ):
        expected = (
            estimator.fit(vectors_df).transform(vectors_df).orderBy("id").collect()
        )
        assert ((model.predict(X) > 0.5) == [row.prediction for row in expected]).all()
    assert model.predict(X) == pytest.approx(
        [row.probability[1] for row in expected], abs=1e-5
    )


@pytest.mark.parametrize("variant", ["SAMME", "SAMME.R"])
def test_adaboost_matches_sample_weighted_reference(spark, variant):
    weights, score, signs = np.ones(len(X)), 0, 2 * Y - 1

    def predict_stump(is_left):
        return np.where(
            is_left,
            *(
                np.average(Y[side], weights=weights[side])
                for side in (is_left, ~is_left)
            ),
        )

    for _ in range(5):
        stumps = (
            predict_stump(column <= threshold)
            for column in X.T
            for threshold in range(-4, 4)
        )
        proba = min(stumps, key=lambda p: weights @ (p * (1 - p)))
        error = np.average((proba > 0.5) != Y, weights=weights)
        step = (
            np.sign(proba - 0.5) * np.log(1 / error - 1)
            if variant == "SAMME"
            else np.log(proba / (1 - proba))
        )
        score, weights = score + 0.5 * step, weights * np.exp(-0.5 * step * signs / 2)
    (model,) = fit_all(
        make_training_set(spark),
        [FitSpec(FAMILIES["adaboost"](trees=5, rate=0.5, variant=variant))],
    )
    assert model.predict(X) == pytest.approx(1 / (1 + np.exp(-score)))


def test_gradient_boosting_matches_reference_trees_fit_on_residuals(spark):
    score = np.full(len(X), np.log(Y.mean() / (1 - Y.mean())))

    def fit_predict_tree(mask, p, depth):
        splits = [
            (mask & (x <= threshold), mask & (x > threshold))
            for x in X.T
            for threshold in np.unique(x[mask])[:-1]
        ]
        if not depth or not splits:
            return mask * (Y - p)[mask].sum() / (p * (1 - p))[mask].sum()
        best_split = min(
            splits,
            key=lambda split: sum(side.sum() * (Y - p)[side].var() for side in split),
        )
        return sum(fit_predict_tree(side, p, depth - 1) for side in best_split)

    for _ in range(4):
        score = score + 0.3 * fit_predict_tree(
            np.ones(len(X), bool), 1 / (1 + np.exp(-score)), 2
        )
    (model,) = fit_all(
        make_training_set(spark),
        [FitSpec(FAMILIES["gradient_boosting"](trees=4, rate=0.3, depth=2))],
    )
    assert model.predict(X) == pytest.approx(1 / (1 + np.exp(-score)))


def test_lookahead_and_deferred_updates_reduce_scans_without_changing_trees(
    spark, monkeypatch
):
    x = np.c_[X[:, 0] > 0, X[:, 0] > 2, X[:, 1]].astype(float)
    learners = [
        FAMILIES["gradient_boosting"](trees=6, depth=4, min_leaf=5, feature_share=frac)
        for frac in (0.4, 0.7)
    ]
    data = make_training_set(spark, x=x)
    fits = [FitSpec(learner, fold) for learner in learners for fold in (0, 1)]
    scans, reduce = [], blocks.Blocks.reduce
    monkeypatch.setattr(
        blocks.Blocks, "reduce", lambda *args: scans.append(None) or reduce(*args)
    )
    optimized_models = fit_all(data, fits)
    n_optimized_scans = len(scans)
    monkeypatch.setattr(trees, "MAX_FEATURES_AHEAD", 0)
    monkeypatch.setattr(forests, "SCANS_PER_UPDATE", 1)
    for optimized, baseline in zip(optimized_models, fit_all(data, fits)):
        for tree, expected in zip(optimized.trees, baseline.trees, strict=True):
            assert np.array_equal(tree.feature, expected.feature) and np.array_equal(
                tree.threshold, expected.threshold
            )
            assert tree.value == pytest.approx(expected.value)
    assert n_optimized_scans < 0.7 * (len(scans) - n_optimized_scans)


def test_extra_trees_sample_thresholds_uniformly_within_node_range(spark):
    x = np.exp(X + np.random.default_rng(1).random(X.shape))
    (model,) = fit_all(
        make_training_set(spark, x=x),
        [FitSpec(forests.Bagging(TreeParams(3, "gini", "random", 1), trees=40))],
    )
    fractions = []
    for tree in model.trees:
        nodes = [(0, np.ones(len(x), bool))]
        for node, mask in nodes:
            assert tree.value[node] == pytest.approx(Y[mask].mean())
            if np.isfinite(threshold := tree.threshold[node]):
                column = x[:, tree.feature[node]]
                fractions.append(
                    (threshold - column[mask].min()) / np.ptp(column[mask])
                )
                nodes += [
                    (tree.left[node], mask & (column <= threshold)),
                    (tree.left[node] + 1, mask & (column > threshold)),
                ]
    assert (
        len(set(fractions)) == len(fractions) > 150
        and 0 < min(fractions)
        and max(fractions) < 1
    )
    assert np.sort(fractions) == pytest.approx(
        np.linspace(0, 1, len(fractions)), abs=0.12
    )


def test_bin_edges_are_quantiles_of_training_folds(spark):
    x = np.c_[X[:, :2], np.random.default_rng(2).exponential(size=len(X))]
    grid = forests.quantile_grids(make_training_set(spark, x=x), [(0, 10)])[0, 10]
    assert grid.values[grid.feature == 0].tolist() == list(range(-4, 5))
    assert (
        grid.values[grid.feature == 2].tolist()
        == sorted(np.delete(x[:, 2], np.s_[::3]))[39::40]
    )


def test_models_are_independent_of_partition_count(spark, monkeypatch):
    learners = [
        forests.Bagging(TreeParams(2, features=1), trees=14, resample=True),
        forests.Bagging(
            TreeParams(2, splitter="random", features=2), trees=14, resample=True
        ),
        FAMILIES["gradient_boosting"](trees=3, depth=1),
        FAMILIES["adaboost"](trees=4),
        FAMILIES["neural_net"](epochs=2),
    ]
    fits = [FitSpec(learner, held_out=1) for learner in learners]
    predictions = []
    monkeypatch.setattr(forests, "ROWS_PER_BLOCK", 30)
    monkeypatch.setattr(networks, "ROWS_BETWEEN_AVERAGES", 30)
    monkeypatch.setattr(blocks, "UPDATES_PER_CHECKPOINT", 2)
    for n_partitions in (2, 16):
        monkeypatch.setattr(blocks, "MAX_PARTITION_VALUES", X.size / n_partitions)
        predictions.append(
            np.array(
                [model.predict(X) for model in fit_all(make_training_set(spark), fits)]
            )
        )
    assert predictions[0] == pytest.approx(predictions[1])


def test_network_stops_early_when_loss_converges(spark):
    (history,) = train_networks(
        make_training_set(spark), [FitSpec(FAMILIES["neural_net"]())]
    )
    losses = [network.losses(X, Y).mean() for network in history]
    assert (
        5 < len(history) < 200
        and losses[-1] < losses[0] / 2
        and np.ptp(losses[-3:]) < 0.01
    )


def test_evidence_matches_full_kernel_laplace_approximation(spark):
    x = X.clip(-1, 1)
    learner = MarginLearner(
        c=4.0,
        kernel=RadialKernel(0.3, landmarks=600, standardize=False),
        tolerance=1e-12,
    )
    ((model, evidence),) = fit_with_evidence(
        make_training_set(spark, x=x), [FitSpec(learner)]
    )
    kernel = 4 * np.exp(-0.3 * ((x[:, None] - x) ** 2).sum(axis=2))
    p = model.predict(x)
    log_joint = np.log(np.where(Y, p, 1 - p)).sum() - (Y - p) @ kernel @ (Y - p) / 2
    assert evidence == pytest.approx(
        log_joint - np.linalg.slogdet(np.eye(len(x)) + kernel * p * (1 - p))[1] / 2,
        rel=1e-5,
    )


def test_rbf_kernel_learns_spherical_decision_boundary(spark):
    labels = (np.linalg.norm(X, axis=1) < 4.3).astype(int)
    learners = [
        MarginLearner("hinge"),
        MarginLearner("hinge", kernel=RadialKernel(0.5)),
    ]
    linear, rbf = fit_all(
        make_training_set(spark, labels),
        [FitSpec(learner, held_out=0) for learner in learners],
    )
    assert ((linear.predict(X[::3]) > 0.5) == labels[::3]).mean() < 0.7
    assert ((rbf.predict(X[::3]) > 0.5) == labels[::3]).mean() > 0.9


def test_models_ignore_held_out_rows_and_round_trip_through_json(spark):
    fits = [
        FitSpec(learner(), held_out=0)
        for family, learner in FAMILIES.items()
        if family != "nearest_neighbors"
    ]
    held_out = np.arange(len(Y)) % 3 == 0
    perturbed = make_training_set(
        spark,
        np.where(held_out, 1 - Y, Y),
        np.where(held_out[:, None], 1.7 * X + 0.1, X),
    )
    results = concurrently(
        spark,
        lambda: fit_all(make_training_set(spark), fits),
        lambda: fit_all(perturbed, fits),
    )
    for baseline_model, perturbed_model in zip(*results):
        reloaded = from_state(json.loads(json.dumps(to_state(perturbed_model))))
        assert reloaded.predict(X) == pytest.approx(baseline_model.predict(X))
