"""Tests that large-table training optimisations read less data and produce the same models."""

import numpy as np
import pytest
from pyspark import RDD

from tallyforge.models import blocks, forests, networks
from tallyforge.models.families import FAMILIES
from tallyforge.models.networks import NetworkLearner
from tallyforge.models.row_sets import RankedRows
from tallyforge.models.selection import fit_all
from tallyforge.models.training import FitSpec
from tallyforge.models.trees import TreeParams
from tests.test_models import X, make_training_set


def assert_same_trees(actual, expected):
    for actual_model, expected_model in zip(actual, expected, strict=True):
        for tree, ref_tree in zip(
            actual_model.trees, expected_model.trees, strict=True
        ):
            assert np.array_equal(tree.feature, ref_tree.feature) and np.array_equal(
                tree.threshold, ref_tree.threshold
            )
            assert tree.value == pytest.approx(ref_tree.value)


@pytest.fixture
def received(monkeypatch) -> list[int]:
    """Record the size in bytes of each block scan result collected to the driver."""
    sizes, original_collect = [], RDD.collect

    def spy_collect(rdd):
        results = original_collect(rdd)
        sizes.extend(len(payload) for _, payload in results)
        return results

    monkeypatch.setattr(RDD, "collect", spy_collect)
    return sizes


def test_row_set_split_counts_and_ranges_match_boolean_masks():
    rng = np.random.default_rng(0)
    x = np.c_[
        rng.normal(size=700),
        rng.integers(0, 2, 700),
        np.full(700, 3.0),
        np.arange(700) % 256,
    ]
    ranked = RankedRows.of(x)
    train_mask = rng.random(700) < 0.8
    features = np.array([0, 0, 0, 1, 2, 3])
    thresholds = np.array([-9, x[5, 0], 9, 0.5, 3, 254])
    row_sets = ranked.split(
        ranked.roots(train_mask, len(features)), features, thresholds
    )
    masks = [
        train_mask & ((x[:, f] > t) == is_right)
        for f, t in zip(features, thresholds)
        for is_right in (False, True)
    ]
    assert np.array_equal(
        np.bincount(row_sets.node, np.bitwise_count(row_sets.bits), len(masks)),
        np.sum(masks, axis=1),
    )
    for feature, column in enumerate(x.T):
        expected = [
            (node, column[mask].min(), column[mask].max())
            for node, mask in enumerate(masks)
            if mask.any()
        ]
        assert sorted(zip(*ranked.extremes(row_sets, feature))) == expected


def test_extra_trees_from_row_sets_match_row_wise_training(spark, monkeypatch):
    data = make_training_set(
        spark,
        x=np.c_[X[:, 0] > 0, X[:, 1], np.random.default_rng(1).normal(size=len(X))],
    )
    tree_params = TreeParams(6, "gini", "random", 1), TreeParams(
        5, "entropy", "random", min_leaf=9
    )
    specs = [
        FitSpec(forests.Bagging(params, trees=7), fold)
        for params in tree_params
        for fold in (-1, 2)
    ]
    monkeypatch.setattr(forests, "ROWS_PER_BLOCK", 150)
    assert all(spec.learner.is_counted for spec in specs)
    row_set_models = fit_all(data, specs)
    monkeypatch.setattr(forests.Bagging, "is_counted", False)
    assert_same_trees(row_set_models, fit_all(data, specs))


def test_boosting_on_preaggregated_rows_produces_same_trees(spark, monkeypatch):
    data = make_training_set(spark, x=X + np.random.default_rng(1).random(X.shape))
    learners = (
        forests.GradientBoosting(
            TreeParams(3, "squared_error", features=2, min_leaf=20, bins=4), trees=5
        ),
        forests.AdaBoost(TreeParams(1, bins=3), trees=9),
    )
    specs = [FitSpec(learner, fold) for learner in learners for fold in (-1, 0)]
    baseline_models = fit_all(data, specs)
    row_counts = []
    pack = blocks.Blocks.pack
    monkeypatch.setattr(forests, "MIN_TALLIED_ROWS", 0)
    monkeypatch.setattr(forests, "ROWS_PER_BLOCK", 1)
    monkeypatch.setattr(
        blocks.Blocks,
        "pack",
        lambda df, *args: row_counts.append(df.count()) or pack(df, *args),
    )
    preaggregated_models = fit_all(data, specs)
    assert_same_trees(preaggregated_models, baseline_models)
    assert [model.start for model in preaggregated_models] == [
        model.start for model in baseline_models
    ]
    assert len(row_counts) == 1 and row_counts[0] <= 2 * 2 * (4**3 + 3**3) < len(X)


def test_executor_side_split_selection_produces_same_trees(
    spark, monkeypatch, received
):
    data = make_training_set(spark, x=X + np.random.default_rng(1).random(X.shape))
    specs = [
        FitSpec(
            forests.GradientBoosting(
                TreeParams(3, "squared_error", features=2), trees=2
            ),
            held_out=0,
        )
    ]
    monkeypatch.setattr(forests, "ROWS_PER_BLOCK", 200)
    monkeypatch.setattr(blocks, "MAX_PARTITION_VALUES", X.size / 3)
    driver_side_models = fit_all(data, specs)
    assert max(received) > 4000
    received.clear()
    monkeypatch.setattr(blocks, "MAX_UNMERGED_BYTES", 0)
    assert_same_trees(fit_all(data, specs), driver_side_models)
    assert max(received) < 2000


def test_kernel_fit_merges_hessians_before_collect_from_first_iteration(
    spark, monkeypatch, received
):
    data = make_training_set(spark)
    specs = [
        FitSpec(FAMILIES["gaussian_process"](iterations=1), fold) for fold in range(3)
    ]
    monkeypatch.setattr(blocks, "MAX_PARTITION_VALUES", X.size / 4)
    packed = data.blocks(rows=150)
    monkeypatch.setattr(data, "blocks", lambda effort: packed)
    fit_all(data, specs)
    assert packed.partitions == 4 and len(received) == 2


@pytest.mark.parametrize(("loss", "outputs"), [("logistic", 1), ("softmax", 2)])
def test_batched_networks_match_individually_trained_networks(
    spark, monkeypatch, loss, outputs
):
    learner = NetworkLearner(
        (5, 4), loss, 3, 0.01, outputs, penalty=0.01, batch_rows=64
    )
    data = make_training_set(spark)
    specs = [FitSpec(learner, fold) for fold in (-1, 0, 1)]
    batched_models = fit_all(data, specs)
    monkeypatch.setattr(networks, "NETWORKS_PER_STACK", 1)
    for batched, individual in zip(batched_models, fit_all(data, specs), strict=True):
        assert batched.parameters == pytest.approx(individual.parameters, rel=1e-9)
