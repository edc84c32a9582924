"""Tree ensembles for 0/1 labels: bagging, extremely randomised trees, gradient boosting and AdaBoost.

Training rows stay distributed. Each aggregation grows every tree by one or two levels and is shared by all folds,
trials and bagged trees in a search. Bin edges are exact quantiles of each fit's training rows. Randomness derives from
the seed, tree index and row key, so a model is independent of partitioning and of other models fitted with it.

Boosting scans the data hundreds of times. When splits fall only on bin edges, rows with the same bins and label always
get the same leaf and prediction, so large datasets are pre-aggregated into counts, which yield the same sums.
"""

import math
from collections import ChainMap, defaultdict
from collections.abc import Callable, Collection, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import batched, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyforge.functions.literals import literal
from tallyforge.models.blocks import Block, Blocks
from tallyforge.models.row_sets import RankedRows
from tallyforge.models.stages import sigmoid, storable
from tallyforge.models.training import FitSpec, TrainingSet
from tallyforge.models.trees import (
    TARGET,
    WEIGHT,
    ReducedQuery,
    Grid,
    Sapling,
    Scans,
    TreeParams,
    Tree,
    combine_answers,
    run_with_shared_scans,
)
from tallyforge.operators.batches import to_arrow, to_numpy
from tallyforge.operators.bootstrap import poisson_bootstrap_weights
from tallyforge.operators.ordering import running_totals
from tallyforge.runtime import concurrently, materialize_with_total, spread, sql

# Larger blocks cost less per row. Once there are enough blocks to spread across tasks, block size grows up to a limit.
ROWS_PER_BLOCK = 4096
TARGET_BLOCKS = 24
MAX_ROWS_PER_BLOCK = 32768

# Pre-aggregate inputs with at least this many rows, and use the result if it is at most this fraction of the input.
MIN_TALLIED_ROWS = 100_000
MAX_AGGREGATED_FRACTION = 0.5

# Number of trees a forest grows at once, which bounds the size of each scan's result.
TREES_PER_SCAN = 20
# Persisting predictions re-caches every block, so new trees are shipped with up to this many scans first.
SCANS_PER_UPDATE = 8

# (held-out fold, number of bins)
Binning = tuple[int, int]
# (fit index, binning, tree) for a tree whose predictions are not cached yet.
NewTree = tuple[int, Binning, Tree]


@storable
@dataclass(frozen=True)
class Forest:
    """A tree ensemble. Predictions are averaged or, if `start` is set, added to it as log odds."""

    trees: list[Tree]
    start: float | None = None

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Return the probability of label 1."""
        total = sum((tree.predict(x) for tree in self.trees), np.zeros(len(x)))
        return (
            np.clip(total / len(self.trees), 0, 1)
            if self.start is None
            else sigmoid(self.start + total)
        )


@dataclass(frozen=True)
class Bagging:
    """Independent trees, each fitted on all rows or a Poisson bootstrap sample. One tree is a plain decision tree."""

    rules: TreeParams
    trees: int = 1
    resample: bool = False

    @property
    def is_counted(self) -> bool:
        """Whether the trees need only feature ranges and unweighted row counts."""
        return self.rules.splitter == "random" and not self.resample

    def fit(
        self, grid: Grid, seed: int, add_predictions: Callable[[Tree], None]
    ) -> Scans[Forest]:
        """Grow the trees in batches that share scans."""
        stats_fn = partial(_bagging_stats, self.resample, seed)
        trees: list[Tree] = []
        for tree_ids in batched(range(self.trees), TREES_PER_SCAN):
            builders = [
                Sapling(partial(stats_fn, tree_id), self.rules, [seed, tree_id])
                for tree_id in tree_ids
            ]
            if self.is_counted:
                scans = Sapling.grow_by_counts(builders, len(grid.first_bin))
            else:
                scans = run_with_shared_scans(
                    [builder.grow(grid) for builder in builders]
                )
            trees += [builder.tree for builder in (yield from scans)]
        return Forest(trees)


@dataclass(frozen=True)
class GradientBoosting:
    """Regression trees fitted to the gradient of the logistic loss, with a Newton step per leaf (Friedman, 2001)."""

    rules: TreeParams
    trees: int = 100
    rate: float = 0.1

    def fit(
        self, grid: Grid | None, seed: int, add_predictions: Callable[[Tree], None]
    ) -> Scans[Forest]:
        """Grow the trees sequentially, starting from the log odds of the labels."""
        ((negatives, positives),) = yield [
            lambda view: np.bincount(view["label"], view["copies"] * view["seen"], 2)
        ]
        base_log_odds = float(np.log(max(positives, 0.5) / max(negatives, 0.5)))
        stats_fn = partial(_gradient_stats, base_log_odds)
        trees: list[Tree] = []
        for tree_id in range(self.trees):
            tree = (
                yield from Sapling(stats_fn, self.rules, [seed, tree_id]).grow(grid)
            ).tree
            trees.append(replace(tree, value=self.rate * tree.value))
            add_predictions(trees[-1])
        return Forest(trees, base_log_odds)


@dataclass(frozen=True)
class AdaBoost:
    """Shallow trees fitted on rows reweighted by 'SAMME' or 'SAMME.R' (Zhu, Zou, Rosset and Hastie, 2009)."""

    rules: TreeParams = TreeParams(depth=1)
    trees: int = 50
    rate: float = 1.0
    variant: str = "SAMME.R"

    def fit(
        self, grid: Grid | None, seed: int, add_predictions: Callable[[Tree], None]
    ) -> Scans[Forest]:
        """Grow the trees sequentially, stopping early if one is perfect or no better than chance."""
        trees: list[Tree] = []
        for tree_id in range(self.trees):
            builder = yield from Sapling(
                _adaboost_stats, self.rules, [seed, tree_id]
            ).grow(grid)
            leaves = builder.sums[:, np.isinf(builder.tree.threshold)]
            error = np.minimum(leaves[TARGET], leaves[WEIGHT] - leaves[TARGET]).sum()
            weight = leaves[WEIGHT].sum()
            if error >= weight * (0.5 - 1e-12):
                break
            proba = builder.tree.value
            if self.variant == "SAMME":
                proba = np.where(proba > 0.5, 1 - error / weight, error / weight)
            proba = np.clip(proba, 1e-9, 1 - 1e-9)
            trees.append(
                replace(builder.tree, value=self.rate * np.log(proba / (1 - proba)))
            )
            add_predictions(trees[-1])
            if error <= 1e-12 * weight:
                break
        return Forest(trees, 0.0)


def fit_forests(data: TrainingSet, fits: Sequence[FitSpec]) -> list[Forest]:
    """Fit tree ensembles using shared scans. An ensemble with no training rows always predicts probability 0.5."""
    binnings = [(fit.held_out, fit.learner.rules.bins) for fit in fits]
    grids = quantile_grids(data, set(binnings))

    def fit_one(number: int, new_trees: list[NewTree]) -> Scans[Forest]:
        fit, binning = fits[number], binnings[number]
        if binning not in grids:
            return Forest([], 0.0)
        scans = fit.learner.fit(
            grids[binning],
            data.seed,
            lambda tree: new_trees.append((number, binning, tree)),
        )
        results = None
        try:
            while True:
                results = yield [
                    (number, binning, query) for query in scans.send(results)
                ]
        except StopIteration as stop:
            return stop.value

    def fit_group(
        fit_ids: list[int], blocks: Blocks, encode: Callable[[Block], Block]
    ) -> dict[int, Forest]:
        new_trees: list[NewTree] = []
        with blocks:
            blocks.update(encode)
            scans = run_with_shared_scans(
                [fit_one(fit_id, new_trees) for fit_id in fit_ids]
            )
            return dict(zip(fit_ids, _run_scans(scans, blocks, new_trees)))

    def fit_on_rows(fit_ids: list[int]) -> dict[int, Forest]:
        with_ranks = any(
            fits[fit_id].learner.is_counted for fit_id in fit_ids if fit_id in bagged
        )
        blocks = data.blocks(effort=4 * len(fit_ids), rows=_block_rows(data.size))
        return fit_group(fit_ids, blocks, partial(_encode, grids, with_ranks))

    def fit_on_counts(fit_ids: list[int]) -> dict[int, Forest]:
        used_grids = {
            binning: grids[binning]
            for binning in sorted(grids.keys() & {binnings[i] for i in fit_ids})
        }
        counts_df, size = materialize_with_total(_tally(data, used_grids))
        if not 0 < size <= MAX_AGGREGATED_FRACTION * data.size * len(used_grids):
            return fit_on_rows(fit_ids)
        effort = 4 * len(fit_ids) / len(used_grids)
        block_size = _block_rows(size // len(used_grids)) * len(used_grids)
        blocks = Blocks.pack(counts_df, "id", size, data.width, effort, block_size)
        return fit_group(fit_ids, blocks, partial(_encode_aggregated, used_grids))

    # Bagging needs a few expensive scans and boosting many cheap ones. Run them separately so neither blocks the other.
    bagged = [
        fit_id for fit_id, fit in enumerate(fits) if isinstance(fit.learner, Bagging)
    ]
    boosted = sorted(set(range(len(fits))) - set(bagged))
    aggregatable = [
        fit_id for fit_id in boosted if fits[fit_id].learner.rules.splitter != "random"
    ]
    aggregated = aggregatable if data.size >= MIN_TALLIED_ROWS else []
    groups = (
        (fit_on_rows, bagged),
        (fit_on_rows, sorted(set(boosted) - set(aggregated))),
        (fit_on_counts, aggregated),
    )
    forests = ChainMap(
        *concurrently(
            data.spark,
            *(partial(fit_fn, fit_ids) for fit_fn, fit_ids in groups if fit_ids),
        )
    )
    return [forests[fit_id] for fit_id in range(len(fits))]


def quantile_grids(
    data: TrainingSet, binnings: Collection[Binning]
) -> dict[Binning, Grid]:
    """Compute bin edges for each binning from the rows outside its held-out fold, omitting binnings with no such rows.

    Low-cardinality features get one bin per distinct value. All others get approximately equal-frequency bins.
    """
    exploded_df = data.rows.selectExpr(
        "fold", "posexplode(features) AS (feature, value)"
    )
    counts_df = sql(
        f"""
        SELECT binning[0] AS held_out, binning[1] AS bins, feature, value, sum(n) AS n, 1 AS kind
        FROM (SELECT fold, feature, value, count(*) AS n FROM cells GROUP BY ALL)
        LATERAL VIEW explode({literal(sorted(binnings))}) AS binning
        WHERE fold != binning[0] GROUP BY binning, feature, value
        """,
        cells=exploded_df,
    )
    ranked_df = running_totals(
        counts_df, ["held_out", "bins", "feature"], ["value"], ["n", "kind"]
    )
    edges_df = ranked_df.where(
        "kind_total <= bins OR (n_before + n) * bins DIV n_total > n_before * bins DIV n_total"
    )
    edges = defaultdict(lambda: [[] for _ in range(data.width)])
    for held_out, bins, feature, value in sorted(
        edges_df.select("held_out", "bins", "feature", "value").collect()
    ):
        edges[held_out, bins][feature].append(value)
    return {binning: Grid.of(feature_edges) for binning, feature_edges in edges.items()}


def _block_rows(size: int) -> int:
    return min(max(ROWS_PER_BLOCK, math.ceil(size / TARGET_BLOCKS)), MAX_ROWS_PER_BLOCK)


def _tally(data: TrainingSet, grids: dict[Binning, Grid]) -> DataFrame:
    """Count rows (`copies`) by `grid_no`, `bins` and `label`, excluding each grid's held-out fold."""

    def assign_bins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for x, label, fold in (map(to_numpy, batch.columns) for batch in batches):
            for grid_id, ((held_out, _), grid) in enumerate(grids.items()):
                if (is_train := fold != held_out).any():
                    grid_ids = np.full(is_train.sum(), grid_id)
                    bins = to_arrow(grid.bins_of(x[is_train]).astype(np.int32))
                    yield pa.record_batch(
                        {"grid_no": grid_ids, "bins": bins, "label": label[is_train]}
                    )

    input_df = spread(data.rows.selectExpr("features", "int(label)", "fold"))
    binned_df = input_df.mapInArrow(
        assign_bins, "grid_no bigint, bins array<int>, label int"
    )
    counts_df = binned_df.groupBy(*binned_df.columns).count()
    return counts_df.selectExpr(
        *binned_df.columns,
        "struct(grid_no, bins, label) AS id",
        "double(count) AS copies",
    )


def _run_scans(
    scans: Scans[list[Forest]], blocks: Blocks, new_trees: list[NewTree]
) -> list[Forest]:
    """Run one Spark job per batch of queries, using the predictions of all trees completed so far."""
    results = None
    try:
        for scan_count in count(1):
            queries = scans.send(results)
            if new_trees and scan_count % SCANS_PER_UPDATE == 0:
                blocks.update(partial(_add_votes, new_trees.copy()))
                new_trees.clear()
            unwrapped = [
                (*fit, query.question if isinstance(query, ReducedQuery) else query)
                for *fit, query in queries
            ]
            finalize = partial(
                _finalize_results,
                [
                    query.conclude if isinstance(query, ReducedQuery) else None
                    for *_, query in queries
                ],
            )
            results = blocks.reduce(
                partial(_evaluate_queries, unwrapped, new_trees.copy()),
                combine_answers,
                finalize,
            )
    except StopIteration as stop:
        return stop.value


def _finalize_results(conclusions: Sequence[Callable | None], answers: list) -> list:
    return [
        finalize(result) if finalize else result
        for finalize, result in zip(conclusions, answers, strict=True)
    ]


def _bagging_stats(
    resample: bool, seed: int, number: int, block: Block
) -> tuple[np.ndarray, ...]:
    weights = (
        poisson_bootstrap_weights(block["lot"], [seed, number])
        if resample
        else np.ones(len(block["lot"]))
    )
    return weights, weights, weights * block["label"]


def _gradient_stats(start: float, block: Block) -> tuple[np.ndarray, ...]:
    p = sigmoid(start + block["vote"])
    counts = block["copies"]
    return counts, counts * p * (1 - p), counts * (block["label"] - p)


def _adaboost_stats(block: Block) -> tuple[np.ndarray, ...]:
    weights = block["copies"] * np.exp(
        np.clip((0.5 - block["label"]) * block["vote"], -200, 200)
    )
    return block["copies"], weights, weights * block["label"]


def _encode(grids: dict[Binning, Grid], with_ranks: bool, block: Block) -> Block:
    """Build a `view` per binning, holding the encoded features that its fits read alongside the block's arrays."""
    views = {
        f"view {binning}": {"encoded": grid.encode(block["features"])}
        for binning, grid in grids.items()
    }
    return views | {"ranked": RankedRows.of(block["features"]) if with_ranks else None}


def _encode_aggregated(grids: dict[Binning, Grid], block: Block) -> Block:
    """Replace a pre-aggregated block's columns with a view of each binning's rows, using bin edges as features."""
    views = dict.fromkeys(block)
    for grid_id, (binning, grid) in enumerate(grids.items()):
        mask = block["grid_no"] == grid_id
        x = grid.values[block["bins"][mask]]
        label = block["label"][mask]
        counts = block["copies"][mask]
        views[f"view {binning}"] = {
            "features": x,
            "encoded": grid.encode(x),
            "label": label,
            "copies": counts,
        }
    return views


def _add_votes(new_trees: Sequence[NewTree], block: Block) -> Block:
    predictions = ChainMap({}, block)
    for fit_id, binning, tree in new_trees:
        x = ChainMap(block[f"view {binning}"], block)["features"]
        predictions[f"vote {fit_id}"] = predictions.get(
            f"vote {fit_id}", 0
        ) + tree.predict(x)
    return predictions.maps[0]


def _evaluate_queries(
    questions: Sequence[tuple], new_trees: Sequence[NewTree], block: Block
) -> list:
    """Evaluate each query on its fit's training rows, after adding any predictions that are not cached yet."""
    block, views = block | _add_votes(new_trees, block), {}
    for binning in {binning for _, binning, _ in questions}:
        view = block | block[f"view {binning}"]
        is_train = view["fold"] != binning[0] if "fold" in view else True
        views[binning] = {
            "seen": is_train,
            "copies": np.ones(len(view["label"])),
        } | view
    return [
        query(views[binning] | {"vote": block.get(f"vote {fit_id}", 0.0)})
        for fit_id, binning, query in questions
    ]
