"""Distributed decision tree training, one or two levels at a time, from statistics aggregated across partitions.

Training is implemented as a generator. It yields a list of queries, each a function of one block, and receives their
results aggregated over all blocks. This lets any number of trees share each scan. Histograms are much larger than the
trees, so splits are chosen where the histograms are reduced and only the resulting nodes are returned.
"""

import math
from collections.abc import Callable, Generator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import TypeVar

import numpy as np

from tallyforge.models.blocks import Block
from tallyforge.models.row_sets import RowSets
from tallyforge.models.stages import storable

MAX_BUNDLE_CODES = 256

# One scan can grow two levels by building a histogram per bin of each candidate feature of an open node. These limits
# bound that lookahead: each feature costs a pass over the block, and each bin increases the result size.
MAX_FEATURES_AHEAD = 3
MAX_BINS_AHEAD = 160

# Gains within this relative tolerance of the best are ties, so summation order cannot change the chosen split.
TIE_TOLERANCE = 1e-9

# Indices of the three statistics summed per node. A leaf's value is its target sum divided by its weight sum.
ROWS, WEIGHT, TARGET = range(3)

RowStatsFn = Callable[[Block], Sequence[np.ndarray]]
Result = TypeVar("Result")
Scans = Generator[list, list, Result]


@dataclass(frozen=True)
class Grid:
    """Histogram bins, indexed consecutively across all features. Each bin is represented by its upper edge."""

    values: np.ndarray
    feature: np.ndarray
    first_bin: np.ndarray

    @classmethod
    def of(cls, edges: Sequence[Sequence[float]]) -> "Grid":
        """Build a grid from each feature's ascending upper bin edges."""
        bin_counts = [len(feature_edges) for feature_edges in edges]
        return cls(
            np.concatenate(edges),
            np.arange(len(bin_counts)).repeat(bin_counts),
            np.cumsum([0, *bin_counts[:-1]]),
        )

    def bins_of(self, x: np.ndarray) -> np.ndarray:
        """Return the bin index of each value. Values above a feature's last edge fall into its last bin."""
        edges = np.split(self.values, self.first_bin[1:])
        return self.first_bin + np.column_stack(
            [np.searchsorted(upper[:-1], col) for upper, col in zip(edges, x.T)]
        )

    def encode(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode rows as `codes`, bundling features with few value combinations (e.g. indicators) into one code.

        Histograms are then built per bundle instead of per feature. Also returns a mask of the bins each code covers,
        and the same mapping as per-feature bin numbers, with 0 for features outside the code's bundle.
        """
        bins, bundles = self.bins_of(x), []
        for feature in np.argsort(np.bincount(self.feature), kind="stable"):
            members, code = bundles[-1] if bundles else ([], 0)
            combinations, joint_code = np.unique(
                code * len(self.values) + bins[:, feature], return_inverse=True
            )
            if len(combinations) <= MAX_BUNDLE_CODES:
                bundles[-1:] = [([*members, feature], joint_code)]
            else:
                bundles.append(
                    ([feature], np.unique(bins[:, feature], return_inverse=True)[1])
                )
        starts = np.cumsum([0, *(code.max(initial=0) + 1 for _, code in bundles)])
        codes = np.array(
            [start + code for start, (_, code) in zip(starts, bundles)],
            np.min_scalar_type(starts[-1]),
        )
        code_bins = np.zeros((starts[-1], len(self.values)), bool)
        bin_numbers = np.zeros(
            (starts[-1], len(self.first_bin)), np.min_scalar_type(len(self.values))
        )
        for bundle_codes, (members, _) in zip(codes, bundles):
            code_bins[bundle_codes[:, None], bins[:, members]] = True
            bin_numbers[bundle_codes[:, None], members] = (
                bins[:, members] - self.first_bin[members]
            )
        return codes, code_bins, bin_numbers


@dataclass(frozen=True)
class TreeParams:
    """Decision tree hyperparameters.

    `criterion` is 'gini', 'entropy' or 'squared_error'. A split considers all non-constant features in its node, or a
    random subset whose count or fraction is `features`. The 'best' `splitter` tries the edges of up to `bins` bins per
    feature; 'random' tries one threshold sampled uniformly between the node's minimum and maximum value.
    """

    depth: int
    criterion: str = "gini"
    splitter: str = "best"
    features: int | float | None = None
    min_leaf: int = 1
    bins: int = 32


@storable
@dataclass(frozen=True)
class Tree:
    """An array-backed decision tree. A row goes to `left`, or to `left + 1` if its `feature` exceeds the `threshold`.

    A leaf points to itself and has an infinite threshold.
    """

    depth: int
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray

    def leaves(self, x: np.ndarray) -> np.ndarray:
        """Return the leaf index for each row."""
        flat = x.ravel()
        row_start = np.arange(0, x.size, x.shape[1])
        node = np.zeros(len(x), int)
        for _ in range(self.depth):
            node = self.left[node] + (
                flat[row_start + self.feature[node]] > self.threshold[node]
            )
        return node

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Return the leaf value for each row."""
        return self.value[self.leaves(x)]


@dataclass(frozen=True)
class ReducedQuery:
    """A query whose result is aggregated over all rows and passed to `conclude`. Only that output is returned."""

    question: Callable[[Block], np.ndarray]
    conclude: Callable[[np.ndarray], object]


class Sapling:
    """A tree builder that holds the partial tree, its per-node statistics and its own random number generator."""

    def __init__(self, amounts: RowStatsFn, params: TreeParams, seed: Sequence[int]):
        self.amounts = amounts
        self.rules = params
        self.random = np.random.default_rng(seed)
        self.tree = Tree(
            0, np.zeros(1, int), np.full(1, np.inf), np.zeros(1, int), np.zeros(1)
        )
        self.sums = np.zeros((3, 1))
        self.first_open = 0

    def grow(self, grid: Grid | None) -> Scans["Sapling"]:
        """Grow to the maximum depth. Each level takes at most one scan with `grid`, or two with random thresholds."""
        may_vary = np.ones((1, len(grid.first_bin)), bool) if grid else None
        while self.tree.depth < self.rules.depth and self.first_open < len(
            self.tree.left
        ):
            if self.rules.splitter == "random":
                yield from self._split_at_random()
            else:
                may_vary = yield from self._split_at_best(grid, may_vary)
        return self

    @staticmethod
    def grow_by_counts(
        builders: Sequence["Sapling"], width: int
    ) -> Scans[Sequence["Sapling"]]:
        """Batch version of `grow` for trees with identical hyperparameters, random thresholds and unweighted rows.

        Their statistics are plain counts, so they are computed from row bitsets for all trees' open nodes at once.
        """
        for _ in range(builders[0].rules.depth):
            if not (
                active := [
                    builder
                    for builder in builders
                    if builder.first_open < len(builder.tree.left)
                ]
            ):
                break
            route = _splits_by_level([builder.tree for builder in active])
            sizes = [len(builder.tree.left) - builder.first_open for builder in active]
            sort_keys = np.vstack(
                [
                    builder.random.random((size, width))
                    for builder, size in zip(active, sizes)
                ]
            )
            ((low, high),) = yield [
                partial(
                    _candidate_feature_ranges,
                    len(active),
                    route,
                    sort_keys,
                    active[0]._n_drawn(width),
                )
            ]
            features = active[0]._draw_features(low < high, sort_keys)
            low, high = (
                np.take_along_axis(bound, features, axis=1) for bound in (low, high)
            )
            draws = np.vstack(
                [
                    builder.random.random((size, features.shape[1]))
                    for builder, size in zip(active, sizes)
                ]
            )
            thresholds = low + draws * (high - low)
            (counts,) = yield [
                partial(_side_counts, len(active), route, features, thresholds)
            ]
            (total, right), ends = np.split(
                counts[[0, 0, 1]].astype(float), [1], axis=2
            ), np.cumsum(sizes)
            for builder, nodes in zip(active, map(slice, [0, *ends], ends)):
                builder._split(
                    total[:, nodes] - right[:, nodes],
                    total[:, nodes],
                    features[nodes],
                    thresholds[nodes],
                )
        return builders

    def _split_at_best(self, grid: Grid, may_vary: np.ndarray) -> Scans[np.ndarray]:
        """Split the open nodes in one scan and return the new nodes' `may_vary` mask of possibly non-constant features.

        When nodes sample few features, a separate histogram is built for each bin of the likely candidates. Summing
        these on either side of a split gives the child histograms, so the next level needs no scan unless a node ends
        up splitting on a different feature. This lookahead does not change the resulting tree.
        """
        sort_keys = self.random.random(may_vary.shape)
        likely = self._draw_features(may_vary, sort_keys)
        sizes = np.bincount(grid.feature)[likely]
        if (
            self.tree.depth + 2 > self.rules.depth
            or len(likely.T) > MAX_FEATURES_AHEAD
            or sizes.sum() > MAX_BINS_AHEAD
        ):
            query = partial(_histogram, self.tree, self.first_open, self.amounts)
            split_fn = partial(self._split_by, grid=grid, lots=sort_keys)
        else:
            query = partial(
                _histogram_by_bin,
                self.tree,
                self.first_open,
                self.amounts,
                likely,
                sizes,
            )
            split_fn = partial(
                self._split_twice, grid=grid, lots=sort_keys, likely=likely, sizes=sizes
            )
        (result,) = yield [ReducedQuery(query, partial(self._outcome, split_fn))]
        (
            may_vary,
            tree_fields,
            self.sums,
            self.first_open,
            self.random.bit_generator.state,
        ) = result
        self.tree = Tree(**tree_fields)
        return may_vary

    def _outcome(
        self, split_fn: Callable[[np.ndarray], np.ndarray], histogram: np.ndarray
    ) -> tuple:
        """Return the result of `split_fn` and all the state it mutates, since it may run on a copy of this builder."""
        may_vary = split_fn(histogram)
        return (
            may_vary,
            vars(self.tree),
            self.sums,
            self.first_open,
            self.random.bit_generator.state,
        )

    def _split_twice(
        self,
        bin_histograms: np.ndarray,
        grid: Grid,
        lots: np.ndarray,
        likely: np.ndarray,
        sizes: np.ndarray,
    ) -> np.ndarray:
        """Like `_split_by`, but also split the children if every split used one of the `likely` features."""
        chunks = iter(np.split(bin_histograms, sizes.cumsum(), axis=1))
        first = self.first_open
        by_node = [
            {feature: next(chunks) for feature in node_features}
            for node_features in likely
        ]
        may_vary = self._split_by(
            np.stack(
                [next(iter(hists.values())).sum(axis=1) for hists in by_node], axis=1
            ),
            grid,
            lots,
        )
        children = []
        for hists, feature, threshold in zip(
            by_node, self.tree.feature[first:], self.tree.threshold[first:]
        ):
            if np.isfinite(threshold):
                if feature not in hists:
                    return may_vary
                n_left = np.count_nonzero(
                    grid.values[grid.feature == feature] <= threshold
                )
                children += [
                    side.sum(axis=1)
                    for side in (hists[feature][:, :n_left], hists[feature][:, n_left:])
                ]
        if not children:
            return may_vary
        return self._split_by(
            np.stack(children, axis=1), grid, self.random.random(may_vary.shape)
        )

    def _split_by(
        self, histogram: np.ndarray, grid: Grid, lots: np.ndarray
    ) -> np.ndarray:
        """Split the open nodes using their histogram and return a mask of the features that may vary in each child."""
        cumulative = histogram.cumsum(axis=2)
        first = self.first_open
        left = cumulative - (cumulative - histogram)[:, :, grid.first_bin[grid.feature]]
        total = histogram[:, :, grid.feature == 0].sum(axis=2, keepdims=True)
        nonempty = histogram[ROWS] > 0
        sampled = np.zeros(lots.shape, bool)
        varies = np.add.reduceat(nonempty, grid.first_bin, axis=1, dtype=int) > 1
        np.put_along_axis(sampled, self._draw_features(varies, lots), True, axis=1)
        self._split(
            left * sampled[:, grid.feature],
            total,
            *np.broadcast_arrays(grid.feature, grid.values, left[0])[:2],
        )

        parents = first + np.flatnonzero(np.isfinite(self.tree.threshold[first:]))
        is_split = grid.feature == self.tree.feature[parents, None]
        is_left = grid.values <= self.tree.threshold[parents, None]
        child_bins = nonempty[parents - first, None] & np.stack(
            [~is_split | is_left, ~is_split | ~is_left], axis=1
        )
        return (
            np.add.reduceat(
                child_bins.reshape(-1, len(grid.values)),
                grid.first_bin,
                axis=1,
                dtype=int,
            )
            > 1
        )

    def _split_at_random(self) -> Scans[None]:
        ((low, high),) = yield [
            partial(_ranges, self.tree, self.first_open, self.amounts)
        ]
        features = self._draw_features(low < high, self.random.random(low.shape))
        low, high = (
            np.take_along_axis(bound, features, axis=1) for bound in (low, high)
        )
        thresholds = low + self.random.random(low.shape) * (high - low)
        (sums,) = yield [
            partial(
                _side_sums,
                self.tree,
                self.first_open,
                self.amounts,
                features,
                thresholds,
            )
        ]
        self._split(sums[..., 0], sums[:, :, :1].sum(axis=3), features, thresholds)

    def _draw_features(self, varies: np.ndarray, lots: np.ndarray) -> np.ndarray:
        """Sample candidate features per open node: non-constant ones first, then by lowest random key in `lots`."""
        return np.sort(
            (lots - varies).argsort(axis=1)[:, : self._n_drawn(varies.shape[1])]
        )

    def _n_drawn(self, width: int) -> int:
        max_features = self.rules.features or 1.0
        return (
            max_features
            if isinstance(max_features, int)
            else max(int(max_features * width), 1)
        )

    def _split(
        self,
        left: np.ndarray,
        total: np.ndarray,
        features: np.ndarray,
        thresholds: np.ndarray,
    ) -> None:
        """Apply each open node's best candidate split. `left` holds the left-child sums as [stat, node, candidate]."""
        right = total - left
        criterion = self.rules.criterion
        gain = (
            _purity(left, criterion)
            + _purity(right, criterion)
            - _purity(total, criterion)
        )
        gain[np.minimum(left[ROWS], right[ROWS]) < self.rules.min_leaf] = -np.inf
        best_gain = gain.max(axis=1)
        to_split = np.flatnonzero(best_gain > 1e-12 * total[WEIGHT, :, 0])
        best = (
            gain[to_split] >= (1 - TIE_TOLERANCE) * best_gain[to_split, None]
        ).argmax(axis=1)
        child_sums = np.stack(
            [left[:, to_split, best], right[:, to_split, best]], axis=2
        ).reshape(3, -1)
        self.sums = np.hstack(
            [self.sums[:, : self.first_open], total[:, :, 0], child_sums]
        )

        old_tree = self.tree
        parents = self.first_open + to_split
        n_nodes = len(self.tree.left)
        leaves = np.arange(n_nodes, n_nodes + 2 * len(parents))
        self.first_open = n_nodes
        self.tree = Tree(
            depth=old_tree.depth + bool(len(parents)),
            feature=np.concatenate([old_tree.feature, np.zeros_like(leaves)]),
            threshold=np.concatenate(
                [old_tree.threshold, np.full(len(leaves), np.inf)]
            ),
            left=np.concatenate([old_tree.left, leaves]),
            value=self.sums[TARGET] / np.maximum(self.sums[WEIGHT], 1e-12),
        )
        self.tree.feature[parents], self.tree.threshold[parents] = (
            features[to_split, best],
            thresholds[to_split, best],
        )
        self.tree.left[parents] = leaves[::2]


def run_with_shared_scans(tasks: Sequence[Scans[Result]]) -> Scans[list[Result]]:
    """Run several generators with shared scans and return their results in order."""
    results = {}
    responses = dict.fromkeys(range(len(tasks)))
    while True:
        pending = {}
        for task_id, response in responses.items():
            try:
                pending[task_id] = tasks[task_id].send(response)
            except StopIteration as stop:
                results[task_id] = stop.value
        if not pending:
            return [results[task_id] for task_id in range(len(tasks))]
        scan_results = iter(
            (yield [query for queries in pending.values() for query in queries])
        )
        responses = {
            task_id: [next(scan_results) for _ in queries]
            for task_id, queries in pending.items()
        }


def combine_answers(left: list, right: list) -> list:
    """Merge two lists of partial query results by adding sums and taking the overall min and max of ranges."""
    return [
        (
            (np.minimum(a[0], b[0]), np.maximum(a[1], b[1]))
            if isinstance(a, tuple)
            else a + b
        )
        for a, b in zip(left, right)
    ]


def _open_slots(tree: Tree, first_open: int, block: Block) -> tuple[np.ndarray, int]:
    """Return each row's 1-based open node index (0 if in a finished leaf or not `seen`) and the number of slots."""
    slot = np.maximum(tree.leaves(block["features"]) - (first_open - 1), 0)
    return slot * block["seen"], len(tree.left) - first_open + 1


def _histogram(
    tree: Tree, first_open: int, amounts: RowStatsFn, block: Block
) -> np.ndarray:
    """Sum the row statistics into a histogram of shape [stat, open node, bin]."""
    return _binned_sums(*_open_slots(tree, first_open, block), amounts, block)


def _histogram_by_bin(
    tree: Tree,
    first_open: int,
    amounts: RowStatsFn,
    features: np.ndarray,
    sizes: np.ndarray,
    block: Block,
) -> np.ndarray:
    """Sum the row statistics as [stat, slot, bin], with a slot for each of the `sizes` bins of a node's `features`."""
    (codes, _, bin_numbers), (slot, _) = block["encoded"], _open_slots(
        tree, first_open, block
    )
    starts = sizes.cumsum().reshape(sizes.shape) - sizes + 1
    bin_slots = [
        (start[slot - 1] + bin_numbers[codes, feature[slot - 1]].sum(axis=0, dtype=int))
        * (slot > 0)
        for feature, start in zip(features.T, starts.T)
    ]
    return _binned_sums(np.array(bin_slots)[:, None], sizes.sum() + 1, amounts, block)


def _binned_sums(
    slot: np.ndarray, slots: int, amounts: RowStatsFn, block: Block
) -> np.ndarray:
    """Sum the row statistics as [stat, slot, bin], dropping slot 0.

    The last axis of `slot` indexes rows. A row may belong to several slots.
    """
    codes, code_bins, _ = block["encoded"]
    index = (slot * len(code_bins) + codes).ravel()
    size = slots * len(code_bins)
    repeats = math.prod(slot.shape[:-1]) * len(codes)
    by_code = np.array(
        [
            np.bincount(index, np.concatenate([stat] * repeats), size)
            for stat in amounts(block)
        ]
    )
    return by_code.reshape(3, slots, -1)[:, 1:] @ code_bins.astype(float)


def _ranges(
    tree: Tree, first_open: int, amounts: RowStatsFn, block: Block
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum and maximum feature values, each of shape [open node, feature]."""
    slot, slots = _open_slots(tree, first_open, block)
    slot *= amounts(block)[ROWS] > 0
    sizes = np.bincount(slot, minlength=slots)
    order = slot.astype(np.min_scalar_type(slots)).argsort(kind="stable")
    columns = np.ascontiguousarray(block["features"].take(order, axis=0).T)
    starts = (sizes.cumsum() - sizes)[sizes > 0]
    low, high = np.full((2, slots, len(columns)), [[[np.inf]], [[-np.inf]]])
    low[sizes > 0], high[sizes > 0] = (
        ufunc.reduceat(columns, starts, axis=1).T for ufunc in (np.minimum, np.maximum)
    )
    return low[1:], high[1:]


def _side_sums(
    tree: Tree,
    first_open: int,
    amounts: RowStatsFn,
    features: np.ndarray,
    thresholds: np.ndarray,
    block: Block,
) -> np.ndarray:
    """Sum the row statistics on both sides of each candidate split, as [stat, open node, candidate, side]."""
    slot, slots = _open_slots(tree, first_open, block)
    x, row_stats = block["features"], amounts(block)
    flat = x.ravel()
    row_start = np.arange(0, x.size, x.shape[1])
    splits = zip(features.T, thresholds.T)
    sides = (
        2 * slot + (flat[row_start + feature[slot - 1]] > threshold[slot - 1])
        for feature, threshold in splits
    )
    sums = np.array(
        [[np.bincount(side, stat, 2 * slots) for stat in row_stats] for side in sides]
    )
    return sums.reshape(-1, 3, slots, 2)[:, :, 1:].transpose(1, 2, 0, 3)


def _splits_by_level(trees: Sequence[Tree]) -> list[tuple]:
    """Return the node features and thresholds for every level except the last. The trees must have equal depth."""
    nodes, route = np.cumsum([0, *(len(tree.left) for tree in trees[:-1])]), []
    feature = np.hstack([tree.feature for tree in trees])
    threshold = np.hstack([tree.threshold for tree in trees])
    left = np.hstack([root + tree.left for root, tree in zip(nodes, trees)])
    for _ in range(trees[0].depth):
        route.append((feature[nodes], threshold[nodes]))
        nodes = (left[nodes[np.isfinite(threshold[nodes])], None] + [0, 1]).ravel()
    return route


def _open_node_row_sets(n_trees: int, route: Sequence[tuple], block: Block) -> RowSets:
    """Apply the splits in `route` and return each resulting node's `seen` rows. Nodes are numbered across all trees."""
    row_sets = block["ranked"].roots(block["seen"], n_trees)
    row_sets = row_sets.where(row_sets.bits > 0)
    for features, thresholds in route:
        row_sets = block["ranked"].split(row_sets, features, thresholds)
    return row_sets


def _candidate_feature_ranges(
    n_trees: int, route: Sequence[tuple], lots: np.ndarray, count: int, block: Block
) -> tuple[np.ndarray, np.ndarray]:
    """Like `_ranges`, but skip features that cannot be sampled.

    A feature is ruled out for a node once `count` non-constant features have lower random keys in `lots`.
    """
    row_sets = _open_node_row_sets(n_trees, route, block)
    ranked = block["ranked"]
    (low, high), varying_keys = np.full(
        (2, *lots.shape), [[[np.inf]], [[-np.inf]]]
    ), np.ones(lots.T.shape)
    for feature in np.argsort(list(map(len, ranked.values))):
        is_candidate = (varying_keys < lots[:, feature]).sum(axis=0) < count
        nodes, mins, maxs = ranked.extremes(
            row_sets.where(is_candidate[row_sets.node]), feature
        )
        low[nodes, feature], high[nodes, feature] = mins, maxs
        varying_keys[feature, nodes] = np.where(mins < maxs, lots[nodes, feature], 1)
    return low, high


def _side_counts(
    n_trees: int,
    route: Sequence[tuple],
    features: np.ndarray,
    thresholds: np.ndarray,
    block: Block,
) -> np.ndarray:
    """Count all rows and positive rows, each as [open node, position]: the node total, then above each threshold."""
    row_sets = _open_node_row_sets(n_trees, route, block)
    ranked = block["ranked"]
    positive = ranked.words(block["label"] > 0)[row_sets.word]
    sides = np.array(
        [row_sets.bits, *map(partial(ranked.above, row_sets), features.T, thresholds.T)]
    )
    popcounts = np.bitwise_count([sides, sides & positive])
    return np.array(
        [
            [np.bincount(row_sets.node, side, len(features)) for side in stat]
            for stat in popcounts
        ],
        int,
    ).mT


def _purity(sums: np.ndarray, criterion: str) -> np.ndarray:
    """Compute a purity score such that left + right - parent equals the decrease in weighted impurity."""
    weight = np.maximum(sums[ROWS if criterion == "squared_error" else WEIGHT], 1e-12)
    if criterion != "entropy":
        return sums[TARGET] ** 2 / weight
    prob = np.clip(sums[TARGET] / weight, 1e-15, 1 - 1e-15)
    return weight * (prob * np.log(prob) + (1 - prob) * np.log1p(-prob))
