"""A decision tree for 0/1 labels that splits features at their mean, using one grouped aggregation per level."""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame

from tallyforge.functions.literals import array, literal, recode
from tallyforge.functions.numeric import is_below
from tallyforge.runtime import sql

GINI_TIE = 1e-12


class NodeStats(NamedTuple):
    """A node's row count, positive label count and feature means."""

    rows: int = 0
    positives: int = 0
    means: Sequence[float] = ()

    @property
    def majority(self) -> int:
        """The majority label, or 0 on a tie."""
        return int(2 * self.positives > self.rows)

    @property
    def impurity(self) -> float:
        """The Gini impurity."""
        return 2 * self.positives * (self.rows - self.positives) / self.rows**2


class Split(NamedTuple):
    """A split at a feature's mean within a node, with statistics for both children."""

    feature: int
    threshold: float
    lower: NodeStats
    upper: NodeStats

    @property
    def gini(self) -> float | None:
        """The size-weighted Gini impurity of the children, or None if either is empty."""
        if not (self.lower.rows and self.upper.rows):
            return None
        weighted = (
            self.lower.rows * self.lower.impurity
            + self.upper.rows * self.upper.impurity
        )
        return weighted / (self.lower.rows + self.upper.rows)


@dataclass
class MeanSplitTree:
    """A binary tree rooted at node 1, where node k has children 2k (below its threshold) and 2k + 1."""

    counts: dict[int, NodeStats] = field(default_factory=dict)
    splits: dict[int, Split] = field(default_factory=dict)

    def leaf(self, node: int = 1) -> str:
        """Return a Spark SQL expression that maps a row's `features` to its leaf ID."""
        if node not in self.splits:
            return str(node)
        feature, threshold, *_ = self.splits[node]
        below_threshold = is_below(f"features[{feature}]", literal(threshold))
        return (
            f"if({below_threshold}, {self.leaf(2 * node)}, {self.leaf(2 * node + 1)})"
        )

    def with_predictions(self, df: DataFrame) -> DataFrame:
        """Add a `leaf` ID column and a `predicted` column with that leaf's majority label."""
        majority = recode(
            "leaf", {node: stats.majority for node, stats in self.counts.items()}
        )
        return df.selectExpr("*", f"{self.leaf()} AS leaf").selectExpr(
            "*", f"{majority} AS predicted"
        )

    def outline(self, feature_names: Sequence[str], node: int = 1) -> Iterator[str]:
        """Yield the tree as indented lines of text."""
        indent = "  " * (node.bit_length() - 1)
        if node not in self.splits:
            yield f"{indent}predict {self.counts[node].majority} ({self.counts[node].rows} rows)"
            return
        yield f"{indent}{feature_names[self.splits[node].feature]} < {self.splits[node].threshold:.6g}"
        yield from self.outline(feature_names, 2 * node)
        yield from self.outline(feature_names, 2 * node + 1)


def init_tree(df: DataFrame, width: int) -> MeanSplitTree:
    """Create a root-only tree from rows with a `label` and a `features` array of length `width`."""
    return MeanSplitTree(
        {1: NodeStats(*df.selectExpr(*_count_aggregates(width)).first())}
    )


def compute_mean_splits(
    df: DataFrame, tree: MeanSplitTree, leaves: Sequence[int]
) -> dict[int, list[Split]]:
    """Compute a candidate split at each feature's mean for every non-empty leaf in `leaves`.

    The same aggregation computes the children's feature means, which are the thresholds for the next level.
    """
    means = {leaf: tree.counts[leaf].means for leaf in leaves if tree.counts[leaf].rows}
    if not means:
        return {}
    stats_df = sql(
        f"""
        WITH placed AS (
            SELECT *, map_from_arrays({literal(means)}, {literal(means.values())})[leaf] AS means
            FROM (SELECT features, label, {tree.leaf()} AS leaf FROM examples)
        )
        SELECT leaf, feature, {is_below("features[feature]", "mean")} AS is_low,
               {", ".join(_count_aggregates(len(tree.counts[1].means)))}
        FROM placed LATERAL VIEW posexplode(means) AS feature, mean GROUP BY ALL
        """,
        examples=df,
    )
    stats = defaultdict(
        NodeStats, {row[:3]: NodeStats(*row[3:]) for row in stats_df.collect()}
    )
    return {
        leaf: [
            Split(i, mean, stats[leaf, i, True], stats[leaf, i, False])
            for i, mean in enumerate(leaf_means)
        ]
        for leaf, leaf_means in means.items()
    }


def rank_splits(splits: Sequence[Split]) -> list[Split]:
    """Rank splits by ascending Gini impurity, dropping any with an empty child. Ties go to the earlier feature."""
    remaining = [split for split in splits if split.gini is not None]
    ranked = []
    while remaining:
        min_gini = min(split.gini for split in remaining)
        ranked.append(
            next(split for split in remaining if split.gini <= min_gini + GINI_TIE)
        )
        remaining.remove(ranked[-1])
    return ranked


def grow_tree(
    df: DataFrame,
    width: int,
    max_depth: int = 6,
    min_leaf_rows: int = 5,
    impurity_threshold: float = 0.1,
) -> MeanSplitTree:
    """Grow a tree with at most `max_depth` levels of splits.

    A node is not split if it is pure, or if its best split produces a child with fewer than `min_leaf_rows` rows.
    If a split's impurity is at most `impurity_threshold`, its children are not split further.
    """
    tree, frontier = init_tree(df, width), [1]
    for _ in range(max_depth):
        candidates = compute_mean_splits(df, tree, frontier)
        frontier = []
        for node, splits in candidates.items():
            best = next(iter(rank_splits(splits)), None)
            if (
                best
                and tree.counts[node].impurity
                and min(best.lower.rows, best.upper.rows) >= min_leaf_rows
            ):
                tree.splits[node], tree.counts[2 * node], tree.counts[2 * node + 1] = (
                    best,
                    best.lower,
                    best.upper,
                )
                frontier += (
                    [2 * node, 2 * node + 1] if best.gini > impurity_threshold else []
                )
    return tree


def _count_aggregates(width: int) -> list[str]:
    return [
        "count(*)",
        "count_if(label = 1)",
        array(f"avg(features[{i}])" for i in range(width)),
    ]
