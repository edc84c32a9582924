"""Fitting MLlib gradient-boosted trees on large tables by pre-aggregating rows with the same bins and label.

`GBTClassifier` picks a few split thresholds per feature once, then scans all rows for every level of every tree.
Rows with the same label and feature bins always share a leaf and a gradient. Replacing them with one row weighted by
their count gives the same sums, so each scan scales with the number of non-empty bin combinations instead of rows.
"""

import math
import re
import threading
from collections.abc import Sequence
from functools import partial

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Params
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, rand

from tallyforge.functions.literals import literal, quote
from tallyforge.runtime import (
    concurrently,
    create_local_df,
    materialize,
    materialize_with_total,
)

# Finding thresholds takes a few scans per feature, so it is only worthwhile with many rows and few features.
MIN_ROWS = 100_000
MAX_FEATURES = 32
# Fall back to the original table if aggregation retains more than this fraction of the rows.
MAX_AGGREGATED_RATIO = 0.5
AGGREGATED_ROWS_PER_PARTITION = 50_000
FEATURES_AT_ONCE = 3
MLLIB_MAX_DEPTH = 30

AGGREGATED_SCHEMA = "features array<double>, label double, weight double"


class AggregatedTrainingTable:
    """A materialized training table. GBT fits with the same binning parameters share one cached aggregate."""

    def __init__(self, rows: DataFrame, size: int):
        self.rows, self.size = rows, size
        self._tallies: dict[tuple, tuple[DataFrame, int] | None] = {}
        self._lock = threading.Lock()

    def fit(self, pipeline: Pipeline) -> PipelineModel:
        """Fit like `pipeline.fit`, up to summation order. Eligible single-stage GBT pipelines use the aggregate."""
        gbt, *other_stages = pipeline.getStages()
        if (
            other_stages
            or not self._suits(gbt)
            or not (aggregate := self._shared_tally(gbt))
        ):
            return pipeline.fit(self.rows)
        agg_df, n_agg_rows = aggregate
        min_weight_fraction = max(
            gbt.getMinWeightFractionPerNode(),
            (gbt.getMinInstancesPerNode() - 0.5) / self.size,
        )
        overrides = {
            "featuresCol": "features",
            "labelCol": "label",
            # With this many bins, MLlib skips sampling and places thresholds midway between all adjacent values.
            "maxBins": max(math.isqrt(n_agg_rows) + 1, 2 * gbt.getMaxBins()),
            "minInstancesPerNode": 1,
            "minWeightFractionPerNode": min_weight_fraction,
        }
        model = gbt.copy().setParams(weightCol="weight", **overrides).fit(agg_df)
        model.clear(model.weightCol)
        for name in overrides:
            model.set(model.getParam(name), gbt.getOrDefault(name))
        return PipelineModel([model.copy()])

    def _suits(self, stage: Params) -> bool:
        """Check for a GBT with enough rows, only numeric features, and no weights, validation split or subsampling."""
        if type(stage) is not GBTClassifier or self.size < max(
            MIN_ROWS, 2 * stage.getMinInstancesPerNode()
        ):
            return False
        attrs_by_type = (
            self.rows.schema[stage.getFeaturesCol()]
            .metadata.get("ml_attr", {})
            .get("attrs", {})
        )
        has_per_row_params = stage.isDefined(stage.weightCol) or stage.isDefined(
            stage.validationIndicatorCol
        )
        return (
            not has_per_row_params
            and stage.getSubsamplingRate() == 1
            and attrs_by_type.keys() <= {"numeric"}
        )

    def _shared_tally(self, gbt: GBTClassifier) -> tuple[DataFrame, int] | None:
        binning_params = (
            gbt.getFeaturesCol(),
            gbt.getLabelCol(),
            gbt.getMaxBins(),
            gbt.getSeed(),
        )
        with self._lock:
            if binning_params not in self._tallies:
                self._tallies[binning_params] = self._tally(*binning_params)
            return self._tallies[binning_params]

    def _tally(
        self, features: str, label: str, bins: int, seed: int
    ) -> tuple[DataFrame, int] | None:
        """Return the weighted aggregate and its row count, or None to fall back to the original table.

        Values are snapped to just below their bin's upper threshold, or just above the last threshold. Zero-weight
        sentinel rows bracket every threshold so that MLlib recovers it and the model applies to the original values.
        """
        spark = self.rows.sparkSession
        n_features = len(self.rows.select(quote(features)).first()[0])
        if n_features > MAX_FEATURES:
            return None
        names = [f"x{feature}" for feature in range(n_features)]
        array_df = self.rows.select(
            vector_to_array(self.rows[quote(features)]), quote(label)
        ).toDF("x", "label")
        flat_df = array_df.selectExpr(
            *(f"x[{i}] AS {name}" for i, name in enumerate(names)), "double(label)"
        ).persist()
        try:
            if flat_df.where(
                f"isnan({' + '.join(f'0 * {name}' for name in names)})"
            ).count():
                return None
            tasks = (
                partial(_find_split_thresholds, flat_df, name, bins, seed)
                for name in names
            )
            if None in (splits := concurrently(spark, *tasks, most=FEATURES_AT_ONCE)):
                return None
            bounds = [
                [cut + sign * math.ulp(cut) for cut in cuts for sign in (-1, 1)]
                or [0.0]
                for cuts in splits
            ]
            bin_exprs = (
                _bin_value_expr(name, cuts, [*b[:-1:2], b[-1]])
                for name, cuts, b in zip(names, splits, bounds)
            )
            counts_df = (
                flat_df.selectExpr(*bin_exprs, "label")
                .toDF(*flat_df.columns)
                .groupBy(*flat_df.columns)
                .count()
            )
            counts_df, n_agg_rows = materialize_with_total(counts_df)
        finally:
            flat_df.unpersist()
        if n_agg_rows > MAX_AGGREGATED_RATIO * self.size:
            return None
        sentinel_rows = [
            ([b[i % len(b)] for b in bounds], 0.0, 0.0)
            for i in range(max(map(len, bounds)))
        ]
        weighted_df = counts_df.selectExpr(
            f"array({', '.join(names)})", "label", "double(count)"
        )
        agg_df = create_local_df(spark, sentinel_rows, AGGREGATED_SCHEMA).union(
            weighted_df
        )
        agg_df = agg_df.repartition(
            n_agg_rows // AGGREGATED_ROWS_PER_PARTITION + 2, "features"
        )
        agg_df = agg_df.sortWithinPartitions(*agg_df.columns).withColumn(
            "features", array_to_vector("features")
        )
        return materialize(agg_df), n_agg_rows + len(sentinel_rows)


def _find_split_thresholds(
    columns: DataFrame, name: str, bins: int, seed: int
) -> list[float] | None:
    """Return MLlib's candidate split thresholds for a column, or None if the list may be incomplete.

    They depend on the seed and the row layout but not on labels, so a tree fitted to random labels uses them all.
    """
    noise_df = columns.select(
        array_to_vector(array(name)).alias("features"), rand(0).alias("label")
    )
    tree = DecisionTreeRegressor(maxDepth=MLLIB_MAX_DEPTH, maxBins=bins, seed=seed).fit(
        noise_df
    )
    thresholds = sorted(map(float, re.findall(r"<= (\S+)\)", tree.toDebugString)))
    return (
        thresholds
        if tree.depth < MLLIB_MAX_DEPTH and len(thresholds) == tree.numNodes // 2
        else None
    )


def _bin_value_expr(name: str, cuts: Sequence[float], values: Sequence[float]) -> str:
    """Build a SQL expression that maps a column to its bin's entry in `values` by binary search over `cuts`."""
    if not cuts:
        return literal(values[0])
    mid = len(cuts) // 2
    low = _bin_value_expr(name, cuts[:mid], values[: mid + 1])
    high = _bin_value_expr(name, cuts[mid + 1 :], values[mid + 1 :])
    return f"if({name} <= {literal(cuts[mid])}, {low}, {high})"
