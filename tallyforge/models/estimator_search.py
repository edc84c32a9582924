"""Cross-validated grid search for any `pyspark.ml` estimator or pipeline, using caller-assigned folds.

Scoring matches `CrossValidator` with a `foldCol`, and the same grids and evaluators are accepted. The search also
returns per-fold scores and all out-of-fold predictions, fits folds concurrently, and fits a pipeline's leading untuned
stages once per fold instead of once per fold and param map. On large datasets, `GBTClassifier` is fitted on rows
aggregated by bin, which produces the same trees.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import takewhile

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.evaluation import Evaluator, MulticlassClassificationEvaluator
from pyspark.ml.param import Param, Params
from pyspark.sql import DataFrame

from tallyforge.functions.literals import quote
from tallyforge.models.selection import mean_and_std
from tallyforge.models.tallied_boosting import AggregatedTrainingTable
from tallyforge.operators.relational import concat
from tallyforge.runtime import collect_at_most, concurrently, materialize

MAX_FOLDS = 1000
ROWS_PER_PARTITION = 1_000_000
# Round mean scores to this many decimals so that floating-point summation order cannot break ties.
TIE_DECIMALS = 12

ParamMap = Mapping[Param, object]


@dataclass(frozen=True)
class SearchResult:
    """Per-fold `scores` for each param map, the index of the `best` one, and its `model` refitted on all rows.

    `held_out` contains the out-of-fold predictions: one per row and param map, indexed by the `setting` column.
    """

    scores: list[dict[int, float]]
    best: int
    model: PipelineModel
    held_out: DataFrame

    def summary(self, param_index: int) -> tuple[float, float]:
        """Return the mean and population standard deviation of one param map's fold scores."""
        return mean_and_std(list(self.scores[param_index].values()))


def grid_search(
    estimator: Estimator,
    grid: Sequence[ParamMap],
    df: DataFrame,
    key_col: str,
    fold_col: str = "fold",
    evaluator: Evaluator | None = None,
    parallelism: int = 10,
) -> SearchResult:
    """Cross-validate every param map in a `ParamGridBuilder` grid and refit the best. Ties go to the first.

    Every stage, including preprocessing, is fitted without the held-out fold. The metric is the accuracy of
    `prediction` against `label` unless an `evaluator` is given. Rows with a null `fold_col` are always used for
    training. Rows are first repartitioned and sorted by the unique `key_col`, so a seeded estimator is deterministic
    regardless of input partitioning. Each fit is distributed, and at most `parallelism` fits run concurrently.
    """
    spark, evaluator = df.sparkSession, evaluator or MulticlassClassificationEvaluator(
        metricName="accuracy"
    )
    fold_sizes = dict(
        collect_at_most(df.groupBy(quote(fold_col)).count(), MAX_FOLDS, "folds")
    )
    if len(fold_sizes) < 2 or not grid:
        raise ValueError("a search needs a setting, and rows in at least two folds")
    folds = sorted(fold_sizes.keys() - {None})
    num_partitions = sum(fold_sizes.values()) // ROWS_PER_PARTITION + 2
    sorted_df = materialize(
        df.repartition(num_partitions, quote(key_col)).sortWithinPartitions(
            quote(key_col)
        )
    )
    stages = _flatten_stages(estimator)
    tuned_uids = {param.parent for param_map in grid for param in param_map}
    fixed_stages = list(
        takewhile(lambda stage: stage.uid not in tuned_uids, stages[:-1])
    )

    def exclude_fold(held_out: int | None) -> DataFrame:
        return (
            sorted_df
            if held_out is None
            else sorted_df.where(f"{quote(fold_col)} IS DISTINCT FROM {held_out}")
        )

    def preprocess(
        held_out: int | None,
    ) -> tuple[PipelineModel, AggregatedTrainingTable]:
        preprocessor = (
            Pipeline(stages=fixed_stages).copy().fit(train_df := exclude_fold(held_out))
        )
        preprocessed_df = materialize(preprocessor.transform(train_df))
        return preprocessor, AggregatedTrainingTable(
            preprocessed_df, preprocessed_df.count()
        )

    def fit(held_out: int | None, param_map: ParamMap) -> PipelineModel:
        preprocessor, train_table = preprocessed[held_out]
        tuned_model = train_table.fit(
            Pipeline(stages=stages[len(fixed_stages) :]).copy(dict(param_map))
        )
        return PipelineModel([*preprocessor.stages, *tuned_model.stages])

    def evaluate_fold(param_index: int, held_out: int) -> tuple[float, DataFrame]:
        predictions_df = materialize(
            fit(held_out, grid[param_index]).transform(
                sorted_df.where(f"{quote(fold_col)} = {held_out}")
            )
        )
        return evaluator.copy().evaluate(predictions_df), predictions_df.selectExpr(
            f"{param_index} AS setting", "*"
        )

    holdouts = [*folds, None]
    preprocessed = dict(
        zip(
            holdouts,
            concurrently(
                spark,
                *(partial(preprocess, fold) for fold in holdouts),
                most=parallelism,
            ),
        )
    )
    trials = (
        partial(evaluate_fold, param_index, held_out)
        for param_index in range(len(grid))
        for held_out in folds
    )
    trial_scores, predictions = zip(*concurrently(spark, *trials, most=parallelism))
    scores = [
        dict(zip(folds, trial_scores[start:]))
        for start in range(0, len(trial_scores), len(folds))
    ]
    mean_scores = [
        round(sum(fold_scores.values()) / len(folds), TIE_DECIMALS)
        for fold_scores in scores
    ]
    best_index = mean_scores.index(
        max(mean_scores) if evaluator.isLargerBetter() else min(mean_scores)
    )
    return SearchResult(
        scores, best_index, fit(None, grid[best_index]), concat(*predictions)
    )


def _flatten_stages(stage: Params) -> list[Params]:
    return (
        [leaf for child in stage.getStages() for leaf in _flatten_stages(child)]
        if isinstance(stage, Pipeline)
        else [stage]
    )
