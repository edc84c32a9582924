"""Hyperparameter search for any `pyspark.ml` classifier that predicts survival from raw passenger data."""

import json
from collections.abc import Callable, Sequence

from pyspark.ml import Estimator, Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession

from tallyforge.functions.literals import literal
from tallyforge.models.estimator_search import ParamMap, grid_search
from tallyforge.operators.preparation import FeaturePreparation
from tallyforge.operators.sampling import stratified_folds
from tallyforge.plans.passengers import KEY, LABELLED, SEED
from tallyforge.runtime import create_local_df
from tallyforge.sources.outputs import Outputs
from tallyforge.sources.tables import read_table

CATEGORIES = ("sex", "embarked")
NUMBERS = ("pclass", "age", "sibsp", "parch", "fare")
BEST_MODEL = "best_estimator"
SETTINGS_SCHEMA = """
    setting int, params string, fold_accuracy array<double>, mean_accuracy double, std_accuracy double,
    is_best boolean"""
DEPTHS_SCHEMA = """
    depth int, passenger_id bigint, label int, fold int, scaled_fare double, probability double,
    mean_accuracy double, is_best boolean"""


def search(
    spark: SparkSession,
    data_dir: str,
    candidates: Callable[[], tuple[Estimator, Sequence[ParamMap]]],
    output: str | None = None,
    folds: int = 5,
    seed: int = SEED,
) -> DataFrame:
    """Cross-validate a pipeline over a parameter grid on stratified folds, then refit and save the best model.

    `candidates` returns the pipeline and its grid. The pipeline receives raw passenger rows with a `label` and must
    add a `prediction`. The result has one out-of-fold prediction per labelled passenger and `setting`.
    """
    labelled_df = (
        read_table(spark, data_dir, "passengers")
        .where(LABELLED)
        .withColumnRenamed("survived", "label")
    )
    pipeline, grid = candidates()
    result = grid_search(
        pipeline, grid, stratified_folds(labelled_df, KEY, "label", folds, seed), KEY
    )
    params_json = (
        json.dumps(
            {param.name: value for param, value in param_map.items()}, default=str
        )
        for param_map in grid
    )
    summary_rows = [
        (
            i,
            params,
            list(map(scores.get, range(folds))),
            *result.summary(i),
            i == result.best,
        )
        for i, (params, scores) in enumerate(zip(params_json, result.scores))
    ]
    with Outputs(spark, output) as out:
        out.write(
            "search_settings", create_local_df(spark, summary_rows, SETTINGS_SCHEMA)
        )
        out.save(BEST_MODEL, result.model)
    means = literal([result.summary(i)[0] for i in range(len(grid))])
    return result.held_out.selectExpr(
        "*", f"{means}[setting] AS mean_accuracy", f"setting = {result.best} AS is_best"
    )


def search_boosting_depths(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    depths: Sequence[int] = (2, 3),
    trees: int = 100,
    rate: float = 0.1,
    seed: int = SEED,
) -> DataFrame:
    """Tune the depth of gradient-boosted trees with `search`, fitting imputation, scaling and encoding per fold.

    Accuracy ties go to the smallest depth. Returns an empty DataFrame if there are no labelled passengers.
    """
    depths = sorted(set(depths))

    def build_candidates() -> tuple[Estimator, Sequence[ParamMap]]:
        gbt = GBTClassifier(maxIter=trees, stepSize=rate, seed=seed)
        pipeline = Pipeline(stages=[FeaturePreparation(CATEGORIES, NUMBERS), gbt])
        return pipeline, ParamGridBuilder().addGrid(gbt.maxDepth, depths).build()

    if read_table(spark, data_dir, "passengers").where(LABELLED).isEmpty():
        return create_local_df(spark, [], DEPTHS_SCHEMA)
    predictions_df = search(spark, data_dir, build_candidates, output, seed=seed)
    return predictions_df.withColumn(
        "probability", vector_to_array("probability")[1]
    ).selectExpr(
        f"{literal(depths)}[setting] AS depth",
        *(
            KEY,
            "label",
            "fold",
            "scaled_fare",
            "probability",
            "mean_accuracy",
            "is_best",
        ),
    )


JOBS = (search, search_boosting_depths)
