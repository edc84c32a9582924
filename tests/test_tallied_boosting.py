"""Compare gradient-boosted trees trained on aggregated rows with MLlib training on the full dataset."""

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.tuning import ParamGridBuilder

from tallyforge.models import tallied_boosting
from tallyforge.models.estimator_search import grid_search
from tallyforge.models.tallied_boosting import AggregatedTrainingTable
from tallyforge.runtime import materialize


def make_training_df(spark, num_rows: int):
    x_expr = "array(exp(randn(1)), id % 3 - 0.7D, 0D) AS x"
    df = spark.range(0, num_rows, 1, 2).selectExpr("id", x_expr, "randn(2) AS noise")
    df = df.selectExpr(
        "id", "x", "int(ln(x[0]) + x[1] > noise) AS label", "int(id % 2) AS fold"
    )
    return materialize(df.withColumn("features", array_to_vector("x")))


def probabilities(predictions_df, *sort_cols: str) -> np.ndarray:
    return np.array(
        [
            row.probability[1]
            for row in predictions_df.orderBy(*sort_cols)
            .select("probability")
            .collect()
        ]
    )


@pytest.fixture
def fitted_sizes(monkeypatch):
    row_counts, original_fit = [], GBTClassifier._fit
    monkeypatch.setattr(
        GBTClassifier,
        "_fit",
        lambda self, df: row_counts.append(df.count()) or original_fit(self, df),
    )
    return row_counts


def test_grid_search_aggregates_large_input_and_preserves_probabilities(
    spark, monkeypatch, fitted_sizes, tmp_path
):
    # All rows are distinct, and each fold is large enough that MLlib computes split thresholds from a sample.
    df = make_training_df(spark, 24_000)
    gbt = GBTClassifier(maxIter=4, minInstancesPerNode=400, seed=3)
    grid = ParamGridBuilder().addGrid(gbt.maxDepth, [1, 3]).build()
    baseline = grid_search(gbt, grid, df, "id")
    fitted_sizes.clear()
    monkeypatch.setattr(tallied_boosting, "MIN_ROWS", 10_000)
    result = grid_search(gbt, grid, df, "id")
    assert len(fitted_sizes) == 5 and max(fitted_sizes) < 300
    assert (result.scores, result.best) == (baseline.scores, baseline.best)
    assert np.allclose(
        *(
            probabilities(search.held_out, "setting", "id")
            for search in (result, baseline)
        ),
        rtol=0,
        atol=1e-9,
    )
    result.model.save(str(tmp_path / "model"))
    models = PipelineModel.load(str(tmp_path / "model")), baseline.model
    assert np.allclose(
        *(probabilities(model.transform(df), "id") for model in models),
        rtol=0,
        atol=1e-9,
    )
    assert (
        models[0].stages[-1].getMinInstancesPerNode() == 400
        and models[0].stages[-1].getMaxBins() == 32
    )


@pytest.mark.parametrize(
    "settings", [{"subsamplingRate": 0.5}, {"weightCol": "id"}, {"maxBins": 500}]
)
def test_skips_aggregation_for_subsampled_weighted_or_high_cardinality_data(
    spark, monkeypatch, fitted_sizes, settings
):
    monkeypatch.setattr(tallied_boosting, "MIN_ROWS", 0)
    AggregatedTrainingTable(make_training_df(spark, 500), 500).fit(
        Pipeline(stages=[GBTClassifier(maxIter=1, maxDepth=1, **settings)])
    )
    assert fitted_sizes == [500]
