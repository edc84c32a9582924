"""Tests for fitted `pyspark.ml` pipeline stages: learned state and identical output after save and reload."""

import json
import math
import statistics
from collections import Counter

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.evaluation import MulticlassClassificationEvaluator, RegressionEvaluator
from pyspark.ml.feature import Imputer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder

from tallyforge.models.estimator_search import grid_search
from tallyforge.operators.hashing import HashingEncoder
from tallyforge.operators.missing_policy import MissingPolicy, PeerMedian, PeerMode
from tallyforge.operators.preparation import FeaturePreparation
from tallyforge.operators.tidying import NullColumnDropper, SingletonUnwrapper
from tallyforge.plans import estimators, passengers, passengers_sql
from tallyforge.runtime import create_local_df
from tests.support import (
    assert_rows,
    is_finite,
    collect_dicts,
    report,
    read_output_rows,
)


def save_and_reload(model: PipelineModel, directory) -> PipelineModel:
    model.save(str(directory / "model"))
    return PipelineModel.load(str(directory / "model"))


def test_hashing_encoder_is_consistent_across_case_token_order_and_rows(
    spark, tmp_path
):
    texts = ["Été b, b!", "B été b", "b", None, "?!", "b " * 300_000 + "été " * 400_000]
    df = create_local_df(spark, enumerate(texts), "id int, `my text` string")
    encoded = collect_dicts(
        save_and_reload(
            PipelineModel([HashingEncoder("my text", slots=1000)]), tmp_path
        ).transform(df)
    )
    vectors = [
        dict(zip(*row["vector"].values()))
        for row in sorted(encoded, key=lambda row: row["id"])
    ]
    ((b_idx, _),), (accented_idx,) = vectors[2].items(), vectors[0].keys() - vectors[2]
    assert (
        vectors[0]
        == vectors[1]
        == pytest.approx({b_idx: 2 / math.sqrt(5), accented_idx: 1 / math.sqrt(5)})
    )
    assert (
        vectors[2:]
        == [{b_idx: 1}, {}, {}, pytest.approx({b_idx: 0.6, accented_idx: 0.8})]
        and max(b_idx, accented_idx) < 1000
    )
    assert HashingEncoder("my text", slots=1).transform(df).first().vector == (
        [0],
        [1.0],
    )


def test_single_null_or_multi_element_array_changes_output_schema(spark, tmp_path):
    schema = "`a.b` string, x double, tags array<string>, nested array<array<int>>, never array<int>"
    rows = [("", 1.0, ["t"], [[1, 2]], []), ("b", math.inf, [], [None], [])] * 50
    pipeline = Pipeline(stages=[NullColumnDropper(), SingletonUnwrapper()])

    def fit_transform(*extra_rows: tuple):
        df = create_local_df(spark, [*rows, *extra_rows], schema).repartition(4)
        return pipeline.fit(df).transform(df)

    assert_rows(
        fit_transform(),
        [("", 1.0, "t", [1, 2], []), ("b", math.inf, None, None, [])] * 50,
    )
    assert fit_transform((None, math.nan, [], None, [])).dtypes == [
        ("tags", "string"),
        ("never", "array<int>"),
    ]
    assert (
        dict(fit_transform(("c", 0.0, ["t", "u"], [], [])).dtypes)["tags"]
        == "array<string>"
    )
    model = save_and_reload(
        pipeline.fit(create_local_df(spark, [(None, 0.0, ["t"], [], [])], schema)),
        tmp_path,
    )
    assert_rows(
        model.transform(create_local_df(spark, [("a", None, None, [[1]], [])], schema)),
        [(None, None, [[1]], [])],
    )
    with pytest.raises(Exception, match="too many elements"):
        model.transform(
            create_local_df(spark, [("a", 0.0, ["t", "u"], [], [])], schema)
        ).collect()


def test_reloaded_policy_imputes_new_rows_and_drops_columns_at_25_percent_missing(
    spark, tmp_path
):
    schema = "lot int, near string, value int, `row` double, fill string"
    train_rows = [
        (i, "ab"[i % 2], None if i < 4 else i, [math.nan, 1.0, 2.0, 2.0][i % 4], None)
        for i in range(20)
    ]
    rules = {
        "near": PeerMode(),
        "value": PeerMedian(["near"], "row", 0, 0),
        "row": PeerMode(),
        "fill": None,
    }
    pipeline = Pipeline(stages=[MissingPolicy(rules, "lot")])
    model = save_and_reload(
        pipeline.fit(create_local_df(spark, train_rows, schema)), tmp_path
    )
    new_rows = [
        (0, "b", None, 1.0, "x"),
        (1, "a", None, math.inf, "x"),
        (2, None, None, 2.0, "x"),
        (3, "c", 5, None, "x"),
    ]
    expected = [
        (0, "b", 11.0, ["value"]),
        (1, "a", 11.0, ["value"]),
        (2, "a", None, ["near"]),
        (3, "c", 5.0, []),
    ]
    assert model.stages[0].dropped == ["row", "fill"]
    assert_rows(model.transform(create_local_df(spark, new_rows, schema)), expected)
    assert_rows(
        model.transform(create_local_df(spark, new_rows[-1:], schema)), expected[-1:]
    )
    assert pipeline.fit(create_local_df(spark, train_rows[1:], schema)).stages[
        0
    ].dropped == ["fill"]
    assert pipeline.fit(create_local_df(spark, train_rows[:16], schema)).stages[
        0
    ].dropped == ["value", "row", "fill"]


def expected_preprocessed_rows(tables) -> list[dict]:
    def nullify_non_finite(value):
        return None if isinstance(value, float) and not is_finite(value) else value

    passenger_rows = [
        {name: nullify_non_finite(value) for name, value in row.items()}
        for row in tables.rows("passengers")
    ]
    missing_report = {
        row["column_name"]: row
        for row in tables.query(passengers_sql.MISSING_REPORT_SQL).to_pylist()
    }
    ages = {
        row["passenger_id"]: row["age"]
        for row in tables.query(passengers_sql.AGE_IMPUTATION_SQL).to_pylist()
    }
    dropped_cols = [
        name
        for name in passengers.TREATMENTS
        if missing_report[name]["treatment"] == "drop"
    ]

    def impute_from_peers(row: dict, name: str):
        match_cols = [column for column in ("sex", "pclass") if column != name]
        values = sorted(
            peer[name]
            for peer in passenger_rows
            if peer["subset"] == "train" and peer[name] is not None
            if all(
                row[column] is not None and row[column] == peer[column]
                for column in match_cols
            )
            if row["age"] is None
            or peer["age"] is not None
            and row["age"] - 10 <= peer["age"] <= row["age"] + 10
        )
        return (
            getattr(statistics, passengers.TREATMENTS[name])(values) if values else None
        )

    def clean_value(row: dict, name: str):
        if name in dropped_cols or name == "age":
            return None if name in dropped_cols else ages[row["passenger_id"]]
        value = (
            impute_from_peers(row, name)
            if row[name] is None and passengers.TREATMENTS[name] != "keep"
            else row[name]
        )
        return float(value) if isinstance(value, int) else value

    cleaned_rows = []
    for row in passenger_rows:
        values = {name: clean_value(row, name) for name in passengers.TREATMENTS}
        imputed_cols = [
            name
            for name, value in values.items()
            if row[name] is None and value is not None
        ]
        cleaned_rows.append(
            {
                "passenger_id": row["passenger_id"],
                **values,
                "dropped": dropped_cols,
                "filled": imputed_cols,
            }
        )
    return cleaned_rows


def test_saved_missing_policy_cleans_passenger_data(spark, awkward, tmp_path):
    expected = expected_preprocessed_rows(awkward)
    output_dir = tmp_path / "out"
    assert_rows(passengers.treat_missing(spark, awkward.dir, str(output_dir)), expected)
    assert (
        "cabin" in expected[0]["dropped"]
        and "cabin" not in read_output_rows(output_dir, "cleaned_passengers")[0]
    )
    subsets = {row["passenger_id"]: row["subset"] for row in awkward.rows("passengers")}
    imputed_counts = Counter(
        (subsets[row["passenger_id"]], name)
        for row in expected
        for name in row["filled"]
    )
    report_rows = map(dict.values, report(output_dir, "filled_values"))
    assert (
        Counter({(subset, name): n for subset, name, n in report_rows})
        == imputed_counts
    )

    test_tables = awkward.changed(
        tmp_path / "in",
        "passengers",
        lambda rows: [r for r in rows if r["subset"] == "test"],
    )
    cleaned_df = passengers.treat_missing(
        spark, test_tables.dir, model_dir=str(output_dir)
    )
    assert_rows(
        cleaned_df, [row for row in expected if subsets[row["passenger_id"]] == "test"]
    )


def test_feature_preparation_zero_encodes_unseen_categories_and_imputes_median(spark):
    schema = "kind string, x double, absent int"
    train_df = create_local_df(
        spark,
        [("b", 1.0, None), ("a", 3.0, None), (None, math.nan, None), ("a", None, None)],
        schema,
    )
    model = FeaturePreparation(["kind"], ["x", "absent"]).fit(train_df)
    features_df = model.transform(
        create_local_df(spark, [("b", 3.0, 4), ("new", math.inf, None)], schema)
    )
    assert_rows(
        [row.features.toArray() for row in features_df.collect()],
        [[0.0, 1.0, math.sqrt(2), 4.0], [0.0] * 4],
    )


@pytest.fixture(scope="module")
def folded(spark):
    x_expr = "if(id % 9 = 0, NULL, pow(id % 17, 3)) AS x"
    return spark.range(400).selectExpr(
        "id", x_expr, "int(id % 17 + id % 5 > 9) AS label", "int(id % 3) AS part"
    )


def test_grid_search_matches_cross_validator_when_tuning_preprocessing(folded):
    imputer = Imputer(inputCol="x", outputCol="filled")
    lr = LinearRegression(solver="normal")
    pipeline = Pipeline(
        stages=[
            imputer,
            VectorAssembler(inputCols=["filled"], outputCol="features"),
            lr,
        ]
    )
    grid = (
        ParamGridBuilder()
        .addGrid(imputer.strategy, ["mode", "mean"])
        .baseOn({lr.regParam: 0.01})
        .build()
    )
    result = grid_search(pipeline, grid, folded, "id", "part", RegressionEvaluator())
    cv_model = CrossValidator(
        estimator=pipeline,
        estimatorParamMaps=grid,
        evaluator=RegressionEvaluator(),
        foldCol="part",
        parallelism=2,
    ).fit(folded.coalesce(1))
    assert np.allclose(
        [result.summary(0), result.summary(1)],
        np.transpose([cv_model.avgMetrics, cv_model.stdMetrics]),
    )
    assert result.best == np.argmin(cv_model.avgMetrics) == 1
    assert result.model.stages[-1].intercept == pytest.approx(
        cv_model.bestModel.stages[-1].intercept
    )


def test_grid_search_picks_first_on_tie_and_reloaded_model_predicts_identically(
    folded, tmp_path
):
    gbt = GBTClassifier(maxIter=2, maxDepth=2)
    grid = ParamGridBuilder().addGrid(gbt.maxMemoryInMB, [256, 128]).build()
    pipeline = Pipeline(stages=[Pipeline(stages=[FeaturePreparation([], ["x"])]), gbt])
    result = grid_search(
        pipeline, grid, folded, "id", "part", MulticlassClassificationEvaluator()
    )
    assert result.scores[0] == result.scores[1] and result.best == 0
    expected, actual = (
        model.transform(folded).collect()
        for model in (result.model, save_and_reload(result.model, tmp_path))
    )
    assert expected == actual
    with pytest.raises(ValueError, match="two folds"):
        grid_search(pipeline, grid, folded.where("part = 0"), "id", "part")


def test_boosting_depth_search_fits_preprocessing_per_fold(spark, sample, tmp_path):
    rows = collect_dicts(
        estimators.search_boosting_depths(spark, sample.dir, str(tmp_path), trees=12)
    )
    labelled_rows = sample.query(
        f"FROM passengers WHERE {passengers.LABELLED}"
    ).to_pylist()
    passenger_by_id = {row["passenger_id"]: row for row in labelled_rows}
    folds = {row["passenger_id"]: row["fold"] for row in rows}
    expected = [
        (depth, key, passenger_by_id[key]["survived"], folds[key])
        for depth in (2, 3)
        for key in passenger_by_id
    ]
    assert_rows([list(row.values())[:4] for row in rows], expected)
    for label in (0, 1):
        assert (
            np.ptp(
                np.bincount(
                    [
                        folds[key]
                        for key in passenger_by_id
                        if passenger_by_id[key]["survived"] == label
                    ],
                    minlength=5,
                )
            )
            <= 1
        )
    for fold in range(5):
        median = np.median(
            [
                r["fare"]
                for key, r in passenger_by_id.items()
                if folds[key] != fold and is_finite(r["fare"])
            ]
        )
        fares = {
            key: row["fare"] if is_finite(row["fare"]) else median
            for key, row in passenger_by_id.items()
        }
        train_fares, held_out = [fares[key] for key in fares if folds[key] != fold], [
            r for r in rows if r["fold"] == fold
        ]
        scaled_fares = [
            (fares[row["passenger_id"]] - np.mean(train_fares)) / np.std(train_fares)
            for row in held_out
        ]
        assert [row["scaled_fare"] for row in held_out] == pytest.approx(scaled_fares)
    settings = read_output_rows(tmp_path, "search_settings")
    for setting in settings:
        predictions = [
            row
            for row in rows
            if row["depth"] == json.loads(setting["params"])["maxDepth"]
        ]
        accuracies = [
            np.mean(
                [
                    (r["probability"] > 0.5) == r["label"]
                    for r in predictions
                    if r["fold"] == i
                ]
            )
            for i in range(5)
        ]
        is_best = setting is max(
            settings, key=lambda candidate: candidate["mean_accuracy"]
        )
        assert_rows(
            [list(setting.values())[2:]],
            [(accuracies, np.mean(accuracies), np.std(accuracies), is_best)],
        )
        assert {(row["mean_accuracy"], row["is_best"]) for row in predictions} == {
            (setting["mean_accuracy"], is_best)
        }
    assert max(setting["mean_accuracy"] for setting in settings) > 0.82


def test_search_supports_custom_classifier_on_dirty_data(spark, awkward, tmp_path):
    def build_pipeline_and_grid():
        lr = LogisticRegression(maxIter=5)
        pipeline = Pipeline(
            stages=[FeaturePreparation(estimators.CATEGORIES, estimators.NUMBERS), lr]
        )
        return pipeline, ParamGridBuilder().addGrid(lr.regParam, [1000.0, 0.01]).build()

    result_df = estimators.search(
        spark, awkward.dir, build_pipeline_and_grid, str(tmp_path), folds=2
    )
    assert_rows(
        result_df.select("setting", "is_best").distinct(), [(0, False), (1, True)]
    )
    raw_df = spark.read.parquet(f"{awkward.dir}/passengers.parquet").drop("survived")
    predictions_df = PipelineModel.load(
        str(tmp_path / estimators.BEST_MODEL)
    ).transform(raw_df)
    assert predictions_df.dropna(subset="prediction").count() == raw_df.count()
