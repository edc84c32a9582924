"""Biopsy measurements: summary statistics and classical ML models on a labelled feature matrix."""

from fractions import Fraction
from itertools import product

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tallyforge.functions.arrays import linear, vector
from tallyforge.functions.literals import literal
from tallyforge.functions.numeric import all_finite, indicator, to_signed_label
from tallyforge.models import gaussian, mean_split_tree
from tallyforge.models.least_squares import fit_least_squares
from tallyforge.models.linear import LinearModel, MarginLearner, fit_margin_models
from tallyforge.models.logistic_descent import logistic_descent
from tallyforge.models.moments import Moments, grouped_moments
from tallyforge.models.selection import fold_accuracies, mean_and_std
from tallyforge.models.training import FitSpec, TrainingSet
from tallyforge.operators import distributions, metrics, profiling
from tallyforge.operators.batches import to_numpy, with_batch_columns
from tallyforge.operators.neighbours import majority_vote, nearest_neighbours
from tallyforge.operators.sampling import (
    consecutive_folds,
    holdout_split,
    stratified_folds,
)
from tallyforge.runtime import create_local_df, materialize, sql
from tallyforge.sources.delimited import read_headerless_csv
from tallyforge.sources.outputs import Outputs
from tallyforge.sources.tables import SCHEMAS, read_table

KEY = "sample_id"
FEATURES = (
    "radius",
    "texture",
    "perimeter",
    "area",
    "smoothness",
    "compactness",
    "concavity",
    "concave_points",
    "symmetry",
    "fractal_dimension",
)
MALIGNANT = "M"
TRAIN = "subset = 'train'"
TEST = "subset = 'test'"
FIFTH, QUARTER = Fraction(1, 5), Fraction(1, 4)
FOLDS = 5

PENALTIES = ("l1", "l2")
STRENGTHS = (0.01, 0.1, 1.0)

# Design matrices for regressing area on radius and texture. The third is intentionally rank-deficient.
DESIGNS = {
    "plain": ("radius", "texture"),
    "bias": ("radius", "texture", "1"),
    "difference": ("radius", "texture", "radius - texture"),
    "squared_difference": ("radius", "texture", "pow(radius - texture, 2)"),
    "squared_difference_bias": ("radius", "texture", "pow(radius - texture, 2)", "1"),
}


def _load_samples(
    spark: SparkSession, data_dir: str, features: tuple[str, ...] = FEATURES
) -> DataFrame:
    valid_df = read_table(spark, data_dir, "biopsies").where(
        f"diagnosis IS NOT NULL AND {all_finite(features)}"
    )
    return _as_vectors(valid_df, features)


def _as_vectors(rows: DataFrame, features: tuple[str, ...]) -> DataFrame:
    return rows.selectExpr(
        KEY,
        f"{vector(features)} AS features",
        f"{indicator('diagnosis', MALIGNANT)} AS label",
    )


def _split_samples(
    spark: SparkSession, data_dir: str, test_share: Fraction
) -> DataFrame:
    return holdout_split(_load_samples(spark, data_dir), KEY, {"test": test_share})


def ingest_matrix(
    spark: SparkSession, path: str, output: str | None = None
) -> DataFrame:
    """Read headerless CSV by position (id, diagnosis, ten features) into vectors with 0/1 and signed labels."""
    raw_df = read_headerless_csv(spark, path, SCHEMAS["biopsies"])
    is_complete = f"coalesce({KEY} IS NOT NULL AND diagnosis != '' AND {all_finite(FEATURES)}, false)"
    with Outputs(spark, output) as out:
        out.write("incomplete_samples", raw_df.where(f"NOT {is_complete}"))
        out.report(
            "incomplete_samples",
            raw_df.selectExpr(f"count_if(NOT {is_complete}) AS n_incomplete"),
        )
    return _as_vectors(raw_df.where(is_complete), FEATURES).selectExpr(
        "*", f"{to_signed_label('label')} AS signed_label"
    )


def normality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each feature for normality."""
    results_df = distributions.normality(
        read_table(spark, data_dir, "biopsies"), FEATURES
    )
    return results_df.withColumnRenamed("column_name", "feature")


def class_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's mean and population standard deviation, overall and per class."""
    labelled_df = read_table(spark, data_dir, "biopsies").where("diagnosis IS NOT NULL")
    return sql(
        f"""
        WITH measured AS (
            SELECT explode(array(if(diagnosis = '{MALIGNANT}', 'positive', 'negative'), 'all')) AS class_name,
                   column_name AS feature, value
            FROM cells
            UNION ALL
            SELECT *, NULL FROM wanted
        )
        SELECT class_name, feature, count(value) AS n, avg(value) AS mean_value, stddev_pop(value) AS std
        FROM measured GROUP BY ALL
        """,
        cells=profiling.unpivot_numbers(labelled_df, FEATURES, ["diagnosis"]),
        wanted=create_local_df(
            spark,
            product(["positive", "negative", "all"], FEATURES),
            "class string, name string",
        ),
    )


def gini_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the features by the Gini impurity of a split at their mean."""
    samples_df = _load_samples(spark, data_dir)
    splits = mean_split_tree.compute_mean_splits(
        samples_df, mean_split_tree.init_tree(samples_df, len(FEATURES)), [1]
    ).get(1, [])
    ranks = {
        split.feature: rank
        for rank, split in enumerate(mean_split_tree.rank_splits(splits), start=1)
    }
    return create_local_df(
        spark,
        [
            (
                feature,
                split.threshold,
                split.lower.rows,
                split.upper.rows,
                split.gini,
                ranks.get(split.feature),
            )
            for feature, split in zip(FEATURES, splits)
        ],
        "feature string, threshold double, n_below bigint, n_above bigint, gini double, place int",
    )


def grow_mean_split_tree(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and evaluate a decision tree with mean splits chosen by Gini impurity. Return one row per node."""
    samples_df = materialize(_split_samples(spark, data_dir, FIFTH))
    tree = mean_split_tree.grow_tree(samples_df.where(TRAIN), len(FEATURES))
    rules = {
        node: (FEATURES[split.feature], split.threshold)
        for node, split in tree.splits.items()
    }
    nodes_df = create_local_df(
        spark,
        [
            (node, *rules.get(node, (None, None)), counts.majority, counts.rows)
            for node, counts in tree.counts.items()
        ],
        "node_id int, feature string, threshold double, majority int, n_train bigint",
    )
    predictions_df = materialize(
        tree.with_predictions(samples_df.where(TEST)).select(
            KEY, "label", "leaf", "predicted"
        )
    )
    with Outputs(spark, output) as out:
        out.write("tree_predictions", predictions_df)
        out.report("tree_accuracy", metrics.accuracy(predictions_df))
        out.report(
            "tree_outline",
            create_local_df(
                spark, [["\n".join(tree.outline(FEATURES))]], "outline string"
            ),
        )
    return sql(
        """
        WITH reached AS (
            SELECT shiftright(leaf, levels_up) AS node_id, sum(n) AS n, sum(positives) AS positives
            FROM (SELECT leaf, count(*) AS n, sum(label) AS positives FROM tested GROUP BY leaf)
            LATERAL VIEW explode(sequence(0, length(bin(leaf)) - 1)) AS levels_up
            GROUP BY ALL
        )
        SELECT node_id, feature, threshold, majority, n_train, coalesce(n, 0) AS n_test,
               coalesce(if(majority = 1, positives, n - positives), 0) AS n_right
        FROM nodes LEFT JOIN reached USING (node_id)
        """,
        tested=predictions_df,
        nodes=nodes_df,
    )


def _test_rows_and_classes(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, dict[int, Moments]]:
    samples_df = _split_samples(spark, data_dir, QUARTER)
    moments_by_class = grouped_moments(samples_df.where(TRAIN), "features", ["label"])
    return samples_df.where(TEST), {
        label: moments for (label,), moments in moments_by_class.items()
    }


def _predict_and_evaluate(
    test: DataFrame, log_odds_expr: str | None, out: Outputs, name: str
) -> DataFrame:
    """Predict from the sign of the log odds and report accuracy. The log odds are null if there is no model."""
    scored_df = test.selectExpr(
        KEY, "label", f"double({log_odds_expr or 'NULL'}) AS log_odds"
    )
    predictions_df = materialize(
        scored_df.selectExpr("*", "int(log_odds > 0) AS predicted")
    )
    out.report(f"{name}_accuracy", metrics.accuracy(predictions_df))
    return predictions_df


def naive_bayes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit Gaussian naive Bayes without class priors, and classify the 25% holdout set."""
    test_df, moments_by_class = _test_rows_and_classes(spark, data_dir)
    log_odds_expr = None
    if len(moments_by_class) == 2:
        negative_score, positive_score = gaussian.naive_bayes(
            moments_by_class
        ).log_scores("features")
        log_odds_expr = f"{positive_score} - {negative_score}"
    with Outputs(spark, output) as out:
        predictions_df = _predict_and_evaluate(
            test_df, log_odds_expr, out, "naive_bayes"
        )
        recall_df = metrics.accuracy(predictions_df, by=["label"]).withColumnRenamed(
            "accuracy", "recall"
        )
        out.report("naive_bayes_recall", recall_df)
        return predictions_df


def linear_discriminant(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Classify the 25% holdout set with linear discriminant analysis."""
    test_df, moments_by_class = _test_rows_and_classes(spark, data_dir)
    model = gaussian.linear_discriminant(moments_by_class)
    with Outputs(spark, output) as out:
        return _predict_and_evaluate(
            test_df,
            model.margin("features") if model else None,
            out,
            "linear_discriminant",
        )


def quadratic_discriminant(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Classify the 25% holdout set with quadratic discriminant analysis."""
    test_df, moments_by_class = _test_rows_and_classes(spark, data_dir)
    if model := gaussian.quadratic_discriminant(moments_by_class):
        test_df = with_batch_columns(
            test_df,
            lambda x: [model.log_odds(to_numpy(x))],
            ["features"],
            "odds double",
            keep=[KEY, "label"],
        )
    with Outputs(spark, output) as out:
        return _predict_and_evaluate(
            test_df, "odds" if model else None, out, "quadratic_discriminant"
        )


def cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate Gaussian naive Bayes on five consecutive folds. Return fold accuracies and their mean and std."""
    samples_df = consecutive_folds(
        _load_samples(spark, data_dir), KEY, FOLDS
    ).withColumnRenamed(KEY, "id")
    dataset = TrainingSet(samples_df, len(FEATURES), FOLDS)
    train_moments = [dataset.class_moments(held_out=fold) for fold in range(FOLDS)]
    prediction_exprs = [
        gaussian.naive_bayes(m).likeliest("features") if len(m) == 2 else "NULL"
        for m in train_moments
    ]
    when_clauses = " ".join(
        f"WHEN {fold} THEN {expr}" for fold, expr in enumerate(prediction_exprs)
    )
    fold_metrics = sql(
        f"""
        SELECT fold, count(*), min(id), max(id), avg(int(label = CASE fold {when_clauses} END)) AS accuracy
        FROM samples GROUP BY fold
        """,
        samples=dataset.rows,
    ).collect()
    accuracy_stats = mean_and_std([row.accuracy for row in sorted(fold_metrics)])
    return create_local_df(
        spark,
        [(*row, *accuracy_stats) for row in fold_metrics],
        "fold int, n bigint, first_id bigint, last_id bigint, accuracy double, mean_accuracy double, "
        "std_accuracy double",
    )


def neighbour_vote(
    spark: SparkSession, data_dir: str, output: str | None = None, k: int = 3
) -> DataFrame:
    """Classify each sample by majority vote of its `k` nearest training neighbours, excluding itself."""
    samples_df = _split_samples(spark, data_dir, FIFTH).withColumnsRenamed(
        {KEY: "id", "features": "vector"}
    )
    votes_df = majority_vote(nearest_neighbours(samples_df, samples_df.where(TRAIN), k))
    predictions_df = materialize(
        samples_df.join(votes_df, "id", "left").selectExpr(
            f"id AS {KEY}",
            "subset",
            "label",
            "coalesce(neighbours, array()) AS neighbours",
            "predicted",
        )
    )
    with Outputs(spark, output) as out:
        out.report(
            "neighbour_vote_accuracy", metrics.accuracy(predictions_df, by=["subset"])
        )
    return predictions_df


def descend_logistic(
    spark: SparkSession, data_dir: str, epochs: int = 100, rate: float = 0.1
) -> DataFrame:
    """Fit logistic regression on radius and texture by gradient descent. Return loss and accuracy per epoch."""
    samples_df = _load_samples(spark, data_dir, ("radius", "texture"))
    split_df = holdout_split(samples_df, KEY, {"test": FIFTH}).selectExpr(
        "*", f"{KEY} AS id", f"int({TEST}) AS fold"
    )
    history = logistic_descent(
        TrainingSet(split_df, width=2, folds=2), (0, 0), rate, epochs
    )
    epoch_rows = [
        (epoch, *weights, *scores) for epoch, (weights, *scores) in enumerate(history)
    ]
    return create_local_df(
        spark,
        epoch_rows,
        "epoch int, w_radius double, w_texture double, loss double, train_accuracy double, test_accuracy double",
    )


def linear_svm(spark: SparkSession, data_dir: str, penalty: float = 1e-4) -> DataFrame:
    """Fit a linear support vector classifier: minimise mean hinge loss plus `penalty` times the squared L2 norm."""
    samples_df = _split_samples(spark, data_dir, FIFTH)
    dataset = TrainingSet(
        samples_df.where(TRAIN).withColumnRenamed(KEY, "id"), len(FEATURES)
    )
    learner = MarginLearner(
        "hinge",
        c=1 / (2 * penalty * max(dataset.size, 1)),
        smoothing=0.005,
        tolerance=1e-4,
    )
    (model,) = fit_margin_models(dataset, [FitSpec(learner)])

    def objective_expr(svm: LinearModel) -> str:
        hinge_loss = (
            f"greatest(0, 1 - {to_signed_label('label')} * {svm.margin('features')})"
        )
        return f"avg({hinge_loss}) FILTER (WHERE {TRAIN}) + {literal(penalty * (svm.weights @ svm.weights))}"

    return samples_df.selectExpr(
        f"count_if({TRAIN}) AS n_train",
        f"count_if({TEST}) AS n_test",
        f"{objective_expr(LinearModel(np.ones(len(FEATURES)), 1.0))} AS start_objective",
        f"{literal(model.weights)} AS weights",
        f"{literal(model.intercept)} AS bias",
        f"{objective_expr(model)} AS objective",
        f"avg(int(({model.margin('features')} > 0) = (label = 1))) FILTER (WHERE {TEST}) AS test_accuracy",
    )


def search_logistic(
    spark: SparkSession, data_dir: str, output: str | None = None, seed: int = 0
) -> DataFrame:
    """Tune the penalty and C of a logistic regression by cross-validated grid search, and refit every candidate.

    All 36 models are trained in shared passes over the data, so the whole search takes about ten scans.
    """
    samples_df = _split_samples(spark, data_dir, QUARTER)
    train_df = stratified_folds(
        samples_df.where(TRAIN).withColumnRenamed(KEY, "id"), "id", "label", FOLDS, seed
    )
    dataset = TrainingSet(train_df, len(FEATURES), FOLDS)
    grid = [
        MarginLearner("logistic", c, penalty)
        for penalty, c in product(PENALTIES, STRENGTHS)
    ]
    fit_specs = [FitSpec(learner) for learner in grid] + [
        FitSpec(learner, fold) for learner in grid for fold in range(FOLDS)
    ]
    models = fit_margin_models(dataset, fit_specs)
    scores = fold_accuracies(dataset, models[len(grid) :])
    means = [mean_and_std(fold_scores)[0] for fold_scores in scores]
    best_idx = max(range(len(grid)), key=lambda i: means[i] or 0.0)
    predictions_df = samples_df.where(TEST).selectExpr(
        f"{literal(grid[best_idx].penalty)} AS penalty",
        f"{literal(grid[best_idx].c)} AS c",
        "label",
        f"int({models[best_idx].margin('features')} > 0) AS predicted",
    )
    with Outputs(spark, output) as out:
        out.report(
            "best_setting", metrics.accuracy(predictions_df, by=["penalty", "c"])
        )
    return create_local_df(
        spark,
        [
            (
                learner.penalty,
                learner.c,
                dataset.size,
                scores[i],
                means[i],
                i == best_idx,
                model.weights,
                model.intercept,
            )
            for i, (learner, model) in enumerate(zip(grid, models))
        ],
        "penalty string, c double, n_train bigint, fold_accuracy array<double>, mean_accuracy double, "
        "is_best boolean, weights array<double>, intercept double",
    )


def least_squares_designs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compare five least-squares designs for predicting area, all fitted from a single scan."""
    valid_df = read_table(spark, data_dir, "biopsies").where(
        all_finite(["radius", "texture", "area"])
    )
    terms = list(dict.fromkeys(term for design in DESIGNS.values() for term in design))
    coef_rows = []
    if moments := grouped_moments(valid_df, vector([*terms, "area"])).get(()):
        fits = {
            name: fit_least_squares(moments, list(map(terms.index, design)))
            for name, design in DESIGNS.items()
        }
        prediction_exprs = [
            f"{linear(vector(DESIGNS[name]), fit.coefficients)} AS {name}"
            for name, fit in fits.items()
        ]
        with Outputs(spark, output) as out:
            out.write(
                "design_predictions",
                valid_df.selectExpr(KEY, "area", *prediction_exprs),
            )
        for name, fit in fits.items():
            coef_rows += [
                (name, i, coef, fit.rank, moments.n, fit.mse)
                for i, coef in enumerate(fit.coefficients)
            ]
    return create_local_df(
        spark,
        coef_rows,
        "design string, term_no int, coefficient double, design_rank int, n bigint, mse double",
    )


JOBS = (
    ingest_matrix,
    normality,
    class_moments,
    gini_splits,
    grow_mean_split_tree,
    naive_bayes,
    linear_discriminant,
    quadratic_discriminant,
    cross_validation,
    neighbour_vote,
    descend_logistic,
    linear_svm,
    search_logistic,
    least_squares_designs,
)
