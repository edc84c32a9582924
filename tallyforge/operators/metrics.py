"""Evaluation metrics for classification and regression."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyforge.functions.literals import column_list_prefix, literal, quote
from tallyforge.operators.encoding import distinct_levels
from tallyforge.runtime import materialize, sql


def accuracy(
    df: DataFrame,
    label: str = "label",
    predicted: str = "predicted",
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the labelled row count `n` and the accuracy on those rows for each group."""
    return sql(
        f"""
        SELECT {column_list_prefix(by)} count(*) AS n, avg(int({quote(label)} = {quote(predicted)})) AS accuracy
        FROM df WHERE {quote(label)} IS NOT NULL GROUP BY ALL
        """,
        df=df,
    )


def confusion_counts(
    df: DataFrame, label: str = "label", predicted: str = "predicted"
) -> DataFrame:
    """Count each observed (`actual`, `predicted`) pair as `n`, for use by the classification metrics below."""
    query = f"SELECT {quote(label)} AS actual, {quote(predicted)} AS predicted, count(*) AS n FROM df GROUP BY ALL"
    return materialize(sql(query, df=df))


def class_scores(counts: DataFrame) -> DataFrame:
    """Compute counts, `recall` and `f1` for each class that appears as a label or a prediction."""
    return sql(
        """
        WITH classes AS (
            SELECT class, sum(n * (1 - side)) AS n_true, sum(n * side) AS n_predicted,
                   sum(if(actual = predicted, n * side, 0)) AS n_right
            FROM counts LATERAL VIEW posexplode(array(actual, predicted)) AS side, class
            WHERE class IS NOT NULL GROUP BY class
        )
        SELECT *, coalesce(try_divide(n_right, n_true), 0) AS recall, 2 * n_right / (n_true + n_predicted) AS f1
        FROM classes
        """,
        counts=counts,
    )


def overall_scores(counts: DataFrame) -> DataFrame:
    """Return a single row with `accuracy` and `macro_f1`, the unweighted mean of the per-class F1 scores."""
    return class_scores(counts).selectExpr(
        "sum(n_right) / sum(n_true) AS accuracy", "avg(f1) AS macro_f1"
    )


def confusion_matrix(counts: DataFrame) -> DataFrame:
    """Return one row per pair of classes, including zero counts, with the `recall` and `f1` of the `actual` class."""
    scores = class_scores(counts)
    classes = f"cast({literal(distinct_levels(scores, 'class'))} AS array<{dict(scores.dtypes)['class']}>)"
    return sql(
        f"""
        SELECT actual, predicted, coalesce(n, 0) AS n, recall, f1
        FROM (SELECT class AS actual, explode({classes}) AS predicted, recall, f1 FROM scores)
        LEFT JOIN counts USING (actual, predicted)
        """,
        scores=scores,
        counts=counts,
    )


def regression_errors(
    df: DataFrame, target: str, predicted: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the row count `n`, MAE, MSE and R-squared (relative to the group mean) for each group."""
    error = f"({quote(predicted)} - {quote(target)})"
    return sql(
        f"""
        SELECT {column_list_prefix(by)} count(*) AS n, avg(abs({error})) AS mae, avg({error} * {error}) AS mse,
               1 - try_divide(avg({error} * {error}), var_pop({quote(target)})) AS r2
        FROM df GROUP BY ALL
        """,
        df=df,
    )
