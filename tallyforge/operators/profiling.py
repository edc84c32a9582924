"""Column profiling and data quality checks."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tallyforge.functions.literals import column_list_prefix, literal, names, quote
from tallyforge.functions.numeric import finite
from tallyforge.operators.ordering import running_totals
from tallyforge.operators.quantiles import quantiles
from tallyforge.operators.relational import columns_of_type
from tallyforge.runtime import sql

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def unpivot(
    df: DataFrame, values: Mapping[str, str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot named expressions into `column_name` and `value`, one row per input row and expression, keeping nulls."""
    stack_args = ", ".join(
        f"{literal(name)}, {value}" for name, value in values.items()
    )
    return df.selectExpr(
        *map(quote, keep), f"stack({len(values)}, {stack_args}) AS (column_name, value)"
    )


def unpivot_numbers(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric columns as doubles, replacing non-finite values with null."""
    return unpivot(
        df, {column: finite(f"double({quote(column)})") for column in columns}, keep
    )


def aggregate_per_column(
    df: DataFrame,
    columns: Sequence[str],
    aggregates: Mapping[str, str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Apply the same aggregates to several columns in one scan, returning one row per group and `column_name`.

    In each aggregate, `{x}` is a placeholder for the column, with NaN and infinite values treated as null.
    Without `by`, one row per column is returned even if the input is empty.
    """
    float_columns = columns_of_type(df, "double", "float")
    struct_exprs = []
    for column in columns:
        value_expr = finite(quote(column)) if column in float_columns else quote(column)
        agg_exprs = (
            f"{aggregate.replace('{x}', value_expr)} AS {quote(name)}"
            for name, aggregate in aggregates.items()
        )
        struct_exprs.append(
            f"struct({literal(column)} AS column_name, {', '.join(agg_exprs)})"
        )
    return sql(
        f"""
        SELECT {column_list_prefix(by)} inline(profiles)
        FROM (SELECT {column_list_prefix(by)} array({", ".join(struct_exprs)}) AS profiles FROM df GROUP BY ALL)
        """,
        df=df,
    )


def describe(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    probabilities: Mapping[str, float] = QUARTILES,
) -> DataFrame:
    """Return counts, mean, sample standard deviation, min, max and exact quantiles of each column's finite values."""
    aggregates = {
        "n": "count({x})",
        "n_missing": "count(*) - count({x})",
        "mean_value": "avg({x})",
        "std": "stddev_samp({x})",
        "min_value": "double(min({x}))",
        "max_value": "double(max({x}))",
    }
    join_keys = [*by, "column_name"]
    return sql(
        f"""
        SELECT m.* EXCEPT (max_value), {names(*probabilities)}, max_value
        FROM moments AS m LEFT JOIN cuts AS c ON {" AND ".join(f"m.{quote(k)} <=> c.{quote(k)}" for k in join_keys)}
        """,
        moments=aggregate_per_column(df, columns, aggregates, by),
        cuts=quantiles(
            unpivot_numbers(df, columns, by), "value", join_keys, probabilities
        ),
    )


def audit_columns(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    long_text_threshold: int = 100,
) -> DataFrame:
    """Return each column's row count, null count, exact distinct count and, for strings, maximum length.

    `is_long` flags string columns that may contain free text or nested records rather than simple values.
    """
    string_columns = literal(columns_of_type(df, "string"))
    return sql(
        f"""
        WITH counted AS (SELECT {column_list_prefix(by)} column_name, value, count(*) AS copies FROM cells GROUP BY ALL),
        audited AS (
            SELECT {column_list_prefix(by)} column_name, sum(copies) AS n_rows, sum(if(value IS NULL, copies, 0)) AS n_null,
                   count(value) AS n_distinct,
                   max(if(array_contains({string_columns}, column_name), length(value), NULL)) AS max_length
            FROM counted GROUP BY ALL
        )
        SELECT *, max_length >= {long_text_threshold} AS is_long FROM audited
        """,
        cells=unpivot(
            df, {column: f"string({quote(column)})" for column in columns}, by
        ),
    )


def class_balance(df: DataFrame, label: str, by: Sequence[str]) -> DataFrame:
    """Return the class distribution per group: each label's count `n` and proportion `share`."""
    return sql(
        f"""
        SELECT {names(*by, label)}, count(*) AS n,
               count(*) / sum(count(*)) OVER (PARTITION BY {names(*by)}) AS share
        FROM df GROUP BY {names(*by, label)}
        """,
        df=df,
    )


def hit_rates(df: DataFrame, by: Sequence[str], condition: str) -> DataFrame:
    """Return each group's row count `n`, the number of rows matching `condition` as `n_hits`, and the hit `rate`."""
    return sql(
        f"""
        SELECT {names(*by)}, count(*) AS n, count_if({condition}) AS n_hits, count_if({condition}) / count(*) AS rate
        FROM df GROUP BY ALL
        """,
        df=df,
    )


def frequent_values(df: DataFrame, column: str, count_threshold: int) -> DataFrame:
    """Return the non-null values that occur more than `count_threshold` times."""
    quoted_column = quote(column)
    return sql(
        f"SELECT {quoted_column} FROM df WHERE {quoted_column} IS NOT NULL GROUP BY ALL HAVING count(*) > {count_threshold}",
        df=df,
    )


def find_total_mismatches(
    df: DataFrame, part_columns: Sequence[str], total_column: str, tolerance: float
) -> DataFrame:
    """Return rows where the absolute difference `gap` between `parts_sum` and the total exceeds `tolerance`.

    Missing values in `part_columns` are treated as 0.
    """
    sum_expr = " + ".join(
        f"coalesce({finite(quote(column))}, 0)" for column in part_columns
    )
    diff_df = df.selectExpr(
        "*",
        f"{sum_expr} AS parts_sum",
        f"abs({sum_expr} - {finite(quote(total_column))}) AS gap",
    )
    return diff_df.where(f"gap > {literal(tolerance)}")


def compare_key_sets(
    df: DataFrame, left: str, right: str, by: Sequence[str]
) -> DataFrame:
    """Compare the distinct non-null values of two columns per group, omitting groups that have none.

    Returns `n_left`, `n_right`, `n_both` and `n_same_place`, the number of positions at which the two sorted lists
    match. A value counts towards `n_same_place` if it appears in both columns with the same rank.
    """
    membership_df = sql(
        f"""
        SELECT {column_list_prefix(by)} _key, max(1 - side) AS on_left, max(side) AS on_right
        FROM df LATERAL VIEW posexplode(array({names(left, right)})) AS side, _key
        WHERE _key IS NOT NULL GROUP BY ALL
        """,
        df=df,
    )
    return sql(
        f"""
        SELECT {column_list_prefix(by)} sum(on_left) AS n_left, sum(on_right) AS n_right, sum(on_left * on_right) AS n_both,
               count_if(on_left = on_right AND on_left_before = on_right_before) AS n_same_place
        FROM placed GROUP BY ALL
        """,
        placed=running_totals(membership_df, by, ["_key"], ["on_left", "on_right"]),
    )
