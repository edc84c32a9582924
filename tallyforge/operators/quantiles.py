"""Exact and approximate quantiles per group."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tallyforge.functions.literals import column_list_prefix, literal, names, quote
from tallyforge.functions.numeric import is_finite
from tallyforge.operators.ordering import running_totals
from tallyforge.runtime import sql


def quantiles(
    df: DataFrame, value: str, by: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """For each group with finite values, return their count `n` and one quantile column per named probability.

    Quantiles are exact, interpolated linearly at position q * (n - 1). Unlike Spark's built-in `percentile`, which
    holds all of a group's distinct values in one task's memory, this keeps them distributed across partitions.
    """
    quantile_exprs = ", ".join(
        f"{_interpolate(literal(q))} AS {quote(name)}"
        for name, q in probabilities.items()
    )
    return sql(
        f"SELECT {column_list_prefix(by)} n, {quantile_exprs} FROM ranked GROUP BY {column_list_prefix(by)} n",
        ranked=_rank_values(df, value, by),
    )


def letter_values(df: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """Return lower and upper quantiles at tail probabilities 1/4, 1/8, etc., down to about eight values per tail."""
    return sql(
        f"""
        WITH depths AS (
            SELECT *, pow(0.5D, depth + 1) AS tail_share
            FROM ranked LATERAL VIEW explode(sequence(1, greatest(length(bin(n)) - 4, 1))) AS depth
        )
        SELECT {column_list_prefix(by)} depth, n, tail_share,
               {_interpolate("tail_share")} AS low, {_interpolate("(1 - tail_share)")} AS high
        FROM depths GROUP BY {column_list_prefix(by)} depth, n, tail_share
        """,
        ranked=_rank_values(df, value, by),
    )


def approximate_percentiles(
    df: DataFrame,
    value: str,
    by: Sequence[str],
    percentiles: Sequence[int],
    rank_error: float = 1e-4,
) -> DataFrame:
    """Return one row per group and percentile `pct`. Mergeable sketches need only one scan and a small shuffle."""
    probabilities = literal([percentile / 100 for percentile in percentiles])
    return sql(
        f"""
        WITH sketched AS (
            SELECT {column_list_prefix(by)} count(*) AS n,
                   percentile_approx({value}, {probabilities}, {round(1 / rank_error)}) AS estimates
            FROM df WHERE {is_finite(value)} GROUP BY ALL
        )
        SELECT {column_list_prefix(by)} {literal(percentiles)}[i] AS pct, n, value
        FROM sketched LATERAL VIEW posexplode(estimates) AS i, value
        """,
        df=df,
    )


def percentile_rank(value: str, score: float) -> str:
    """Return a SQL aggregate expression for the percentile rank (0 to 100) of `score` among the values."""
    count_below, count_at_or_below = (
        f"count_if({value} {comparison} {literal(score)})" for comparison in ("<", "<=")
    )
    return f"try_divide(({count_below} + {count_at_or_below} + int({count_at_or_below} > {count_below})) * 50D, count({value}))"


def _rank_values(df: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """Return each group's distinct finite values with their first and last zero-based positions in sort order."""
    value_counts_df = sql(
        f"""
        SELECT {column_list_prefix(by)} double({value}) AS _value, count(*) AS copies
        FROM df WHERE {is_finite(value)} GROUP BY ALL
        """,
        df=df,
    )
    return sql(
        f"""
        SELECT {names(*by)}, _value, copies_total AS n,
               copies_before AS first_position, copies_before + copies - 1 AS last_position
        FROM totals
        """,
        totals=running_totals(value_counts_df, by, ["_value"], ["copies"]),
    )


def _interpolate(probability: str) -> str:
    position = f"({probability} * (n - 1))"
    low = f"min(_value) FILTER (WHERE last_position >= floor({position}))"
    high = f"max(_value) FILTER (WHERE first_position <= ceil({position}))"
    return f"{low} + ({high} - {low}) * ({position} - floor({position}))"
