"""Pearson and Spearman correlation over pairwise complete rows."""

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import DataFrame

from tallyforge.functions.literals import (
    array,
    column_list_prefix,
    literal,
    names,
    quote,
)
from tallyforge.functions.numeric import finite, is_finite
from tallyforge.operators.ordering import running_totals
from tallyforge.runtime import concurrently, materialize, sql

# A value is a hot key if it occurs in more than 1 / FREQUENT_VALUES of a column's rows, so each column has fewer
# than FREQUENT_VALUES hot keys.
FREQUENT_VALUES = 1000


def pearson(x: str, y: str) -> str:
    """Build a SQL aggregate for the Pearson correlation of two non-null expressions (null if either is constant)."""
    has_variance = f"min({x}) < max({x}) AND min({y}) < max({y})"
    return f"if({has_variance}, try_divide(covar_pop({x}, {y}), stddev_pop({x}) * stddev_pop({y})), NULL)"


def correlation_matrix(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Return `col_a`, `col_b`, `n`, `pearson` and `spearman` for each pair of columns. `key` must be unique.

    Each pair uses only the rows where both values are finite and is ranked within those rows, with ties assigned their
    average rank. Each column is still sorted only once: its distinct values are counted per null pattern of the paired
    columns, and ranks are derived from the running totals of those counts. A table without nulls therefore shuffles
    one rank per cell. The ranks of hot keys are broadcast to avoid skew in the join that looks up the remaining ranks.
    """
    columns = sorted(columns)
    value_cols = [f"v{i}" for i in range(len(columns))]
    finite_exprs = (
        f"{finite(f'double({quote(column)})')} AS {alias}"
        for column, alias in zip(columns, value_cols)
    )
    values_df = df.selectExpr(f"{quote(key)} AS _row", *finite_exprs)
    pearson_df, spearman_df = concurrently(
        df.sparkSession,
        lambda: materialize(pearson_matrix(df, columns)),
        lambda: _rank_correlations(values_df, value_cols),
    )
    named_df = spearman_df.selectExpr(
        f"{literal(columns)}[i] AS col_a", f"{literal(columns)}[j] AS col_b", "spearman"
    )
    return pearson_df.join(named_df, ["col_a", "col_b"], "left")


def null_pattern_ids(df: DataFrame, columns: Sequence[str]) -> list[int]:
    """Return a zero-based ID per column. Columns that are null in exactly the same rows share an ID."""
    pairs = list(combinations(range(len(columns)), 2))
    null_flags = df.selectExpr(
        *(f"{quote(column)} IS NULL AS gap{i}" for i, column in enumerate(columns))
    ).distinct()
    differs = dict(
        zip(
            pairs,
            null_flags.selectExpr(
                *(f"bool_or(gap{i} != gap{j})" for i, j in pairs)
            ).first(),
        )
    )
    first_matches = [
        next(i for i in range(j + 1) if not differs.get((i, j)))
        for j in range(len(columns))
    ]
    return [
        sorted(set(first_matches)).index(first_match) for first_match in first_matches
    ]


def _rank_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the `spearman` correlation for each pair of column indices `i` and `j`.

    Only the cross products require joining the ranks back to their rows.
    """
    patterns = null_pattern_ids(df, columns)
    count_cols = {
        f"with_{pattern}": column for pattern, column in zip(patterns, columns)
    }
    cells = df.selectExpr(
        "*", f"posexplode({array(columns)}) AS (column_no, value)"
    ).where("value IS NOT NULL")
    count_exprs = ", ".join(
        f"count({column}) AS {name}" for name, column in count_cols.items()
    )
    value_counts = sql(
        f"SELECT column_no, value, {count_exprs} FROM cells GROUP BY ALL", cells=cells
    )
    frequency, total = (
        f"{array(f'with_{p}{suffix}' for p in patterns)}[column_no]"
        for suffix in ("", "_total")
    )
    ranks = running_totals(
        value_counts, ["column_no"], ["value"], list(count_cols)
    ).selectExpr(
        *value_counts.columns,
        f"{array(f'{name}_before + ({name} - {name}_total) / 2' for name in count_cols)} AS rank_with",
        f"{frequency} * {FREQUENT_VALUES} > {total} AS is_hot",
    )
    squares = array(
        f"sum({name} * rank_with[{p}] * rank_with[{p}])"
        for p, name in enumerate(count_cols)
    )
    products = array(
        f"struct({i} AS i, {j} AS j, sum(r{i}[{patterns[j]}] * r{j}[{patterns[i]}]) AS product)"
        for i, j in combinations(range(len(columns)), 2)
    )
    return sql(
        f"""
        WITH hot AS (
            SELECT column_no, value, rank_with FROM ranks WHERE is_hot
        ), ranked_cells AS (
            SELECT /*+ BROADCAST(hot) */ _row, column_no, rank_with FROM cells JOIN hot USING (column_no, value)
            UNION ALL
            SELECT /*+ MERGE(ranks) */ _row, column_no, rank_with
            FROM (SELECT /*+ BROADCAST(hot) */ * FROM cells ANTI JOIN hot USING (column_no, value))
            JOIN ranks USING (column_no, value)
        ), ranked_rows AS (
            SELECT {", ".join(f"by_column[{i}] AS r{i}" for i in range(len(columns)))}
            FROM (
                SELECT map_from_arrays(collect_list(column_no), collect_list(rank_with)) AS by_column
                FROM (TABLE ranked_cells DISTRIBUTE BY _row) GROUP BY _row
            )
        ), spreads AS (
            SELECT column_no, {squares} AS squares FROM ranks GROUP BY column_no
        )
        SELECT i, j, try_divide(product, sqrt(a.squares[pattern[j]] * b.squares[pattern[i]])) AS spearman
        FROM (SELECT inline(sums), {literal(patterns)} AS pattern FROM (SELECT {products} AS sums FROM ranked_rows))
        JOIN spreads AS a ON a.column_no = i JOIN spreads AS b ON b.column_no = j
        """,
        cells=cells.drop(*columns),
        ranks=materialize(ranks),
    )


def label_correlations(
    df: DataFrame, value: str, label: str, by: Sequence[str]
) -> DataFrame:
    """Compute `n` and the `pearson` and `spearman` correlations between a value and a 0/1 label for each group.

    Ranking a binary label does not affect the correlation, so only the distinct values are ranked, and the ranks
    are never joined back to the rows.
    """
    value, label = quote(value), quote(label)
    value_counts = sql(
        f"SELECT {column_list_prefix(by)} {value} AS x, count(*) AS copies, sum({label}) AS ones FROM df GROUP BY ALL",
        df=df,
    )
    return sql(
        f"""
        WITH by_rank AS (
            SELECT {column_list_prefix(by)}
                   try_divide(sum(ones * centred_rank), sqrt(
                       sum(copies * pow(centred_rank, 2)) * sum(ones) * (1 - sum(ones) / sum(copies)))) AS spearman
            FROM (SELECT *, copies_before + (copies - copies_total) / 2 AS centred_rank FROM totals) GROUP BY ALL
        ), by_value AS (
            SELECT {column_list_prefix(by)} count(*) AS n, {pearson(value, label)} AS pearson FROM df GROUP BY ALL
        )
        SELECT * FROM by_value JOIN by_rank USING ({names(*by)})
        """,
        df=df,
        totals=running_totals(value_counts, by, ["x"], ["copies"]),
    )


def pearson_matrix(
    df: DataFrame, columns: Sequence[str] | Mapping[str, str]
) -> DataFrame:
    """Compute pairwise Pearson correlations of columns or named expressions in one scan with a small shuffle."""
    exprs = (
        columns
        if isinstance(columns, Mapping)
        else {column: quote(column) for column in columns}
    )
    labels = sorted(exprs)
    pairs = list(combinations(range(len(labels)), 2))
    values_df = df.selectExpr(
        *(
            f"{finite(f'double({exprs[label]})')} AS v{i}"
            for i, label in enumerate(labels)
        )
    )
    # Append an all-null row so that every pair appears in the result, even when the input is empty.
    return sql(
        f"""
        WITH cells AS (
            SELECT inline({array(f"struct({i} AS i, {j} AS j, v{i} AS a, v{j} AS b)" for i, j in pairs)})
            FROM (TABLE rows UNION ALL SELECT {", ".join(["NULL"] * len(labels))})
        )
        SELECT {literal(labels)}[i] AS col_a, {literal(labels)}[j] AS col_b, count(x) AS n,
               {pearson("x", "y")} AS pearson
        FROM (SELECT i, j, if(b IS NULL, NULL, a) AS x, if(a IS NULL, NULL, b) AS y FROM cells) GROUP BY i, j
        """,
        rows=values_df,
    )
