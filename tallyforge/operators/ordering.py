"""Distributed row numbering and running totals for data too large for a single task.

A window over a whole table, or over a heavily skewed group, runs in a single task. These operators range-partition
the rows, aggregate each partition, and add the totals of the preceding partitions as an offset.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame

from tallyforge.functions.literals import column_list_prefix, literal, names, quote
from tallyforge.runtime import materialize, sql

# monotonically_increasing_id() stores the row number in this many low bits and the partition ID in the upper bits.
ROW_BITS = 33


def with_position(
    df: DataFrame, order_by: str, output_column: str = "position"
) -> DataFrame:
    """Add a zero-based global row number using a single sort. The output remains sorted by `order_by`."""
    sorted_df = materialize(
        sql(
            f"SELECT *, monotonically_increasing_id() AS _serial FROM (TABLE df ORDER BY {order_by})",
            df=df,
        )
    )
    partition_id_expr = f"int(shiftright(_serial, {ROW_BITS}))"
    partition_sizes = dict(
        sql(
            f"SELECT {partition_id_expr}, count(*) FROM ordered GROUP BY ALL",
            ordered=sorted_df,
        ).collect()
    )
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=0,
    )
    position_expr = (
        f"{literal(offsets)}[{partition_id_expr}] + (_serial & {(1 << ROW_BITS) - 1})"
    )
    return sorted_df.selectExpr(
        "* EXCEPT (_serial)", f"{position_expr} AS {quote(output_column)}"
    )


def with_batches(df: DataFrame, order_by: str, batch_size: int) -> DataFrame:
    """Split sorted rows into batches of `batch_size`, adding `batch_no` and `slot` (the index within the batch)."""
    return with_position(df, order_by, "_position").selectExpr(
        "* EXCEPT (_position)",
        f"_position DIV {batch_size} AS batch_no",
        f"int(_position % {batch_size}) AS slot",
    )


def running_totals(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str], amounts: Sequence[str]
) -> DataFrame:
    """For each amount column `x`, add `x_before` (sum of the group's preceding rows) and `x_total` (group total).

    `by` must contain at least one column, and `order_by` must be unique within each group. Null keys in `by`
    form their own group.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*by, *order_by).selectExpr(
            "*", "spark_partition_id() AS _range"
        )
    )
    cumulative_window = f"ORDER BY {names(*order_by)} ROWS UNBOUNDED PRECEDING"

    def format_per_amount(template: str) -> str:
        return ", ".join(template.format(x=amount) for amount in amounts)

    if partitioned_df.rdd.getNumPartitions() <= 1:
        # Adaptive query execution coalesced a small input into one partition, so no offsets are needed.
        return sql(
            f"""
            SELECT {names(*df.columns)},
                   {format_per_amount("(sum({x}) OVER so_far) - {x} AS {x}_before, sum({x}) OVER whole AS {x}_total")}
            FROM ranges
            WINDOW so_far AS (PARTITION BY {names(*by)} {cumulative_window}), whole AS (PARTITION BY {names(*by)})
            """,
            ranges=partitioned_df,
        )
    join_condition = " AND ".join(
        f"r.{quote(key)} <=> o.{quote(key)}" for key in (*by, "_range")
    )
    return sql(
        f"""
        WITH offsets AS (
            SELECT {column_list_prefix(by)} _range,
                   {format_per_amount("(sum(sum({x})) OVER earlier) - sum({x}) AS {x}_offset")},
                   {format_per_amount("sum(sum({x})) OVER whole AS {x}_total")}
            FROM ranges GROUP BY {column_list_prefix(by)} _range
            WINDOW earlier AS (PARTITION BY {names(*by)} ORDER BY _range), whole AS (PARTITION BY {names(*by)})
        ), shifted AS (
            SELECT r.*, {format_per_amount("{x}_offset, {x}_total")} FROM ranges AS r LEFT JOIN offsets AS o ON {join_condition}
        )
        SELECT {names(*df.columns)}, {format_per_amount("{x}_offset - {x} + sum({x}) OVER so_far AS {x}_before, {x}_total")}
        FROM shifted
        WINDOW so_far AS (PARTITION BY {column_list_prefix(by)} _range {cumulative_window})
        """,
        ranges=partitioned_df,
    )


def head_and_tail(df: DataFrame, ascending: Mapping[str, bool], n: int) -> DataFrame:
    """Return the first and last `n` rows in sort order (nulls last), with `side` and a one-based row number `place`.

    `ascending` maps each sort column to its direction. The head and tail each use a top-k scan, avoiding a full sort.
    """
    sort_order = ", ".join(
        f"{quote(key)} {'ASC' if is_asc else 'DESC'} NULLS LAST"
        for key, is_asc in ascending.items()
    )
    reverse_order = ", ".join(
        f"{quote(key)} {'DESC' if is_asc else 'ASC'} NULLS FIRST"
        for key, is_asc in ascending.items()
    )
    return sql(
        f"""
        WITH ends AS (
            (SELECT 'head' AS side, * FROM df ORDER BY {sort_order} LIMIT {n})
            UNION ALL
            (SELECT 'tail' AS side, * FROM df ORDER BY {reverse_order} LIMIT {n})
        )
        SELECT side,
               row_number() OVER (PARTITION BY side ORDER BY {sort_order})
                   + if(side = 'head', 0, greatest((SELECT count(*) FROM df) - {n}, 0)) AS place,
               * EXCEPT (side)
        FROM ends
        """,
        df=df,
    )
