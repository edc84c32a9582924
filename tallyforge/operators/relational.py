"""Joins, unions, ranking and deduplication that are robust to key skew."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType, StructField, StructType

from tallyforge.functions.literals import literal, names, quote
from tallyforge.runtime import materialize_with_total, sql

# A lookup table is broadcast only if its estimated size is within this limit.
MAX_BROADCAST_BYTES = 32 << 20
ROW_OVERHEAD_BYTES = 64
# Fraction of the broadcast limit to fill with the hot keys of a larger table, assuming average-sized rows.
TARGET_FILL_RATIO = 0.9


class LookupTable:
    """A table with few rows per key, for joining to a DataFrame whose join keys may be heavily skewed.

    The table is materialized once and its size is estimated. A small table is broadcast, avoiding a shuffle.
    Otherwise the join is salted, and each lookup row is replicated only to the salts that occur with its key:
    hot keys are spread across all tasks, while rare keys need little replication.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str]):
        self.keys = list(keys)
        row_bytes = " + ".join(
            [f"{ROW_OVERHEAD_BYTES}L", *map(_field_bytes, table.schema)]
        )
        self.rows, self.bytes = materialize_with_total(table, row_bytes)

    @property
    def is_broadcast(self) -> bool:
        """Whether the table is small enough for a broadcast join."""
        return self.bytes <= MAX_BROADCAST_BYTES

    def attach_to(
        self, df: DataFrame, spread_by: Sequence[str], how: str = "left"
    ) -> DataFrame:
        """Join the table to `df`. The salt is a hash of the `spread_by` columns, which should vary within a key."""
        if self.is_broadcast:
            return df.join(self.rows.hint("broadcast"), self.keys, how)
        n_salts = 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        salted = df.selectExpr(
            "*", f"pmod(xxhash64({names(*spread_by)}), {n_salts}) AS _salt"
        )
        replicated = (
            salted.select(*self.keys, "_salt").distinct().join(self.rows, self.keys)
        )
        return salted.join(replicated, [*self.keys, "_salt"], how).drop("_salt")


class SkewedLookupTable(LookupTable):
    """A `LookupTable` whose `frequency_col` counts the probe rows per key. That column is excluded from the join.

    If the table is too large to broadcast, only its hot keys are broadcast. Rows with other keys are shuffled and
    need no salting, since none of those keys is hot. The probe side is scanned twice, so it should be materialized.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str], frequency_col: str):
        super().__init__(table, keys)
        with_frequency = self.rows
        self.rows = self.rows.drop(frequency_col)
        self.wanted = None
        if self.bytes > MAX_BROADCAST_BYTES > 0:
            share = TARGET_FILL_RATIO * MAX_BROADCAST_BYTES / self.bytes
            (cutoff,) = with_frequency.selectExpr(
                f"approx_percentile({quote(frequency_col)}, {literal(1 - share)})"
            ).first()
            self.wanted = LookupTable(
                with_frequency.where(f"{quote(frequency_col)} > {cutoff}").drop(
                    frequency_col
                ),
                keys,
            )
            self.others = with_frequency.where(
                f"{quote(frequency_col)} <= {cutoff}"
            ).drop(frequency_col)

    def attach_to(
        self, df: DataFrame, spread_by: Sequence[str], how: str = "left"
    ) -> DataFrame:
        """Join the table to `df`. `how` must be 'left' or 'inner'."""
        if not (self.wanted and self.wanted.is_broadcast):
            return super().attach_to(df, spread_by, how)
        cold_rows = df.join(self.wanted.rows.hint("broadcast"), self.keys, "left_anti")
        cold_joined = cold_rows.join(self.others.hint("merge"), self.keys, how)
        return concat(self.wanted.attach_to(df, spread_by, "inner"), cold_joined)


def lookup(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join `df` to a single-use `LookupTable`."""
    return LookupTable(table, keys).attach_to(df, spread_by, how)


def concat(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def conform(df: DataFrame, schema: StructType, default: object = None) -> DataFrame:
    """Select, order and cast columns to match `schema`, filling missing columns with `default`."""
    existing_columns = set(df.columns)
    return df.selectExpr(
        *(
            f"cast({quote(field.name) if field.name in existing_columns else literal(default)} "
            f"AS {field.dataType.simpleString()}) AS {quote(field.name)}"
            for field in schema
        )
    )


def columns_of_type(df: DataFrame, *types: str) -> list[str]:
    """Return the names of the columns whose type is one of `types`, such as 'double' or 'string'."""
    return [name for name, dtype in df.dtypes if dtype in types]


def with_group_size(
    df: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    name: str = "group_size",
) -> DataFrame:
    """Add a column with the row count of each row's group. Rows with a null key get a group size of 1."""
    group_sizes = sql(
        f"SELECT {names(*keys)}, count(*) AS _size FROM df GROUP BY ALL", df=df
    )
    joined = lookup(df, group_sizes.where("_size > 1"), keys, spread_by)
    return joined.selectExpr(
        *map(quote, df.columns), f"coalesce(_size, 1) AS {quote(name)}"
    )


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: str, k: int, name: str = "place"
) -> DataFrame:
    """Return the top `k` rows per group, ranked from 1. Spark applies the limit per partition before the shuffle."""
    rank_expr = f"row_number() OVER (PARTITION BY {names(*keys)} ORDER BY {order_by})"
    return df.selectExpr("*", f"{rank_expr} AS {quote(name)}").where(
        f"{quote(name)} <= {k}"
    )


def keep_latest(
    df: DataFrame, keys: Sequence[str], version_col: str, count_col: str
) -> DataFrame:
    """Deduplicate by `keys`, keeping the row with the highest `version_col` and summing `count_col` per key.

    The result can be unioned with newer rows and deduplicated again to perform an upsert.
    """
    value_cols = [column for column in df.columns if column not in (*keys, count_col)]
    merged = sql(
        f"""
        SELECT {names(*keys)}, max_by(struct({names(*value_cols)}), {quote(version_col)}) AS _latest,
               sum({quote(count_col)}) AS {quote(count_col)}
        FROM df GROUP BY ALL
        """,
        df=df,
    )
    return merged.selectExpr(
        *(
            f"_latest.{quote(name)}" if name in value_cols else quote(name)
            for name in df.columns
        )
    )


def shared_items(
    df: DataFrame, group_col: str, item_col: str, measure_col: str
) -> DataFrame:
    """Return one row per item and pair of groups that both contain it, with the measure from each group.

    `df` should hold short top-k lists for a small number of groups, as returned by `top_per_group`.
    """
    return sql(
        f"""
        SELECT {quote(item_col)}, a.{quote(group_col)} AS group_a, b.{quote(group_col)} AS group_b,
               a.{quote(measure_col)} AS measure_a, b.{quote(measure_col)} AS measure_b
        FROM df AS a JOIN df AS b USING ({quote(item_col)})
        WHERE a.{quote(group_col)} < b.{quote(group_col)}
        """,
        df=df,
    )


def pivot_by_position(
    df: DataFrame,
    keys: Sequence[str],
    position_col: str,
    columns: Sequence[str],
    width: int = 32,
) -> DataFrame:
    """Pivot each key's rows into columns by position. Columns for position i > 0 get the suffix `_i`.

    To bound the column count, a key with more than `width` positions overflows into additional rows, whose
    suffixes are relative to their own `first_position`.
    """
    position = quote(position_col)
    n_slots = min((df.selectExpr(f"max({position})").first()[0] or 0) + 1, width)
    suffixes = ["", *(f"_{slot}" for slot in range(1, n_slots))]
    pivot_exprs = ", ".join(
        f"max(if({position} % {width} = {slot}, {quote(column)}, NULL)) AS {quote(column + suffix)}"
        for slot, suffix in enumerate(suffixes)
        for column in columns
    )
    first_position = f"{position} - {position} % {width} AS first_position"
    return sql(
        f"SELECT {names(*keys)}, {first_position}, {pivot_exprs} FROM df GROUP BY ALL",
        df=df,
    )


def _field_bytes(field: StructField) -> str:
    """Return a SQL expression that estimates a column's size in bytes for one row."""
    if isinstance(field.dataType, NumericType):
        return "8"
    return f"8 + coalesce(octet_length(string({quote(field.name)})), 0)"
