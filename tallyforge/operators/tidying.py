"""Data-driven table cleanup: dropping columns that contain nulls and unwrapping single-element arrays.

Both pipeline stages change a table's schema based on a single aggregation. `tidy_cells` applies the same two rules to
many tables at once. Since their schemas differ, it takes them in long format, with one row per cell.
"""

from collections.abc import Sequence

from pyspark.ml import Estimator
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType

from tallyforge.functions.literals import names, quote
from tallyforge.operators.encoding import FittedStage, with_expressions
from tallyforge.operators.profiling import aggregate_per_column
from tallyforge.operators.relational import columns_of_type, lookup
from tallyforge.runtime import sql


class NullColumnDropper(Estimator):
    """Finds which of `columns` (default: all) contain a null or NaN. Empty strings and arrays are not missing."""

    def __init__(self, columns: Sequence[str] | None = None):
        super().__init__()
        self.columns = columns

    def _fit(self, dataset: DataFrame) -> "NullColumnDropperModel":
        columns = dataset.columns if self.columns is None else self.columns
        float_cols = columns_of_type(dataset, "double", "float")
        value_exprs = (
            f"nanvl({quote(name)}, NULL)" if name in float_cols else quote(name)
            for name in columns
        )
        n_rows, *counts = dataset.selectExpr(
            "count(*)", *(f"count({expr})" for expr in value_exprs)
        ).first()
        return NullColumnDropperModel(
            [name for name, n_non_null in zip(columns, counts) if n_non_null < n_rows]
        )


class NullColumnDropperModel(FittedStage):
    """Drops the columns selected during fitting, regardless of the data being transformed."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.drop(*self.learned)


class SingletonUnwrapper(Estimator):
    """Finds the array columns among `columns` (default: all) whose maximum array size is exactly one."""

    def __init__(self, columns: Sequence[str] | None = None):
        super().__init__()
        self.columns = columns

    def _fit(self, dataset: DataFrame) -> "SingletonUnwrapperModel":
        columns = dataset.columns if self.columns is None else self.columns
        array_cols = [
            name
            for name in columns
            if isinstance(dataset.schema[name].dataType, ArrayType)
        ]
        sizes = (
            aggregate_per_column(
                dataset, array_cols, {"longest": "max(array_size({x}))"}
            ).collect()
            if array_cols
            else []
        )
        return SingletonUnwrapperModel(
            [name for name, max_size in sizes if max_size == 1]
        )


class SingletonUnwrapperModel(FittedStage):
    """Unwraps the fitted array columns. Empty arrays become null; multi-element arrays raise to avoid data loss."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        def build_unwrap_expr(column: str) -> str:
            return f"if(array_size({column}) > 1, raise_error('too many elements to unwrap'), get({column}, 0))"

        return with_expressions(
            dataset, {name: build_unwrap_expr(quote(name)) for name in self.learned}
        )


def tidy_cells(
    cells: DataFrame,
    records: DataFrame,
    group_keys: Sequence[str],
    record_keys: Sequence[str],
) -> DataFrame:
    """Drop incomplete columns and unwrap single-element arrays within each `group_keys` group (null-safe).

    `records` has one row per record. `cells` has one row per value, with its `record_keys`, `column_name`, `value`
    and, for arrays, `n_items` and `first_item`. Returns the cells of the columns present in every record of their
    group, with an `unwrapped` flag indicating whether `value` was replaced by the first item.
    """
    group_expr = f"struct({names(*group_keys)}) AS _group"
    group_sizes = records.selectExpr(group_expr).groupBy("_group").count()
    grouped = cells.selectExpr("*", group_expr)
    column_stats = sql(
        """
        SELECT _group, column_name, count(*) AS n_filled, count(n_items) = count(*) AND max(n_items) = 1 AS unwrapped
        FROM grouped GROUP BY ALL
        """,
        grouped=grouped,
    )
    complete_cols = (
        lookup(column_stats, group_sizes, ["_group"], ["column_name"])
        .where("n_filled = count")
        .drop("n_filled", "count")
    )
    retained_cells = lookup(
        grouped, complete_cols, ["_group", "column_name"], record_keys, "inner"
    )
    unwrapped_cells = with_expressions(
        retained_cells, {"value": "if(unwrapped, first_item, value)"}
    )
    return unwrapped_cells.select(
        *map(quote, cells.drop("n_items", "first_item").columns), "unwrapped"
    )
