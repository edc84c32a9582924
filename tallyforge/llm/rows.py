"""Helpers for passing a caller's columns through an operator and processing rows in size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, NumericType, StringType, StructType

from tallyforge.functions.literals import names, quote
from tallyforge.llm.arrays import lengths_to_offsets, runs
from tallyforge.llm.screened_join import prefiltered_lookup
from tallyforge.operators.batches import to_arrow

BATCH_BYTES = 4 << 20

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 6 << 20


def nest_columns(
    df: DataFrame, keep: Sequence[str] | None, **expressions: str
) -> DataFrame:
    """Nest the `keep` columns in a `carried` struct to avoid name collisions, and add `expressions` as columns."""
    struct_expr = f"struct({names(*(df.columns if keep is None else keep))}) AS carried"
    return df.selectExpr(
        struct_expr,
        *(f"{expression} AS {name}" for name, expression in expressions.items()),
    )


def unnest_columns(df: DataFrame, *columns: str, **expressions: str) -> DataFrame:
    """Flatten the `carried` struct and append the result columns, which replace any field of the same name."""
    results = {name: quote(name) for name in columns} | expressions
    reserved = {name.lower() for name in results}
    fields = [
        f"carried.{quote(name)}"
        for name in df.schema["carried"].dataType.names
        if name.lower() not in reserved
    ]
    return df.selectExpr(
        *fields,
        *(f"{expression} AS {quote(name)}" for name, expression in results.items()),
    )


def lot(rows: DataFrame) -> str:
    """Build a salt that varies across duplicate texts by hashing numeric and string `carried` fields, such as ids."""

    def find_leaves(column: str, dtype: DataType) -> list[str]:
        if isinstance(dtype, StructType):
            return [
                leaf
                for field in dtype
                for leaf in find_leaves(f"{column}.{quote(field.name)}", field.dataType)
            ]
        return [column] if isinstance(dtype, NumericType | StringType) else []

    return f"xxhash64({', '.join(['0', *find_leaves('carried', rows.schema['carried'].dataType)])})"


def left_join_lookup(rows: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Left-join `nest_columns` output to a lookup table with unique keys, shuffling at most the likely matches."""
    return prefiltered_lookup(
        rows.selectExpr("*", f"{lot(rows)} AS _lot"), lookup_df, key, ["_lot"]
    ).drop("_lot")


def utf8(column: str) -> str:
    """Return a SQL expression for the UTF-8 bytes of a text column, treating null as empty."""
    return f"coalesce(binary({quote(column)}), X'')"


def digest(expression: str) -> str:
    """Return a SQL expression for SHA-256 truncated to 128 bits, used as a join or grouping key for text."""
    return f"unhex(left(sha2({expression}, 256), 32))"


def map_column(
    df: DataFrame,
    column: str,
    batch_fn: Callable[[pa.RecordBatch], Sequence],
    output_ddl: str,
    batch_size: int = BATCH_BYTES,
) -> DataFrame:
    """Replace a binary or array column with the columns in `output_ddl`, computed by `batch_fn` for each batch.

    A batch holds about `batch_size` bytes or elements of that column, or a single oversized row. No shuffle is needed.
    """
    passthrough = [name for name in df.columns if name != column]
    output_schema = StructType.fromDDL(output_ddl)
    arrow_types = to_arrow_schema(output_schema).types
    column_names = [*passthrough, *output_schema.names]

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, column, batch_size):
            results = [
                to_arrow(values, dtype)
                for values, dtype in zip(batch_fn(batch), arrow_types, strict=True)
            ]
            yield pa.record_batch(
                [*batch.select(passthrough).columns, *results], names=column_names
            )

    return df.mapInArrow(
        map_batches,
        StructType([*(df.schema[name] for name in passthrough), *output_schema]),
    )


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python, unless the session already sets a limit. Call at job startup.

    Both the JVM and the Python worker retain buffers several times the size of their largest batch.
    """
    spark.conf.set(
        ARROW_BATCH_BYTES_KEY,
        spark.conf.get(ARROW_BATCH_BYTES_KEY, str(ARROW_BATCH_BYTES)),
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, size: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that the `column` values in each start within `size` bytes or elements of one another."""
    for batch in batches:
        values = batch[column]
        lengths = (
            pc.list_value_length(values)
            if pa.types.is_list(values.type)
            else pc.binary_length(values)
        )
        for row_slice in runs(
            lengths_to_offsets(lengths.fill_null(0).to_numpy())[:-1] // size
        ):
            yield batch[row_slice]


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, size: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by the integer `key` into about `size` rows per batch, without splitting any key."""
    pending = []
    for batch in batches:
        if not batch.num_rows:
            continue
        batch = pa.concat_batches([*pending, batch])
        keys = batch[key].to_numpy()
        *complete_slices, last_slice = runs(np.searchsorted(keys, keys) // size)
        yield from (batch[row_slice] for row_slice in complete_slices)
        pending = [batch[last_slice]]
    yield from pending
