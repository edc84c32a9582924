"""Executor-side Arrow batch utilities for converting to and from NumPy and adding computed columns."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyforge.functions.literals import quote


def to_numpy(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column to NumPy, adding an axis per list level. Lists at each level must have equal length."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not pa.types.is_list(column.type):
        return column.to_numpy(zero_copy_only=False)
    inner = to_numpy(column.flatten())
    return inner.reshape(
        len(column), len(inner) // max(len(column), 1), *inner.shape[1:]
    )


def to_list_array(
    values: pa.Array | np.ndarray, lengths: Sequence[int] | np.ndarray
) -> pa.ListArray:
    """Split a flat array into consecutive lists of the given lengths."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, to_arrow(values))


def to_arrow(
    values: pa.Array | np.ndarray | list, dtype: pa.DataType | None = None
) -> pa.Array:
    """Convert values to an Arrow array, optionally of type `dtype`. Extra NumPy axes become nested lists."""
    if isinstance(values, list):
        return pa.array(values, dtype)
    if isinstance(values, np.ndarray) and values.ndim > 1:
        n_rows, width, *inner_shape = values.shape
        values = to_list_array(
            values.reshape(n_rows * width, *inner_shape), np.full(n_rows, width)
        )
    values = values if isinstance(values, pa.Array) else pa.array(values)
    return values.cast(dtype) if dtype else values


def with_batch_columns(
    df: DataFrame,
    batch_fn: Callable[..., Sequence],
    input_exprs: Sequence[str],
    output_schema: str,
    keep: Sequence[str] | None = None,
    batch_rows: int = 10_000,
) -> DataFrame:
    """Return the `keep` columns (all by default) followed by new columns computed per batch.

    `batch_fn` receives one Arrow array of at most `batch_rows` rows per input expression and returns one array
    or list per column of `output_schema`. There is no shuffle, and memory use is bounded by the batch size.
    """
    keep = df.columns if keep is None else list(keep)
    new_fields = StructType.fromDDL(output_schema)
    schema = StructType([*(df.schema[name] for name in keep), *new_fields])
    dtypes = to_arrow_schema(new_fields).types
    column_names = schema.names

    def append_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, batch_rows):
                columns = batch.slice(start, batch_rows).columns
                results = zip(batch_fn(*columns[len(keep) :]), dtypes, strict=True)
                computed = [to_arrow(values, dtype) for values, dtype in results]
                yield pa.record_batch(
                    columns[: len(keep)] + computed, names=column_names
                )

    aliased_inputs = [
        f"{expression} AS _input_{i}" for i, expression in enumerate(input_exprs)
    ]
    return df.selectExpr(*map(quote, keep), *aliased_inputs).mapInArrow(
        append_columns, schema
    )
