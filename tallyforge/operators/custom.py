"""Operators for user-defined Python logic: one-to-many row expansion and mergeable aggregates.

Use these only when no built-in function applies. Neither collects all of a group's rows into a single task.
"""

import math
import pickle
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from itertools import batched

import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udtf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyforge.functions.literals import names, quote
from tallyforge.runtime import materialize

ROWS_PER_BATCH = 4096
# A task flushes its partial aggregates once it has buffered this many groups.
OPEN_GROUPS = 1 << 16
# Maximum number of tasks whose partial aggregates are merged in one step.
FAN_IN = 256


def expand_rows(
    df: DataFrame,
    func: Callable[..., Iterable[Sequence]],
    inputs: Sequence[str],
    outputs: str,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Flat-map `func` over each row, returning the `keep` columns followed by the columns of the `outputs` schema.

    `inputs` are SQL expressions passed to `func` as Python values. It runs as a UDTF without a shuffle and emits
    bounded batches, so one row's output does not have to fit in memory. Rows that yield no output are dropped.
    """
    output_schema = StructType.fromDDL(outputs)
    n_keep = len(keep)
    schema = StructType(
        [*(df.schema[name] for name in keep), *output_schema]
    ).toNullable()
    output_types = to_arrow_schema(output_schema).types
    arrow_schema = to_arrow_schema(schema)

    @arrow_udtf(returnType=schema)
    class Expansion:
        def eval(self, batch: pa.RecordBatch) -> Iterator[pa.Table]:
            input_rows = enumerate(
                zip(*(column.to_pylist() for column in batch.columns[n_keep:]))
            )
            for rows in batched(
                ((i, *row) for i, values in input_rows for row in func(*values)),
                ROWS_PER_BATCH,
            ):
                source_indices, *columns = zip(*rows, strict=True)
                passthrough = [
                    column.take(list(source_indices))
                    for column in batch.columns[:n_keep]
                ]
                generated = [
                    pa.array(values, dtype)
                    for values, dtype in zip(columns, output_types, strict=True)
                ]
                yield pa.table(passthrough + generated, arrow_schema.names).cast(
                    arrow_schema
                )

    arguments = (
        f"{expression} AS _{i}"
        for i, expression in enumerate([*map(quote, keep), *inputs])
    )
    return Expansion(df.selectExpr(*arguments).asTable())


class Aggregate(ABC):
    """Base class for mergeable aggregates. The state may be any picklable value of bounded size.

    The result must not depend on partitioning or on the order in which rows are added or states are merged.
    """

    @abstractmethod
    def start(self) -> object:
        """Return the initial state."""

    @abstractmethod
    def add(self, state, *values) -> object:
        """Add one row and return the updated state. `state` may be mutated in place."""

    @abstractmethod
    def merge(self, left, right) -> object:
        """Merge two partial states and return the result."""

    @abstractmethod
    def finish(self, state) -> Sequence:
        """Return the group's final result, with one value per output column."""


def aggregate_groups(
    df: DataFrame,
    keys: Sequence[str],
    aggregate: Aggregate,
    inputs: Sequence[str],
    outputs: str,
) -> DataFrame:
    """Apply `aggregate` to the `inputs` expressions, returning one row per group with its `keys` and `outputs` columns.

    Each task pre-aggregates its rows into one state per group, and only states are shuffled. Tree aggregation bounds
    the number of states merged at once, even for a group present in every partition. Null is a valid grouping key, and
    an empty input produces no groups.
    """
    key_expr = f"struct({names(*keys)})" if keys else "0"
    input_df = df.selectExpr(
        f"{key_expr} AS group", *(f"{expr} AS _{i}" for i, expr in enumerate(inputs))
    )
    state_schema = input_df.selectExpr(
        "group", "0 AS part", "X'' AS state"
    ).schema.toNullable()
    output_schema = StructType.fromDDL(outputs)
    flush_threshold = OPEN_GROUPS
    arrow_schema = to_arrow_schema(state_schema)
    dtypes = to_arrow_schema(output_schema).types

    def serialize_states(
        groups: Sequence, partition_id: int, states: Sequence
    ) -> pa.Table:
        return pa.table(
            [
                groups,
                [partition_id] * len(states),
                list(map(cloudpickle.dumps, states)),
            ],
            schema=arrow_schema,
        )

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        groups = {}
        states = {}
        partition_id = TaskContext.get().partitionId()
        for batch in batches:
            for key, *values in zip(*(column.to_pylist() for column in batch.columns)):
                # Index by repr because keys may contain lists (unhashable) or NaN (not equal to itself).
                if (key_repr := repr(key)) not in groups:
                    groups[key_repr], states[key_repr] = key, aggregate.start()
                states[key_repr] = aggregate.add(states[key_repr], *values)
            if len(groups) >= flush_threshold:
                yield from serialize_states(
                    list(groups.values()), partition_id, states.values()
                ).to_batches()
                groups, states = {}, {}
        yield from serialize_states(
            list(groups.values()), partition_id, states.values()
        ).to_batches()

    def merge_states(states: pa.Table) -> object:
        return reduce(
            aggregate.merge,
            (
                pickle.loads(state.as_buffer())
                for state in states.sort_by("part")["state"]
            ),
        )

    def merge_branch(states: pa.Table) -> pa.Table:
        return serialize_states(
            states["group"][:1], states["branch"][0].as_py(), [merge_states(states)]
        )

    def finalize_group(states: pa.Table) -> pa.Table:
        arrays = (
            pa.array([v], dtype)
            for v, dtype in zip(
                aggregate.finish(merge_states(states)), dtypes, strict=True
            )
        )
        return pa.table(
            [states["group"][:1], *arrays],
            ["group", *(f"_{i}" for i in range(len(dtypes)))],
        )

    partial_df = materialize(input_df.mapInArrow(aggregate_partition, state_schema))
    n_partitions = partial_df.rdd.getNumPartitions()
    while n_partitions > FAN_IN:
        branches = partial_df.selectExpr("*", f"part DIV {FAN_IN} AS branch").groupBy(
            "group", "branch"
        )
        partial_df = branches.applyInArrow(merge_branch, state_schema)
        n_partitions = math.ceil(n_partitions / FAN_IN)
    schema = reduce(
        lambda acc, field: acc.add(f"_{len(acc) - 1}", field.dataType),
        output_schema,
        state_schema[:1],
    )
    result_df = partial_df.groupBy("group").applyInArrow(finalize_group, schema)
    return result_df.selectExpr(
        *(f"group.{quote(key)}" for key in keys), *schema.names[1:]
    ).toDF(*keys, *output_schema.names)
