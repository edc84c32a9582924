"""Single-pass and iterative aggregation of NumPy kernels over a DataFrame."""

import gc
import math
import pickle
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tallyforge.functions.literals import quote
from tallyforge.operators.batches import to_numpy
from tallyforge.operators.inference import cache_per_worker
from tallyforge.runtime import materialize

Block = dict[str, np.ndarray]
Kernel = Callable[[Block], object]

# Small enough for a kernel's intermediate arrays to fit in the CPU cache.
BLOCK_ROWS = 1024
# Maximum number of partial results merged at once. Beyond this, they are tree-reduced on the executors first.
FAN_IN = 64
# Iterative scans also merge on an executor if the partial results may exceed this many bytes in total.
MAX_UNMERGED_BYTES = 1 << 20
# Small results add up over many scans, so merge them on an executor too once the driver has received this many bytes.
MAX_UNMERGED_TOTAL = 1 << 26
# Partition sizing: the minimum work needed to amortise task overhead, and the maximum number of values
# per partition (128 MB).
MIN_PARTITION_WORK = 1 << 21
MAX_PARTITION_VALUES = 1 << 24
# Approximate cost of transferring a value from the cache to Python, relative to processing it in one small model.
TRANSFER_EFFORT = 4
UPDATES_PER_CHECKPOINT = 16

PARTIAL_SCHEMA = StructType().add("part", "long").add("payload", "binary")

# Spark runs GC on the worker after every task. Unless loaded libraries are frozen, it takes longer than a short scan.
_freeze_libraries = cache_per_worker(gc.freeze, "frozen libraries")


def add(left, right):
    """Add two results of the same shape element-wise: numbers, arrays, or lists and tuples of them."""
    if isinstance(left, (list, tuple)):
        return [add(a, b) for a, b in zip(left, right, strict=True)]
    return left + right


def aggregate_blocks(
    df: DataFrame, kernel: Kernel, combine: Callable = add, rows: int = BLOCK_ROWS
):
    """Apply `kernel` to each block of numeric columns and combine the results. Return None if `df` is empty."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for partition_id, payload in _reduce_partition(
            map(kernel, _as_blocks(batches, rows)), combine
        ):
            yield pa.record_batch({"part": [partition_id], "payload": [payload]})

    partials = df.mapInArrow(aggregate_partition, PARTIAL_SCHEMA)
    return _total(
        _tree_reduce(partials, partials.rdd.getNumPartitions(), combine).collect(),
        combine,
    )


class Blocks:
    """A DataFrame packed into dense matrices and cached on the executors for iterative algorithms.

    A hash of the row key (the `lot` column) determines each row's block and position, so results are independent of
    input partitioning and core count. The cache is backed by a checkpoint, from which partitions are reloaded if an
    executor is lost. Exiting the context manager unpersists the cache.

    The cache is an RDD because the blocks are opaque to the optimiser, and query planning would take longer than the
    scans themselves, of which there may be a thousand. Large results are merged on an executor, so the amount of
    data the driver receives per scan does not grow with the number of partitions.
    """

    def __init__(self, packed_df: DataFrame, num_partitions: int):
        self.spark = packed_df.sparkSession
        self.partitions = num_partitions
        self._n_updates = 0
        self._largest_payload = self._received_bytes = 0
        self._cached = [
            packed_df.rdd.map(lambda row: pickle.loads(row.block)).persist(
                StorageLevel.MEMORY_AND_DISK
            )
        ]

    @classmethod
    def pack(
        cls,
        df: DataFrame,
        key: str,
        size: int,
        width: int,
        effort: float = 1,
        rows: int = BLOCK_ROWS,
    ) -> Self:
        """Pack a DataFrame of `size` rows with a unique `key` into blocks of about `rows` rows each.

        `width` is the approximate number of values per row, and `effort` is the scan cost per value, relative to
        one small model. Together they determine the number of partitions.
        """
        num_cores = df.sparkSession.sparkContext.defaultParallelism
        num_blocks = max(math.ceil(size / rows), 1)
        parallelism = min(
            math.ceil(size * width * (effort + TRANSFER_EFFORT) / MIN_PARTITION_WORK),
            num_cores,
        )
        num_partitions = min(
            max(parallelism, math.ceil(size * width / MAX_PARTITION_VALUES), 2),
            num_blocks,
        )

        def pack_block(block: pa.Table) -> pa.Table:
            block = block.drop_columns("block_no").sort_by("lot")
            return pa.table(
                {
                    "block": [
                        pickle.dumps(
                            dict(zip(block.column_names, map(to_numpy, block.columns)))
                        )
                    ]
                }
            )

        bucketed_df = df.selectExpr(
            "*",
            f"xxhash64({quote(key)}) AS lot",
            f"int(pmod(lot, {num_blocks})) AS block_no",
        ).drop(key)
        grouped = bucketed_df.repartitionById(num_partitions, "block_no").groupBy(
            "block_no"
        )
        return cls(
            materialize(grouped.applyInArrow(pack_block, "block binary")),
            num_partitions,
        )

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info) -> None:
        self._release(keep=0)

    def expect(self, n_bytes: int) -> None:
        """Hint the per-partition result size, so that even the first scan merges large results on an executor."""
        self._largest_payload = max(self._largest_payload, n_bytes)

    def reduce(
        self,
        kernel: Kernel,
        combine: Callable = add,
        finalize: Callable = lambda total: total,
    ):
        """Apply `kernel` to every block, then `combine` and `finalize` the results in one Spark job.

        Return None if there are no rows. `finalize` runs wherever the final merge happens. For large results that
        is an executor, and only its return value is sent to the driver.
        """

        def merge_and_finalize(parts: Iterable[tuple[int, bytes]]) -> Iterator:
            if parts := list(parts):
                yield finalize(_total(parts, combine))

        partials = self._cached[-1].mapPartitions(
            lambda blocks: _reduce_partition(map(kernel, blocks), combine)
        )
        if self.partitions > FAN_IN:
            partials = _tree_reduce(
                self.spark.createDataFrame(partials, PARTIAL_SCHEMA),
                self.partitions,
                combine,
            ).rdd
        is_large = self.partitions * self._largest_payload > MAX_UNMERGED_BYTES
        merge_on_executor = self.partitions > 2 and (
            is_large or self._received_bytes > MAX_UNMERGED_TOTAL
        )
        if merge_on_executor:
            partials = partials.repartition(1).mapPartitions(
                lambda parts: _reduce_partition(merge_and_finalize(parts), combine)
            )
        collected = partials.collect()
        self._received_bytes += sum(len(payload) for _, payload in collected)
        self._largest_payload = max(
            [self._largest_payload, *(len(payload) for _, payload in collected)]
        )
        self._release(keep=1)
        return next(
            (
                _deserialize_in_order(collected)
                if merge_on_executor
                else merge_and_finalize(collected)
            ),
            None,
        )

    def update(self, kernel: Callable[[Block], Block]) -> None:
        """Add or replace arrays in every block. They are cached on the next scan and checkpointed periodically."""
        self._cached.append(self._cached[-1].map(lambda block: block | kernel(block)))
        self._cached[-1].persist(StorageLevel.MEMORY_AND_DISK)
        self._n_updates += 1
        if self._n_updates % UPDATES_PER_CHECKPOINT == 0:
            self._cached[-1].checkpoint()

    def _release(self, keep: int) -> None:
        while len(self._cached) > keep:
            self._cached.pop(0).unpersist()


def _as_blocks(batches: Iterable[pa.RecordBatch], rows: int) -> Iterator[Block]:
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield dict(
                zip(batch.column_names, map(to_numpy, batch.slice(start, rows).columns))
            )


def _serialize(result) -> bytes:
    """Pickle and compress a result, prefixed by its uncompressed size. Mostly-zero histograms compress well."""
    pickled = pickle.dumps(result)
    return len(pickled).to_bytes(8) + pa.compress(pickled, "zstd", asbytes=True)


def _deserialize(payload: bytes):
    return pickle.loads(pa.decompress(payload[8:], int.from_bytes(payload[:8]), "zstd"))


def _deserialize_in_order(parts: Iterable[tuple[int, bytes]]) -> Iterator:
    return (_deserialize(payload) for _, payload in sorted(parts))


def _total(parts: list[tuple[int, bytes]], combine: Callable):
    return reduce(combine, _deserialize_in_order(parts)) if parts else None


def _reduce_partition(
    results: Iterator, combine: Callable
) -> Iterator[tuple[int, bytes]]:
    """Combine a partition's results into one `PARTIAL_SCHEMA` row. Yield nothing for an empty partition."""
    _freeze_libraries()
    for first in results:
        yield TaskContext.get().partitionId(), _serialize(
            reduce(combine, results, first)
        )


def _tree_reduce(
    partials: DataFrame, num_partitions: int, combine: Callable
) -> DataFrame:
    """Tree-reduce partial results, always in partition order, until at most `FAN_IN` remain."""

    def merge_branch(branch: pa.Table) -> pa.Table:
        parts = list(zip(branch["part"].to_pylist(), branch["payload"].to_pylist()))
        return pa.table(
            {
                "part": branch["branch"][:1],
                "payload": [_serialize(_total(parts, combine))],
            }
        )

    while num_partitions > FAN_IN:
        branches = partials.selectExpr("*", f"part DIV {FAN_IN} AS branch").groupBy(
            "branch"
        )
        partials = branches.applyInArrow(merge_branch, PARTIAL_SCHEMA)
        num_partitions = math.ceil(num_partitions / FAN_IN)
    return partials
