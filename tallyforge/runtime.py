"""Shared job helpers: SQL over DataFrames, checkpoints, bounded collects and concurrent actions."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from itertools import cycle

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, GroupedData, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

GROUPS_PER_TASK = 16


class SizeLimitExceededError(ValueError):
    """Raised when data that must fit in a single process, such as a vocabulary, exceeds its size limit."""


def sql(query: str, **frames: DataFrame) -> DataFrame:
    """Run a Spark SQL query, exposing each DataFrame as a table named after its keyword argument."""
    spark = next(iter(frames.values())).sparkSession
    ctes = ", ".join(f"{name} AS (TABLE {{{name}}})" for name in frames)
    escaped_query = query.replace("{", "{{").replace("}", "}}")
    # Spark drops its temp views afterwards, which uncaches any DataFrame passed directly. A no-op filter prevents this.
    cache_safe_frames = {
        name: df.where("true") if df.is_cached else df for name, df in frames.items()
    }
    return spark.sql(
        f"WITH {ctes} SELECT * FROM ({escaped_query})", **cache_safe_frames
    )


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory for this application's checkpoints and scratch tables, accessible to all executors."""
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if not configured_dir and not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="tallyforge-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a new, unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/tables-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared directory. The result has no lineage and survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def make_checkpointer(spark: SparkSession) -> Callable[[DataFrame], DataFrame]:
    """Return a function like `materialize` for the state of iterative joins. Only its last two results stay readable.

    A Spark checkpoint inherits the planner's size estimate, which every join multiplies until the estimate itself takes
    hours to compute. Writing to Parquet and reading it back resets the estimate to the size of the files.
    """
    paths = cycle([new_scratch_path(spark), new_scratch_path(spark)])

    def checkpoint(df: DataFrame) -> DataFrame:
        df.write.save(path := next(paths), "parquet", "overwrite")
        return spark.read.schema(df.schema).parquet(path)

    return checkpoint


def materialize_with_total(df: DataFrame, amount: str = "1") -> tuple[DataFrame, int]:
    """Materialize `df` and return it with the sum of the integer expression `amount` (the row count by default)."""
    materialized = materialize(df)
    return (
        materialized,
        materialized.selectExpr(f"coalesce(sum({amount}), 0)").collect()[0][0],
    )


def spread(df: DataFrame, source: DataFrame | None = None) -> DataFrame:
    """Repartition to the default parallelism if the input has too few partitions. Large inputs are not shuffled.

    If `df` itself involves a shuffle, pass its upstream scan as `source`.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    n_partitions = (df if source is None else source).rdd.getNumPartitions()
    return df.repartition(parallelism) if n_partitions < parallelism else df


def repartition_and_group(
    df: DataFrame, keys: Sequence[str], n_groups: int
) -> GroupedData:
    """Repartition and group by `keys` for compute-heavy work, given the approximate group count `n_groups`.

    Otherwise, adaptive query execution would size partitions by bytes and coalesce many groups into one task.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(
        min(max(parallelism, n_groups // GROUPS_PER_TASK), 64 * parallelism), *keys
    ).groupBy(*keys)


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect up to `limit` rows, raising `SizeLimitExceededError` instead of truncating a larger result."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise SizeLimitExceededError(f"more than {limit} {description}")
    return rows


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a single-partition DataFrame from a few driver-side rows, such as coefficients or losses per epoch."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    ).coalesce(1)


def concurrently(
    spark: SparkSession, *actions: Callable[[], object], most: int | None = None
) -> list:
    """Run independent Spark actions concurrently, up to `most` at a time if set. Return results in input order."""
    with ThreadPoolExecutor(most or max(1, len(actions))) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
