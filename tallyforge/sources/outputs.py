"""Manage writes to a job's output directory."""

import logging
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import UTC, datetime
from typing import Self

from pyspark import inheritable_thread_target
from pyspark.ml.util import MLWritable
from pyspark.sql import DataFrame, SparkSession

from tallyforge.functions.literals import quote
from tallyforge.runtime import new_scratch_path
from tallyforge.sources import files

log = logging.getLogger(__name__)

MAX_CONCURRENT_WRITES = 4
# The leading underscore hides this directory from Spark's readers.
HISTORY_DIR = "_history"


class Outputs:
    """Write named tables, reports and models to one output directory.

    Use as a context manager: side outputs are written asynchronously, and exiting the block waits for them and
    raises if any failed. If `folder` is omitted, a new directory under `spark.checkpoint.dir` is used.

    Jobs are safe to rerun, and no data is deleted. An existing output is replaced only after its new version is
    fully written, and the previous version is retained indefinitely as `_history/<time>/<name>`. If the write
    fails, the previous version remains in place.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = folder.rstrip("/") if folder else new_scratch_path(spark)
        self._pool = ThreadPoolExecutor(MAX_CONCURRENT_WRITES)
        self._pending: list[Future] = []

    def __enter__(self) -> Self:
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        self._pool.shutdown(cancel_futures=exc_value is not None)
        if exc_value is None:
            self.wait()
            log.info("outputs are in %s", self.folder)

    def wait(self) -> None:
        """Block until all pending writes have completed."""
        for future in self._pending:
            future.result()

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self.folder}/{name}"

    def store(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = (), **options
    ) -> DataFrame:
        """Write a Parquet table synchronously and read it back, so downstream steps do not recompute it."""
        self._publish(
            name,
            lambda path: df.write.save(
                path, "parquet", "error", list(partition_by) or None, **options
            ),
        )
        stored_df = self.spark.read.schema(df.schema).parquet(self.path(name))
        return (
            stored_df.selectExpr(*map(quote, df.columns)) if partition_by else stored_df
        )

    def write(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
        **options,
    ) -> None:
        """Write a table asynchronously."""
        partition_columns = list(partition_by) or None
        self._start(
            name,
            lambda path: df.write.save(
                path, file_format, "error", partition_columns, **options
            ),
        )

    def report(self, name: str, df: DataFrame) -> None:
        """Write a human-readable report asynchronously, as JSON Lines under `reports/`."""
        self.write(f"reports/{name}", df, file_format="json", ignoreNullFields=False)

    def save(self, name: str, model: MLWritable) -> None:
        """Save a fitted stage or pipeline asynchronously."""
        self._start(name, model.save)

    def save_and_reload[Stage: MLWritable](self, name: str, model: Stage) -> Stage:
        """Save a fitted stage synchronously and reload it, so the result matches what downstream consumers load."""
        self._publish(name, model.save)
        return type(model).load(self.path(name))

    def _start(self, name: str, write_fn: Callable[[str], None]) -> None:
        self._pending.append(
            self._pool.submit(
                inheritable_thread_target(self.spark)(self._publish), name, write_fn
            )
        )

    def _publish(self, name: str, write_fn: Callable[[str], None]) -> None:
        """Call `write_fn` with an unused path and publish the result as `name`, archiving any previous version."""
        if not files.exists(self.spark, self.path(name)):
            write_fn(self.path(name))
            return
        version_dir = self.path(
            f"{HISTORY_DIR}/{datetime.now(UTC):%Y%m%dT%H%M%S.%f}-{uuid.uuid4().hex[:8]}"
        )
        write_fn(staging_path := f"{version_dir}/_draft")
        files.move(self.spark, self.path(name), f"{version_dir}/{name}")
        files.move(self.spark, staging_path, self.path(name))
        self.spark.catalog.refreshByPath(self.path(name))
