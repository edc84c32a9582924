"""Streaming source for a directory of incoming Parquet files."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyforge.sources.tables import SCHEMAS


@dataclass(frozen=True)
class Inbox:
    """Input directory, rate limit and trigger settings for a file stream.

    With an `interval` such as '10 seconds', the query runs until it is stopped. Without one, it processes all
    available files and terminates.
    """

    folder: str
    files_per_batch: int = 1000
    interval: str | None = None

    def read(self, spark: SparkSession, table_name: str) -> DataFrame:
        """Return a streaming DataFrame with the declared schema of the given input table."""
        reader = spark.readStream.schema(SCHEMAS[table_name]).option(
            "maxFilesPerTrigger", self.files_per_batch
        )
        return reader.parquet(self.folder)

    def start(
        self,
        df: DataFrame,
        batch_fn: Callable[[DataFrame, int], None],
        checkpoint_dir: str,
    ) -> StreamingQuery:
        """Start a query that calls `batch_fn` with each micro-batch and its ID, checkpointing to `checkpoint_dir`."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            df.writeStream.foreachBatch(batch_fn)
            .trigger(**trigger)
            .start(checkpointLocation=checkpoint_dir)
        )
