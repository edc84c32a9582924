"""A merge-on-read Parquet table updated by numbered batches of upserts."""

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyforge.sources import files


@dataclass(frozen=True)
class MergedTable:
    """A keyed table stored under `folder`, where `merge` reduces any mix of existing and new rows to one per key.

    Each batch is written to its own directory, so its write cost is independent of the table size. Once the table
    has `max_parts` directories, the next batch is compacted with them into a snapshot. Only committed directories
    are read, and every attempt writes a new one, so concurrent readers are unaffected and no data is deleted.
    Directories older than the latest snapshot are no longer read and can be archived.
    """

    spark: SparkSession
    folder: str
    merge: Callable[[DataFrame], DataFrame]
    max_parts: int = 8

    def last_batch(self) -> int:
        """Return the ID of the latest committed batch, or -1 if there is none."""
        return self._newest(self._parts())

    def read(self, schema: StructType | str) -> DataFrame:
        """Read the current state of the table, merged to one row per key."""
        return self.merge(files.read_parquet_dirs(self.spark, self._parts(), schema))

    def add(self, batch_id: int, df: DataFrame) -> None:
        """Upsert a batch. Batches that are already committed are skipped, so retries are idempotent."""
        part_dirs, part_type = self._parts(), "change"
        if batch_id <= self._newest(part_dirs):
            return
        if len(part_dirs) >= self.max_parts:
            df = df.unionByName(
                files.read_parquet_dirs(df.sparkSession, part_dirs, df.schema)
            )
            part_type = "snapshot"
        self.merge(df).write.parquet(
            f"{self.folder}/{batch_id:012d}.{uuid.uuid4().hex}-{part_type}"
        )

    def _parts(self) -> list[str]:
        """List the table's active directories, deduplicated by batch ID in case multiple attempts committed."""
        part_dirs = list(
            {
                _parse_batch_id(path): path
                for path in files.list_complete_tables(self.spark, f"{self.folder}/*")
            }.values()
        )
        return part_dirs[
            max(
                (i for i, path in enumerate(part_dirs) if path.endswith("-snapshot")),
                default=0,
            ) :
        ]

    @staticmethod
    def _newest(part_dirs: list[str]) -> int:
        return _parse_batch_id(part_dirs[-1]) if part_dirs else -1


def _parse_batch_id(part_dir: str) -> int:
    return int(part_dir.rpartition("/")[2][:12])
