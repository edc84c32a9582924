"""A hash-bucketed lookup table that supports key lookups without a full table scan."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from tallyforge.functions.literals import quote
from tallyforge.runtime import create_local_df, materialize_with_total
from tallyforge.sources import files
from tallyforge.sources.outputs import Outputs

ROWS_PER_BUCKET = 100_000
MAX_BUCKETS = 1 << 16


@dataclass(frozen=True)
class BucketedTable:
    """A Parquet table partitioned by a hash of `key`. The number of buckets scales with the row count."""

    folder: str
    key: str
    schema: str
    n_buckets: int

    @classmethod
    def store(cls, out: Outputs, name: str, df: DataFrame, key: str) -> Self:
        """Write the table with one file per bucket, then write its layout metadata."""
        materialized_df, n_rows = materialize_with_total(df)
        n_buckets = min(n_rows // ROWS_PER_BUCKET + 1, MAX_BUCKETS)
        table = cls(out.path(name), key, df.schema.toNullable().toDDL(), n_buckets)
        out.store(
            f"{name}/rows",
            materialized_df.selectExpr("*", table._bucket).repartition("_bucket"),
            ["_bucket"],
        )
        layout_df = create_local_df(
            out.spark,
            [(key, table.schema, table.n_buckets)],
            "key string, schema string, n int",
        )
        out.store(f"{name}/layout", layout_df)
        return table

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> Self:
        """Open a table previously written to `folder` by `store`."""
        return cls(folder, *spark.read.parquet(f"{folder}/layout").first())

    def rows_for(self, wanted: DataFrame) -> DataFrame:
        """Return the rows whose key appears in `wanted`, reading only the matching buckets.

        The key column in `wanted` must have the same name and type as the table's.
        """
        spark = wanted.sparkSession
        keys_df = wanted.select(quote(self.key)).distinct()
        bucket_ids = sorted(
            str(bucket_id)
            for (bucket_id,) in wanted.selectExpr(self._bucket).distinct().collect()
        )
        bucket_dirs = (
            files.glob(spark, f"{self.folder}/rows/_bucket={{{','.join(bucket_ids)}}}")
            if bucket_ids
            else []
        )
        return files.read_parquet_dirs(spark, bucket_dirs, self.schema).join(
            keys_df, self.key, "left_semi"
        )

    @property
    def _bucket(self) -> str:
        return f"pmod(xxhash64({quote(self.key)}), {self.n_buckets}) AS _bucket"
