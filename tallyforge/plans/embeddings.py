"""Nearest neighbour search over a table of embedding vectors."""

from pyspark.sql import DataFrame, SparkSession

from tallyforge.functions.arrays import is_finite_vector
from tallyforge.operators import neighbours
from tallyforge.sources.tables import read_table


def _load_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    valid_df = read_table(spark, data_dir, "embeddings").where(
        is_finite_vector("embedding")
    )
    return valid_df.selectExpr("vec_id AS id", "embedding AS vector", "label")


def nearest_neighbours(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Find the exact `k` nearest neighbours of each vector, excluding itself."""
    vectors_df = _load_vectors(spark, data_dir)
    return neighbours.nearest_neighbours(vectors_df, vectors_df, k).withColumnRenamed(
        "id", "vec_id"
    )


def approximate_neighbours(
    spark: SparkSession, data_dir: str, k: int = 3, recall: float = 0.95, seed: int = 0
) -> DataFrame:
    """Find each vector's approximate `k` nearest neighbours, excluding itself. `recall` sets the search breadth."""
    neighbours_df = neighbours.approximate_neighbours(
        _load_vectors(spark, data_dir), k, recall, seed
    )
    return neighbours_df.selectExpr("id AS vec_id", "place", "neighbour_id", "distance")


JOBS = (nearest_neighbours, approximate_neighbours)
