import numpy as np
import pyarrow as pa
import pytest

from tallyforge.operators import neighbours
from tallyforge.operators.batches import to_arrow
from tallyforge.plans import embeddings
from tallyforge.plans.embeddings_sql import NEAREST_NEIGHBOURS_SQL
from tests.support import (
    assert_matches_sql,
    assert_rows,
    max_partition_fraction,
    collect_dicts,
)


@pytest.fixture
def small_cells(monkeypatch):
    monkeypatch.setattr("tallyforge.operators.neighbours.CELL_ROWS", 16)
    monkeypatch.setattr("tallyforge.operators.neighbours.TILE_ROWS", 100)
    monkeypatch.setattr("tallyforge.operators.neighbours.ROWS_PER_CENTRE", 16)


def test_exact_search_matches_reference_sql(spark, tables):
    assert_matches_sql(
        embeddings.nearest_neighbours(spark, tables.dir), tables, NEAREST_NEIGHBOURS_SQL
    )


@pytest.mark.usefixtures("small_cells")
def test_exact_search_is_independent_of_cell_size(spark, awkward):
    assert_matches_sql(
        embeddings.nearest_neighbours(spark, awkward.dir),
        awkward,
        NEAREST_NEIGHBOURS_SQL,
    )


@pytest.mark.usefixtures("small_cells")
def test_approximate_search_has_high_recall_and_is_deterministic(
    spark, tables, tmp_path
):
    exact = tables.query(f"FROM ({NEAREST_NEIGHBOURS_SQL}) ORDER BY place").to_pylist()
    kth_dist = {row["vec_id"]: row["distance"] for row in exact}
    vectors = {
        row["vec_id"]: np.array(row["embedding"]) for row in tables.rows("embeddings")
    }
    actual = collect_dicts(embeddings.approximate_neighbours(spark, tables.dir))
    for row in actual:
        assert row["vec_id"] != row["neighbour_id"]
        assert row["distance"] == pytest.approx(
            np.linalg.norm(vectors[row["vec_id"]] - vectors[row["neighbour_id"]])
        )
    assert (
        0.9 * len(exact)
        <= sum(row["distance"] <= kth_dist[row["vec_id"]] + 1e-9 for row in actual)
        < len(exact)
    )
    reversed_tables = tables.changed(tmp_path, "embeddings", reversed)
    assert_rows(embeddings.approximate_neighbours(spark, reversed_tables.dir), actual)


@pytest.mark.usefixtures("small_cells")
def test_two_level_centroids_preserve_recall_with_duplicates_and_mixed_dimensions(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "MAX_SHARED_CENTRES", 4)
    tiled_args, original_tiled = [], neighbours._tiled
    monkeypatch.setattr(
        neighbours,
        "_tiled",
        lambda *args: tiled_args.extend(args) or original_tiled(*args),
    )
    points = np.random.default_rng(0).normal(size=(2000, 6)).astype(np.float32)
    points[:50] = points[0]
    vectors = pa.array([*points.tolist(), [1.0], [3.0]], pa.list_(pa.float32()))
    table = pa.table(
        {"id": np.arange(2002), "vector": vectors, "label": np.zeros(2002, np.int32)}
    )
    actual = collect_dicts(
        neighbours.approximate_neighbours(spark.createDataFrame(table), 3)
    )
    kth_dist = np.sort(np.linalg.norm(points[:, None] - points, axis=2))[:, 3]
    assert (
        sum(
            row["distance"] <= kth_dist[row["id"]] + 1e-6
            for row in actual
            if row["id"] < 2000
        )
        >= 0.9 * 6000
    )
    assert sorted(row["neighbour_id"] for row in actual if row["id"] == 49) == [0, 1, 2]
    assert all((row["id"] < 2000) == (row["neighbour_id"] < 2000) for row in actual)
    assert tiled_args[1].select("cell").distinct().count() > 100


def test_default_settings_reach_90_percent_recall_on_random_unit_vectors(spark):
    points = np.random.default_rng(1).normal(size=(30_000, 64)).astype(np.float32)
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    table = pa.table(
        {
            "id": np.arange(30_000),
            "vector": to_arrow(points),
            "label": np.zeros(30_000, np.int32),
        }
    )
    actual = (
        neighbours.approximate_neighbours(spark.createDataFrame(table), 3)
        .toArrow()
        .to_pylist()
    )
    nearest = np.argpartition(points[:500] @ points.T, -4, axis=1)[:, -4:]
    assert len(actual) == 3 * len(points)
    assert (
        sum(
            row["neighbour_id"] in nearest[row["id"]]
            for row in actual
            if row["id"] < 500
        )
        >= 0.9 * 1500
    )


def test_approximate_search_shuffle_size_grows_nearly_linearly():
    def estimate_shuffled_rows(n: int) -> int:
        points = np.random.default_rng(n).normal(size=(n, 64)).astype(np.float32)
        points /= np.linalg.norm(points, axis=1, keepdims=True)
        nearest = np.concatenate(
            [
                np.argpartition(points[400:] @ query, -3)[-3:] + 400
                for query in points[:400]
            ]
        )
        centroids = points[-n // neighbours.ROWS_PER_CENTRE :]
        return n * neighbours.estimate_probe_count(
            points[:400].repeat(3, axis=0), points[nearest], centroids, 0.8
        )

    # Random unit vectors are the worst case; a cross join would grow 64-fold.
    assert estimate_shuffled_rows(128_000) <= 16 * estimate_shuffled_rows(16_000)


def test_wide_vectors_are_routed_on_all_dimensions_and_skewed_cell_is_split(
    spark, monkeypatch
):
    for name, size in (("ROUTED_WIDTH", 16), ("TILE_ROWS", 50), ("TILE_BYTES", 30_000)):
        monkeypatch.setattr(neighbours, name, size)
    matches, original_match = [], neighbours._match
    monkeypatch.setattr(
        neighbours,
        "_match",
        lambda *args: matches.append(original_match(*args)) or matches[-1],
    )
    points = np.pad(np.random.default_rng(0).normal(size=(1500, 4)), ((0, 0), (40, 0)))
    points[:500] *= 1e-3
    table = pa.table(
        {
            "id": np.arange(1500),
            "vector": to_arrow(points),
            "label": np.zeros(1500, np.int32),
        }
    )
    actual = collect_dicts(
        neighbours.approximate_neighbours(spark.createDataFrame(table), 3)
    )
    nearest = np.linalg.norm(points[:, None, 40:] - points[:, 40:], axis=2).argsort()[
        :, 1:4
    ]
    assert (
        sum(row["neighbour_id"] in nearest[row["id"]] for row in actual)
        >= 0.9 * nearest.size
    )
    assert max_partition_fraction(matches[0]) < 0.25
