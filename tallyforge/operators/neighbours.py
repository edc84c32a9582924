"""Euclidean k-nearest-neighbour search, implemented as a join of serialized vector blocks.

Rows are partitioned into cells and serialized into binary blocks of bounded size. A task compares a query block with
a candidate block from the same cell and returns the top k rows per query rather than every pair.

- Exact search partitions the space into cells with roughly equal row counts. Each query block first searches its own
  cell to get an upper bound on each query's k-th neighbour distance, then sends each cell one block containing only
  the queries within range of it. In high dimensions this prunes very few queries, so larger cells are used.
- Approximate search assigns each row to the cells of its nearest few centroids and compares only rows that share a
  cell. Each row is shuffled once per assigned centroid, and the block pairs of a skewed cell are spread across tasks.
  If a table needs more centroids than can be broadcast, second-level centroids are fitted within each cell.

Both tables have the columns `id` (unique) and `vector`; the candidate table also has a `label`. Self-matches are
excluded, and only vectors of the same dimension are compared.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tallyforge.functions.arrays import collect_ordered_list, pad_right
from tallyforge.functions.literals import quote
from tallyforge.operators.batches import to_arrow, to_numpy, with_batch_columns
from tallyforge.operators.relational import LookupTable, concat, top_per_group
from tallyforge.operators.sampling import fixed_size_sample
from tallyforge.runtime import GROUPS_PER_TASK, concurrently, materialize, sql

# Target rows per cell at or above `HIGH_DIMENSION_THRESHOLD`; scaled down proportionally for fewer dimensions.
CELL_ROWS = 8192
HIGH_DIMENSION_THRESHOLD = 64
TILE_ROWS = 8192
QUERIES_PER_STEP = 64
SHORT_LIST_GROUPS = 64
MAX_DEPTH = 16
SAMPLE_PER_CELL = 64
# Cells are fitted on a limited number of dimensions to cap the sample size. Distances use all dimensions.
MAX_SAMPLE_VALUES = 1 << 25
ROWS_PER_CENTRE = 256
MAX_SHARED_CENTRES = 4096
ROUTED_WIDTH = 256
LLOYD_ITERATIONS = 4
TILE_BYTES = 4 << 20
CALIBRATION_QUERIES = 400
# Squared distances equal to this many decimal places are ties, broken by ascending id.
TIE_DECIMALS = 9
TIE_TOLERANCE = 2 * 10.0**-TIE_DECIMALS

LARGEST_BLOCK_EXPR = "max_by(block, struct(length(block), xxhash64(block)))"
BLOCK_SCHEMA = "width int, cell bigint, block binary"
MATCH_SCHEMA = "id bigint, neighbour_id bigint, neighbour_label int, squared double, rounded double"


def nearest_neighbours(
    queries: DataFrame, candidates: DataFrame, k: int, apart: str | None = None
) -> DataFrame:
    """Return the exact `k` nearest neighbours of each query.

    The output columns are `id`, `place` (the rank), `neighbour_id`, `distance` and `neighbour_label`. Pairs with the
    same value in the integer column `apart`, such as a cross-validation fold, are excluded.
    """
    index = _Index(candidates, k, apart)
    rows_per_cell = max(
        CELL_ROWS * min(index.width / HIGH_DIMENSION_THRESHOLD, 1), 4 * k
    )
    depth = min(math.ceil(math.log2(max(index.size / rows_per_cell, 1))), MAX_DEPTH)
    sample = (
        index.sample(min(SAMPLE_PER_CELL << depth, 1 << 20), seed=0)
        if depth
        else np.zeros((1, 1))
    )
    tree = Cells.around(sample, depth)
    width = sample.shape[1]
    pack = partial(
        _pack_by_cell,
        lambda points: tree.home(_to_float_matrix(points))[:, None],
        _resize_vector_expr("vector", width),
    )
    input_dfs = index.shaped(queries), index.rows
    query_blocks, candidate_blocks = concurrently(
        queries.sparkSession, *(partial(pack, rows) for rows in input_dfs)
    )

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for query_block, candidate_block in (
            pair for batch in batches for pair in zip(batch["block"], batch["at_home"])
        ):
            block = _deserialize_block(query_block)
            bounds = (
                _knn_distance_bounds(block, _deserialize_block(candidate_block), k)
                if candidate_block.is_valid
                else np.full(block.num_rows, np.inf)
            )
            vectors = _to_float_matrix(block["vector"])
            block = block.append_column("bound", [bounds])
            points = np.pad(
                vectors[:, :width], ((0, 0), (0, max(width - vectors.shape[1], 0)))
            )
            for cell, row_indices in tree.within(points, bounds * (1 + 1e-6)):
                yield _serialize_block(vectors.shape[1], cell, block.take(row_indices))

    if depth:
        largest_blocks = sql(
            f"SELECT width, cell, {LARGEST_BLOCK_EXPR} AS at_home FROM offered GROUP BY ALL",
            offered=candidate_blocks,
        )
        query_blocks = query_blocks.join(
            largest_blocks, ["width", "cell"], "left"
        ).mapInArrow(route_queries, BLOCK_SCHEMA)
    return _rank_matches(_match(query_blocks, candidate_blocks, k), k)


def approximate_neighbours(
    points: DataFrame, k: int, recall: float = 0.95, seed: int = 0
) -> DataFrame:
    """Approximate `nearest_neighbours` within a single table, targeting the given `recall`.

    Centroids are fitted on a sample of at most `MAX_SAMPLE_VALUES` values, and every row is indexed. An exact search
    on a few hundred queries calibrates the probe count (centroids per row) needed to reach the target recall.
    High-dimensional vectors are assigned to cells using a random projection. Reported distances are exact.
    """
    index = _Index(points, k, None)
    if not index.size:
        return nearest_neighbours(points, points, k)
    spark = points.sparkSession
    width = min(index.width, ROUTED_WIDTH)
    project = partial(
        _project,
        signs=np.random.default_rng(seed).choice([-1.0, 1.0], index.width),
        width=width,
    )
    n_target_centroids = math.ceil(index.size / ROWS_PER_CENTRE)
    is_two_level = n_target_centroids > MAX_SHARED_CENTRES
    n_centroids = (
        min(math.isqrt(n_target_centroids), MAX_SHARED_CENTRES)
        if is_two_level
        else n_target_centroids
    )

    def collect_projections(rows: DataFrame, *columns: str) -> list[np.ndarray]:
        output_schema = ", ".join(f"{name} array<double>" for name in columns)
        with_width_df = rows.selectExpr("*", "size(vector) AS width")
        projected = with_batch_columns(
            with_width_df,
            lambda *arrays: list(map(project, arrays)),
            columns,
            output_schema,
            ["width"],
        ).toArrow()
        return [
            *(to_numpy(projected[name]).reshape(-1, width) for name in columns),
            to_numpy(projected["width"]),
        ]

    def fit_first_level_centroids() -> np.ndarray:
        sample_size = min(SAMPLE_PER_CELL * n_centroids, MAX_SAMPLE_VALUES // width)
        return fit_centroids(
            collect_projections(
                fixed_size_sample(index.rows, "id", sample_size, seed), "vector"
            )[0],
            n_centroids,
        )

    def collect_calibration_pairs() -> _CalibrationPairs:
        queries = materialize(
            fixed_size_sample(points, "id", CALIBRATION_QUERIES, seed + 1)
        )
        matches_df = (
            index.search_few(queries)
            .join(queries, "id")
            .selectExpr("neighbour_id AS id", "vector AS asker")
        )
        return _CalibrationPairs(
            *collect_projections(
                index.rows.join(matches_df.hint("broadcast"), "id"), "asker", "vector"
            )
        )

    centroids, pairs = concurrently(
        spark, fit_first_level_centroids, collect_calibration_pairs
    )
    n_probes = estimate_probe_count(
        pairs.left,
        pairs.right,
        centroids,
        math.sqrt(recall) if is_two_level else recall,
    )
    broadcast_centroids = spark.sparkContext.broadcast(centroids)
    pack = partial(
        _pack_by_cell,
        lambda vectors: _nearest_centroids(
            project(vectors), broadcast_centroids.value, n_probes
        ),
        "vector",
    )
    # Index blocks are reused as query blocks. Only duplicates dropped from the index need separate query blocks.
    duplicates_df = materialize(
        index.shaped(points).join(index.rows, "id", "left_anti")
    )
    input_dfs = [index.rows] if duplicates_df.isEmpty() else [index.rows, duplicates_df]
    blocks = concurrently(spark, *(partial(pack, rows) for rows in input_dfs))
    if is_two_level:
        second_level = _SecondLevelCentroids(
            blocks[0], project, ROWS_PER_CENTRE * n_probes
        )
        n_second_level_probes = second_level.needed(
            pairs,
            *(_nearest_centroids(side, centroids, n_probes) for side in pairs[:2]),
            recall,
        )
        blocks = [
            second_level.repack(blocks_df, rows, n_second_level_probes)
            for blocks_df, rows in zip(blocks, input_dfs)
        ]
    return _rank_matches(
        _match(*_tiled(concat(*blocks), blocks[0]), k).repartition("id").distinct(), k
    )


def fit_centroids(sample: np.ndarray, n_centroids: int) -> np.ndarray:
    """Fit k-means centroids with a few Lloyd iterations, initialized from the first sample points.

    Without these iterations, centroids with a small norm would be assigned most of the rows.
    """
    centroids = sample[:n_centroids].copy()
    for _ in range(min(len(sample) // (8 * n_centroids), LLOYD_ITERATIONS)):
        assignments = _nearest_centroids(sample, centroids, 1)[:, 0]
        sums = np.zeros_like(centroids)
        np.add.at(sums, assignments, sample)
        cluster_sizes = np.bincount(assignments, minlength=n_centroids)[:, None]
        centroids = np.where(
            cluster_sizes > 0, sums / np.maximum(cluster_sizes, 1), centroids
        )
    return centroids


def estimate_probe_count(
    left: np.ndarray, right: np.ndarray, centroids: np.ndarray, recall: float
) -> int:
    """Return the number of centroids per row needed for a fraction `recall` of the pairs to share a cell."""
    return (
        int(
            np.quantile(
                _min_probe_counts(left, right, centroids), recall, method="higher"
            )
        )
        if len(left)
        else 1
    )


def majority_vote(neighbours: DataFrame) -> DataFrame:
    """Return the `neighbours` of each `id`, nearest first, and their modal label as `predicted` (lowest on a tie)."""
    return sql(
        f"""
        SELECT id, {collect_ordered_list("neighbour_id", "place")} AS neighbours, mode(neighbour_label, true) AS predicted
        FROM found GROUP BY id
        """,
        found=neighbours,
    )


@dataclass(frozen=True)
class Cells:
    """A balanced k-d tree over the principal axes of a sample. Node i has children 2i and 2i + 1."""

    depth: int
    rotation: np.ndarray
    axis: np.ndarray
    cut: np.ndarray
    extent: np.ndarray

    @classmethod
    def around(cls, sample: np.ndarray, depth: int) -> "Cells":
        """Build a tree of the given `depth`, splitting each node at the median of its highest-variance axis."""
        rotation = np.linalg.eigh(
            np.atleast_2d(np.cov(sample, rowvar=False, bias=True))
        )[1]
        split_axes = np.zeros(2**depth, int)
        split_values = np.zeros(2**depth)
        extents = np.zeros((2**depth, 2))
        stack = [(1, sample @ rotation, {})]
        while stack:
            node, points, bounds = stack.pop()
            if node >= 2**depth:
                continue
            split_axes[node] = split_axis = points.var(axis=0).argmax()
            points = points[points[:, split_axis].argsort(kind="stable")]
            mid = len(points) // 2
            split_values[node] = median = points[mid - 1 : mid + 1, split_axis].mean()
            extents[node] = low, high = bounds.get(split_axis, (-np.inf, np.inf))
            stack.append((2 * node, points[:mid], bounds | {split_axis: (low, median)}))
            stack.append(
                (2 * node + 1, points[mid:], bounds | {split_axis: (median, high)})
            )
        return cls(depth, rotation, split_axes, split_values, extents)

    def home(self, points: np.ndarray) -> np.ndarray:
        """Return the leaf cell containing each point."""
        points, node = points @ self.rotation, np.ones(len(points), int)
        for _ in range(self.depth):
            node = 2 * node + (
                points[np.arange(len(points)), self.axis[node]] > self.cut[node]
            )
        return node

    def within(
        self, points: np.ndarray, max_sq_dist: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each cell within squared distance `max_sq_dist` of any point, with the indices of those points."""
        points, stack = points @ self.rotation, [
            (1, np.arange(len(points)), np.zeros(len(points)))
        ]
        while stack:
            node, indices, sq_dist = stack.pop()
            if node >= 2**self.depth:
                yield node, indices
                continue
            x = points[indices, self.axis[node]]
            split_value = self.cut[node]
            far_sq_dist = (
                sq_dist
                - (x - np.clip(x, *self.extent[node])) ** 2
                + (x - split_value) ** 2
            )
            for side in (0, 1):
                child_sq_dist = np.where(
                    (x > split_value) == side, sq_dist, far_sq_dist
                )
                if (in_range := child_sq_dist <= max_sq_dist[indices]).any():
                    stack.append(
                        (2 * node + side, indices[in_range], child_sq_dist[in_range])
                    )


class _Index:
    """Materialized candidate rows, with their row count and maximum vector dimension."""

    def __init__(self, candidates: DataFrame, k: int, apart: str | None):
        self.k = k
        self.team = f"bigint({quote(apart or 'id')}) AS team"
        # Ties are broken by ascending id, so only the first k + 1 duplicates of a vector can ever be neighbours.
        dedup_keys = ["vector", "team"] if apart else ["vector"]
        rows = top_per_group(self.shaped(candidates, "label"), dedup_keys, "id", k + 1)
        self.rows = materialize(rows.drop("place"))
        self.size, self.width = self.rows.selectExpr(
            "count(*)", "coalesce(max(size(vector)), 1)"
        ).first()

    def sample(self, size: int, seed: int) -> np.ndarray:
        """Return the leading dimensions of at most `size` randomly sampled vectors."""
        resized_expr = _resize_vector_expr(
            "vector", min(self.width, MAX_SAMPLE_VALUES // size, 1024)
        )
        return to_numpy(
            fixed_size_sample(self.rows, "id", size, seed)
            .selectExpr(resized_expr)
            .toArrow()[0]
        )

    def shaped(self, rows: DataFrame, *extra_columns: str) -> DataFrame:
        """Select the columns stored in a block. Single-precision vectors keep their type to halve shuffle size."""
        element_type = (
            "float" if dict(rows.dtypes)["vector"] == "array<float>" else "double"
        )
        return rows.selectExpr(
            "id",
            f"cast(vector AS array<{element_type}>) AS vector",
            self.team,
            *extra_columns,
        )

    def search_few(self, queries: DataFrame) -> DataFrame:
        """Broadcast a small set of queries and find their exact neighbours in one scan, without shuffling vectors."""
        k = self.k
        broadcast_queries = queries.sparkSession.sparkContext.broadcast(
            self.shaped(queries).toArrow()
        )

        def match_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for candidates in map(pa.table, batches):
                query_widths, candidate_widths = (
                    to_numpy(pc.list_value_length(table["vector"]))
                    for table in (broadcast_queries.value, candidates)
                )
                for width in np.intersect1d(query_widths, candidate_widths):
                    yield from _match_blocks(
                        broadcast_queries.value.filter(query_widths == width),
                        candidates.filter(candidate_widths == width),
                        k,
                    )

        return _rank_matches(self.rows.mapInArrow(match_batches, MATCH_SCHEMA), k)


class _CalibrationPairs(NamedTuple):
    """A bounded sample of ground-truth neighbour pairs: their projected vectors and original dimensions."""

    left: np.ndarray
    right: np.ndarray
    width: np.ndarray


class _SecondLevelCentroids:
    """Per-cell centroids, one for every `rows_per_centroid` rows, fitted on the cell's largest block.

    They are stored in a lookup table that is joined to the blocks, so no single process holds all of them.
    """

    def __init__(
        self,
        blocks: DataFrame,
        project: Callable[[pa.Array], np.ndarray],
        rows_per_centroid: int,
    ):
        def fit_cell_centroids(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for width, cell, largest_block, n_blocks in (
                row for batch in batches for row in zip(*batch.columns)
            ):
                sample = project(
                    _deserialize_block(largest_block)["vector"].combine_chunks()
                )
                n_centroids = min(
                    math.ceil(n_blocks.as_py() * len(sample) / rows_per_centroid),
                    len(sample),
                )
                centroids = fit_centroids(
                    np.random.default_rng(0).permutation(sample), n_centroids
                )
                yield _serialize_block(
                    width.as_py(),
                    cell.as_py(),
                    pa.table({"vector": to_arrow(centroids)}),
                )

        cells_df = sql(
            f"SELECT width, cell, {LARGEST_BLOCK_EXPR}, sum(length(block)) / max(length(block)) FROM blocks GROUP BY ALL",
            blocks=blocks,
        )
        centroids_df = cells_df.toDF("width", "cell", "fullest", "n_blocks").mapInArrow(
            fit_cell_centroids, BLOCK_SCHEMA
        )
        self.project = project
        self.table = LookupTable(
            centroids_df.withColumnRenamed("block", "centres"), ["width", "cell"]
        )

    def needed(
        self,
        pairs: _CalibrationPairs,
        left_cells: np.ndarray,
        right_cells: np.ndarray,
        recall: float,
    ) -> int:
        """Return the second-level probe count per cell needed to reach `recall` on the calibration pairs."""
        left, right, widths = pairs

        def compute_probe_counts(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for width, cell, centroid_block in (
                row for batch in batches for row in zip(*batch.columns)
            ):
                left_in_cell, right_in_cell = (
                    (cells == cell.as_py()).any(axis=1)
                    for cells in (left_cells, right_cells)
                )
                pair_indices = np.flatnonzero(
                    left_in_cell & right_in_cell & (widths == width.as_py())
                )
                probe_counts = _min_probe_counts(
                    left[pair_indices],
                    right[pair_indices],
                    _to_float_matrix(_deserialize_block(centroid_block)["vector"]),
                )
                yield pa.record_batch({"pair": pair_indices, "depth": probe_counts})

        min_probes_df = (
            self.table.rows.mapInArrow(
                compute_probe_counts, "pair bigint, depth bigint"
            )
            .groupBy("pair")
            .min("depth")
        )
        return max(
            sorted(n_probes for _, n_probes in min_probes_df.collect())[
                : math.ceil(recall * len(left))
            ],
            default=1,
        )

    def repack(self, blocks: DataFrame, rows: DataFrame, n_probes: int) -> DataFrame:
        """Repack the `blocks` built from `rows` by each row's `n_probes` nearest second-level centroids per cell."""
        project = self.project

        def assign_subcells(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for cell, serialized_block, centroid_block in (
                row for batch in batches for row in zip(*batch.columns)
            ):
                block = _deserialize_block(serialized_block)
                centroids = _to_float_matrix(
                    _deserialize_block(centroid_block)["vector"]
                )
                subcells = _nearest_centroids(
                    project(block["vector"].combine_chunks()),
                    centroids,
                    min(n_probes, len(centroids)),
                )
                yield from block.append_column(
                    "cells", to_arrow(cell.as_py() << 32 | subcells)
                ).to_batches()

        joined_df = self.table.attach_to(blocks, ["block"], "inner").select(
            "cell", "block", "centres"
        )
        return _pack_blocks(
            joined_df.mapInArrow(
                assign_subcells,
                f"{rows.schema.toNullable().toDDL()}, cells array<bigint>",
            )
        )


def _to_float_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return to_numpy(vectors).astype(float, copy=False)


def _resize_vector_expr(vector: str, width: int) -> str:
    return pad_right(
        f"slice(cast({vector} AS array<double>), 1, {width})", str(width), 0.0
    )


def _shifted_squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the squared distances to the centroids, minus each point's squared norm."""
    return np.vecdot(centroids, centroids) - 2 * points @ centroids.T


def _min_probe_counts(
    left: np.ndarray, right: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    """Return the minimum probe count at which each pair of points shares a centroid."""
    return (
        np.maximum(
            *(
                _shifted_squared_distances(side, centroids).argsort().argsort()
                for side in (left, right)
            )
        ).min(axis=1)
        + 1
    )


def _nearest_centroids(
    points: np.ndarray, centroids: np.ndarray, count: int
) -> np.ndarray:
    """Return the indices of each point's `count` nearest centroids."""
    chunks = np.array_split(points, len(points) * len(centroids) // (1 << 21) + 1)
    return np.vstack(
        [
            np.argpartition(
                _shifted_squared_distances(chunk, centroids), count - 1, axis=1
            )[:, :count]
            for chunk in chunks
        ]
    )


def _project(vectors: pa.ListArray, signs: np.ndarray, width: int) -> np.ndarray:
    """Project to `width` dimensions with a count sketch, roughly preserving distances (Charikar et al., 2002)."""
    lengths = to_numpy(vectors.value_lengths())
    row_indices = np.arange(len(lengths)).repeat(lengths)
    dim_indices = (
        np.arange(len(row_indices)) - (lengths.cumsum() - lengths)[row_indices]
    )
    projected = np.bincount(
        row_indices * width + dim_indices % width,
        signs[dim_indices] * to_numpy(vectors.flatten()),
        len(lengths) * width,
    )
    return projected.reshape(-1, width)


def _tiled(asking: DataFrame, offered: DataFrame) -> list[DataFrame]:
    """Salt the `cell` join key on both sides, splitting each cell into tiles of bounded size to mitigate skew."""
    grid_sizes = (
        sql(
            f"SELECT width, cell, ceil(sum(length(block)) / {TILE_BYTES}) AS {name} FROM side GROUP BY ALL",
            side=blocks_df,
        )
        for blocks_df, name in ((asking, "n_rows"), (offered, "n_columns"))
    )
    grid_lookup = LookupTable(
        next(grid_sizes).join(next(grid_sizes), ["width", "cell"]), ["width", "cell"]
    )
    (n_tiles,) = grid_lookup.rows.selectExpr(
        "coalesce(sum(n_rows * n_columns), 0)"
    ).first()
    n_partitions = max(
        asking.sparkSession.sparkContext.defaultParallelism, n_tiles // GROUPS_PER_TASK
    )

    def assign_tiles(
        blocks_df: DataFrame, hashed_axis: str, replicated_axis: str
    ) -> DataFrame:
        salt_exprs = (
            f"pmod(xxhash64(block), n_{hashed_axis}) AS {hashed_axis}",
            f"explode(sequence(0L, n_{replicated_axis} - 1)) AS {replicated_axis}",
        )
        salted_df = grid_lookup.attach_to(blocks_df, ["block"], "inner").selectExpr(
            "width", "cell", "block", *salt_exprs
        )
        tiles_df = salted_df.selectExpr(
            "width", "xxhash64(cell, rows, columns) AS cell", "block"
        )
        return tiles_df.repartition(n_partitions, "width", "cell").hint("merge")

    return [
        assign_tiles(asking, "rows", "columns"),
        assign_tiles(offered, "columns", "rows"),
    ]


def _pack_by_cell(
    cells_of: Callable[[pa.Array], np.ndarray], routed: str, rows: DataFrame
) -> DataFrame:
    """Assign rows to cells by applying `cells_of` to the SQL expression `routed`, then pack them into blocks."""
    return _pack_blocks(
        with_batch_columns(
            rows, lambda x: [cells_of(x)], [routed], "cells array<bigint>", None, 1024
        )
    )


def _pack_blocks(placed: DataFrame) -> DataFrame:
    """Pack rows into blocks for each of their `cells`. Range partitioning spreads a skewed cell across tasks."""
    max_block_rows = TILE_ROWS

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in map(pa.table, batches):
            widths = to_numpy(table["width"])
            cells = to_numpy(table["cell"])
            for group in np.split(
                np.arange(len(cells)),
                1 + np.flatnonzero(np.diff(widths) | np.diff(cells)),
            ):
                for chunk in np.array_split(
                    group, math.ceil(len(group) / max_block_rows)
                ):
                    yield _serialize_block(
                        widths[group[0]],
                        cells[group[0]],
                        table.drop_columns(["width", "cell"]).take(chunk),
                    )

    exploded_df = materialize(placed).selectExpr(
        "* EXCEPT (cells)", "size(vector) AS width", "explode(cells) AS cell"
    )
    return materialize(
        exploded_df.orderBy("width", "cell", "id").mapInArrow(
            pack_batches, BLOCK_SCHEMA
        )
    )


def _serialize_block(width: int, cell: int, rows: pa.Table) -> pa.RecordBatch:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, rows.schema) as writer:
        writer.write_table(rows)
    return pa.record_batch(
        {
            "width": np.int32([width]),
            "cell": [int(cell)],
            "block": [sink.getvalue().to_pybytes()],
        }
    )


def _deserialize_block(block: pa.BinaryScalar) -> pa.Table:
    return pa.ipc.open_stream(block.as_py()).read_all()


def _match(asking: DataFrame, offered: DataFrame, k: int) -> DataFrame:
    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for query_block, candidate_block in zip(batch["block"], batch["offered"]):
                yield from _match_blocks(
                    _deserialize_block(query_block),
                    _deserialize_block(candidate_block),
                    k,
                )

    joined_df = asking.join(
        offered.withColumnRenamed("block", "offered"), ["width", "cell"]
    )
    return joined_df.mapInArrow(match_batches, MATCH_SCHEMA)


def _top_k_pairs(
    asking: pa.Table, offered: pa.Table, k: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield query indices, candidate indices and exact squared distances for each query's top `k` within its bound.

    Candidates are prefiltered with a matrix product, allowing for floating-point error, and exact distances are
    computed only for those that pass. The threshold is the k-th smallest of the minimum distances in a few candidate
    groups, which is much cheaper to compute than the k-th smallest distance and is an upper bound on it.
    """
    queries = _to_float_matrix(asking["vector"])
    points = _to_float_matrix(offered["vector"])
    query_keys = to_numpy(asking["team"])
    point_keys = to_numpy(offered["team"])
    ids = to_numpy(offered["id"])
    q, p = queries - points[0], points - points[0]
    q_sq_norms = np.vecdot(q, q)
    p_sq_norms = np.vecdot(p, p)
    tolerance = TIE_TOLERANCE + 1e-12 * (q_sq_norms + p_sq_norms.max())
    bounds = (
        to_numpy(asking["bound"]) if "bound" in asking.column_names else np.inf
    ) - q_sq_norms
    q_augmented = np.c_[q, np.ones(len(q))]
    weights = np.vstack([-2 * p.T, p_sq_norms])
    n_groups = min(max(SHORT_LIST_GROUPS, 4 * k), len(p))
    has_exclusions = np.isin(query_keys, point_keys)
    for chunk in np.array_split(
        np.arange(len(q)), math.ceil(len(q) / QUERIES_PER_STEP)
    ):
        # Squared distances minus the query's squared norm. Excluded pairs get infinity, which fails every threshold.
        approx_sq_dist = q_augmented[chunk] @ weights
        threshold = bounds[chunk]
        if has_exclusions[chunk].any():
            same_key_indices = np.flatnonzero(np.isin(point_keys, query_keys[chunk]))
            approx_sq_dist[:, same_key_indices] = np.where(
                query_keys[chunk, None] == point_keys[same_key_indices],
                np.inf,
                approx_sq_dist[:, same_key_indices],
            )
        if n_groups >= k:
            group_minima = (
                approx_sq_dist[:, : len(p) - len(p) % n_groups]
                .reshape(len(chunk), -1, n_groups)
                .min(axis=1)
            )
            threshold = np.fmin(
                threshold, np.partition(group_minima, k - 1, axis=1)[:, k - 1]
            )
        in_range = (
            approx_sq_dist
            <= np.minimum(threshold + tolerance[chunk], np.finfo(float).max)[:, None]
        )
        query_indices, candidate_indices = np.divmod(np.flatnonzero(in_range), len(p))
        sq_dist = (
            (queries[chunk[query_indices]] - points[candidate_indices]) ** 2
        ).sum(axis=1)
        order = np.lexsort(
            (ids[candidate_indices], sq_dist.round(TIE_DECIMALS), query_indices)
        )
        top_k = order[
            np.arange(len(query_indices))
            - np.searchsorted(query_indices, query_indices)
            < k
        ]
        yield chunk[query_indices[top_k]], candidate_indices[top_k], sq_dist[top_k]


def _knn_distance_bounds(asking: pa.Table, offered: pa.Table, k: int) -> np.ndarray:
    """Return an upper bound on the squared distance from each query to its k-th nearest neighbour."""
    query_indices, _, sq_dist = map(
        np.concatenate, zip(*_top_k_pairs(asking, offered, k))
    )
    max_sq_dist = np.zeros(asking.num_rows)
    np.maximum.at(max_sq_dist, query_indices, sq_dist)
    return np.where(
        np.bincount(query_indices, minlength=len(max_sq_dist)) == k,
        max_sq_dist + TIE_TOLERANCE,
        np.inf,
    )


def _match_blocks(asking: pa.Table, offered: pa.Table, k: int) -> list[pa.RecordBatch]:
    query_indices, candidate_indices, sq_dist = map(
        np.concatenate, zip(*_top_k_pairs(asking, offered, k))
    )
    neighbours = {
        "neighbour_id": offered["id"].take(candidate_indices),
        "neighbour_label": offered["label"].take(candidate_indices),
    }
    distances = {"squared": sq_dist, "rounded": sq_dist.round(TIE_DECIMALS)}
    return pa.table(
        {"id": asking["id"].take(query_indices), **neighbours, **distances}
    ).to_batches()


def _rank_matches(matches: DataFrame, k: int) -> DataFrame:
    top_k_df = top_per_group(matches, ["id"], "rounded, neighbour_id", k)
    return top_k_df.selectExpr(
        "id", "place", "neighbour_id", "sqrt(squared) AS distance", "neighbour_label"
    )
