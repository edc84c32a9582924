"""All-pairs cosine similarity join over sparse vectors, using a prefix-filtered inverted index.

Terms are ordered globally, rarest first. The cosine of two unit vectors is bounded by the product of their suffix
norms at the first shared term (Bayardo, Ma and Srikant, 2007; Anastasiu and Karypis, 2014). Each vector therefore only
needs indexing up to where its suffix norm drops below the threshold, which mostly excludes frequent terms.

Each group's index is partitioned by term into cells of bounded size, and a row is replicated to the cells of its
prefix. A cell skewed by a hot term is split further into tiles, each pairing two blocks of rows. A task generates a
tile's candidates from its postings and verifies them exactly. To avoid duplicates, a pair is emitted only in the cell
of its first shared term. Small tiles are searched in batches, with disjoint term IDs, since the overhead of one call
per tile would exceed the cost of the search.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tallyforge.functions.literals import names, quote
from tallyforge.operators.batches import to_list_array, to_numpy, with_batch_columns
from tallyforge.operators.relational import lookup
from tallyforge.runtime import (
    GROUPS_PER_TASK,
    concurrently,
    materialize,
    materialize_with_total,
    sql,
)

ROWS_PER_CELL = 512
ROWS_PER_BLOCK = 2048
ROWS_PER_SEARCH = 384
ENTRIES_PER_STEP = 1 << 19
MARKS_PER_ROW = 256
# Number of most frequent terms to rank. All others are treated as equally rare, which does not affect recall.
RANKED_TERMS = 1 << 14
DECIMALS = 9
TOLERANCE = 1e-6


def similar_pairs(
    df: DataFrame, key: str, vector: str, threshold: float, within: Sequence[str] = ()
) -> DataFrame:
    """Return all pairs whose cosine similarity, rounded to nine decimals, is at least `threshold`.

    The result has the `within` columns, `left`, `right` and `cosine`. `left` and `right` are the pair's `key` values,
    smaller first; `key` may be a struct. Rows are compared only if their `within` columns match (null-safe).

    `vector` is a sparse vector with finite weights. A null, empty or zero vector has cosine 0 with all others.
    Deduplicate the input first, or duplicates will pair with each other.
    """
    validate_threshold(threshold)
    scope = f"struct({names(*within)})" if within else "0"
    terms, weights = (
        f"coalesce({quote(vector)}.{field}, array()) AS {field}"
        for field in ("terms", "weights")
    )
    rows = df.selectExpr(
        f"{scope} AS scope",
        f"{quote(key)} AS id",
        f"xxhash64({quote(key)}) AS lot",
        terms,
        weights,
    )
    cell_rows, n_cell_rows = materialize_with_total(
        _explode_prefix_cells(materialize(rows), threshold)
    )
    skewed_cells = _find_skewed_keys(cell_rows, ["scope", "cell"], ROWS_PER_BLOCK)
    tiled = lookup(cell_rows, skewed_cells, ["scope", "cell"], ["lot"]).selectExpr(
        "*",
        "pmod(lot, coalesce(parts, 1)) AS block",
        "explode(sequence(0, coalesce(parts, 1) - 1)) AS other",
    )
    tiled = tiled.selectExpr(
        "*", "least(block, other) AS low", "greatest(block, other) AS high"
    )

    def search_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile_batch, tile_ids in _batch_tiles(batches):
            a, b, cosine = _Tile(tile_batch, tile_ids).pairs(threshold)
            ids = tile_batch["id"]
            scopes = tile_batch["scope"].take(a)
            yield from pa.table(
                {"scope": scopes, "a": ids.take(a), "b": ids.take(b), "cosine": cosine}
            ).to_batches()

    tile_keys = ["scope", "cell", "low", "high"]
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_partitions = n_cores * (
        n_cell_rows // (n_cores * GROUPS_PER_TASK * ROWS_PER_BLOCK) + 1
    )
    # A leading hash lets the sort compare numbers instead of structs.
    partitioned = tiled.selectExpr(
        "*", f"xxhash64({names(*tile_keys)}) AS tile"
    ).repartition(n_partitions, "tile")
    tile_start_expr = f"row_number() OVER (PARTITION BY tile, {names(*tile_keys)} ORDER BY tile) = 1 AS opens"
    schema = rows.selectExpr(
        "scope", "id AS a", "id AS b", "double(NULL) AS cosine"
    ).schema
    pairs = partitioned.selectExpr("*", tile_start_expr).mapInArrow(
        search_tiles, schema
    )
    key_exprs = "least(a, b) AS left", "greatest(a, b) AS right"
    return pairs.selectExpr(
        *(f"scope.{quote(name)}" for name in within), *key_exprs, "cosine"
    )


def validate_threshold(threshold: float) -> None:
    """Raise `ValueError` if the cosine threshold is outside [0, 1)."""
    if not 0 <= threshold < 1:
        raise ValueError(f"the threshold must lie in [0, 1), not at {threshold}")


def _find_skewed_keys(rows: DataFrame, keys: Sequence[str], max_rows: int) -> DataFrame:
    """Return the keys with more than `max_rows` rows, and the number of `parts` to split each into."""
    counts = rows.groupBy(*keys).count().where(f"count > {max_rows}")
    return counts.selectExpr(*keys, f"int(ceil(count / {max_rows})) AS parts")


def _explode_prefix_cells(rows: DataFrame, threshold: float) -> DataFrame:
    """Explode each sorted unit vector into one row per prefix `cell`, with the indices of that cell's `postings`."""
    top_terms = sql(
        f"""
        SELECT term FROM rows LATERAL VIEW explode(terms) AS term
        WHERE octet_length(string(term)) <= 256 GROUP BY term ORDER BY count(*) DESC, term LIMIT {RANKED_TERMS}
        """,
        rows=rows,
    )
    rows_with_parts, ranked_terms = concurrently(
        rows.sparkSession,
        lambda: lookup(
            rows, _find_skewed_keys(rows, ["scope"], ROWS_PER_CELL), ["scope"], ["lot"]
        ),
        lambda: rows.sparkSession.sparkContext.broadcast(
            top_terms.toArrow()[0].combine_chunks()
        ),
    )

    def sort_and_normalize(terms: pa.ListArray, weights: pa.ListArray) -> list:
        sizes = to_numpy(terms.value_lengths())
        encoded = terms.flatten().dictionary_encode()
        frequency_rank = pc.index_in(encoded.dictionary, ranked_terms.value).fill_null(
            len(ranked_terms.value)
        )
        term_rank = np.lexsort(
            (to_numpy(pc.rank(encoded.dictionary)), -to_numpy(frequency_rank))
        ).argsort()
        row = np.arange(len(sizes)).repeat(sizes)
        entry_order = (
            row * len(term_rank) + term_rank[to_numpy(encoded.indices)]
        ).argsort()
        values = to_numpy(weights.flatten())[entry_order]
        norms = np.sqrt(np.bincount(row, values * values))
        values = values / np.where(norms > 0, norms, 1)[row]
        n_prefix = np.bincount(
            row[_suffix_norms(values, sizes) >= threshold - TOLERANCE],
            minlength=len(sizes),
        )
        return [
            to_list_array(terms.flatten().take(entry_order), sizes),
            to_list_array(values, sizes),
            n_prefix,
        ]

    outputs = f"terms {rows.schema['terms'].dataType.simpleString()}, weights array<double>, n_prefix int"
    inputs = ["terms", "cast(weights AS array<double>)"]
    passthrough = ["scope", "id", "lot", "parts"]
    # With a zero threshold, even vectors with no shared term match, so all rows must go to a single cell.
    return sql(
        f"""
        SELECT scope, id, lot, terms, weights, cell,
               filter(transform(cells, (own, i) -> if(own = cell, i, -1)), i -> i >= 0) AS postings
        FROM (
            SELECT *, transform(slice(terms, 1, n_prefix), term -> pmod(hash(term), coalesce(parts, 1))) AS cells
            FROM ordered
        ) LATERAL VIEW explode({"array_distinct(cells)" if threshold else "array(-1)"}) AS cell
        """,
        ordered=with_batch_columns(
            rows_with_parts,
            sort_and_normalize,
            inputs,
            outputs,
            passthrough,
            batch_rows=4096,
        ),
    )


def _batch_tiles(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Yield batches of whole tiles, up to `ROWS_PER_SEARCH` rows or one larger tile, with each row's tile ID."""

    def split_at_tile_boundaries(
        rows: pa.Table,
    ) -> Iterator[tuple[pa.Table, np.ndarray]]:
        tile_ids = to_numpy(rows["opens"]).cumsum()
        start = 0
        while start < len(tile_ids):
            stop_id = (
                tile_ids[start + ROWS_PER_SEARCH]
                if start + ROWS_PER_SEARCH < len(tile_ids)
                else tile_ids[-1] + 1
            )
            stop = np.searchsorted(tile_ids, max(stop_id, tile_ids[start] + 1))
            yield rows[start:stop], tile_ids[start:stop] - tile_ids[start]
            start = stop

    pending = []
    for batch in filter(len, batches):
        *complete, last = split_at_tile_boundaries(
            pa.concat_tables(
                [*(rows for rows, _ in pending), pa.table(batch)]
            ).combine_chunks()
        )
        yield from complete
        pending = [last]
    yield from pending


class _Tile:
    """A tile's vectors as flattened entry arrays, with the indices of the entries that are postings of its cell.

    Multiple tiles can be passed at once, with `tile_ids` identifying each row's tile.
    """

    def __init__(self, tile: pa.Table, tile_ids: np.ndarray | None = None):
        self.numbers = np.zeros(tile.num_rows, int) if tile_ids is None else tile_ids
        terms, weights, postings = (
            tile[name].combine_chunks() for name in ("terms", "weights", "postings")
        )
        self.sizes = to_numpy(terms.value_lengths())
        self.weight = to_numpy(weights.flatten())
        self.starts, self.row = self.sizes.cumsum() - self.sizes, np.arange(
            tile.num_rows
        ).repeat(self.sizes)
        term_ids = to_numpy(terms.flatten().dictionary_encode().indices) + self.numbers[
            self.row
        ] * len(self.row)
        self.term = to_numpy(pa.array(term_ids).dictionary_encode().indices)
        self.postings = self.starts.repeat(
            to_numpy(postings.value_lengths())
        ) + to_numpy(postings.flatten())
        # Rows with equal `team` are not compared. It is the row index in a single-block tile, else the block ID.
        self.team = np.arange(tile.num_rows)
        if (is_cross_block := to_numpy(tile["low"]) != to_numpy(tile["high"])).any():
            self.team = np.where(is_cross_block, to_numpy(tile["block"]), self.team)

    def pairs(self, threshold: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return both row indices and the cosine of each matching pair that this tile is responsible for."""
        a, b = self.candidates(threshold)
        cosine, first_shared = self._products(a, b)
        is_posting = np.zeros(len(self.row) + 1, bool)
        is_posting[self.postings] = True
        should_emit = (cosine.round(DECIMALS) >= threshold) & (
            is_posting[first_shared] | (not threshold)
        )
        return a[should_emit], b[should_emit], cosine[should_emit]

    def candidates(self, threshold: float) -> tuple[np.ndarray, np.ndarray]:
        """Return the row pairs that have postings for the same term and pass the suffix norm bound."""
        is_candidate = (
            np.zeros((len(self.team),) * 2, bool)
            if threshold
            else self.numbers[:, None] == self.numbers
        )
        suffix_norms = _suffix_norms(self.weight, self.sizes)[self.postings]
        # Postings are sorted by term and descending suffix norm, so each one's candidates immediately follow it.
        sort_keys = 4 * self.term[self.postings] - suffix_norms
        order = sort_keys.argsort()
        min_norms = (
            np.minimum(threshold / np.maximum(suffix_norms, TOLERANCE), 2) - TOLERANCE
        )
        stops = np.searchsorted(
            sort_keys[order], (sort_keys + suffix_norms - min_norms)[order], "right"
        )
        starts = np.arange(1, len(order) + 1)
        row = self.row[self.postings[order]]
        for posting, other in _iter_range_chunks(starts, np.maximum(stops - starts, 0)):
            is_candidate[row[posting], row[other]] = is_candidate[
                row[other], row[posting]
            ] = True
        a, b = np.divmod(np.flatnonzero(is_candidate), len(is_candidate))
        is_ordered = self.team[a] < self.team[b]
        return a[is_ordered], b[is_ordered]

    def _products(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each pair's dot product and the entry index of its first shared term in the shorter vector."""
        shorter, longer = np.where(self.sizes[a] <= self.sizes[b], [a, b], [b, a])
        entry_keys = self.row * len(self.row) + self.term
        key_order = entry_keys.argsort()
        entry_keys = entry_keys[key_order]
        products = np.zeros(len(a))
        first_shared = np.full(len(a), len(self.row))
        # Most terms are absent from the other vector; a small per-row Bloom filter skips them without a binary search.
        bloom_filter = np.zeros(len(self.sizes) * MARKS_PER_ROW, bool)
        bit = self.term % MARKS_PER_ROW
        bloom_filter[self.row * MARKS_PER_ROW + bit] = True
        for pair, entry in _iter_range_chunks(
            self.starts[shorter], self.sizes[shorter]
        ):
            maybe_present = np.flatnonzero(
                bloom_filter[longer[pair] * MARKS_PER_ROW + bit[entry]]
            )
            pair = pair[maybe_present]
            entry = entry[maybe_present]
            probe_keys = longer[pair] * len(self.row) + self.term[entry]
            position = np.minimum(
                np.searchsorted(entry_keys, probe_keys), len(entry_keys) - 1
            )
            hit = np.flatnonzero(entry_keys[position] == probe_keys)
            np.add.at(
                products,
                pair[hit],
                self.weight[entry[hit]] * self.weight[key_order[position[hit]]],
            )
            np.minimum.at(first_shared, pair[hit], entry[hit])
        return products, first_shared


def _suffix_norms(weights: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the L2 norm of the suffix starting at each entry of the flattened vectors, slightly overestimated."""
    cumulative_squares = np.concatenate([[0], np.cumsum(weights * weights)])
    return np.sqrt(
        cumulative_squares[sizes.cumsum()].repeat(sizes)
        - cumulative_squares[:-1]
        + TOLERANCE
    )


def _iter_range_chunks(
    starts: np.ndarray, lengths: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Expand integer ranges, yielding (range indices, values) in chunks of bounded size."""
    offsets = lengths.cumsum() - lengths
    for chunk in np.split(
        np.arange(len(starts)), 1 + np.flatnonzero(np.diff(offsets // ENTRIES_PER_STEP))
    ):
        range_ids = chunk.repeat(lengths[chunk])
        yield range_ids, starts[range_ids] + np.arange(len(range_ids)) - (
            offsets[range_ids] - offsets[chunk[:1]]
        )
