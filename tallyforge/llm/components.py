"""Connected components of a single large graph, computed by iterative contraction.

Each task contracts the components in a bounded batch of edges to their roots. A node assigned different roots in
different batches links those roots, and these edges form the next, smaller graph. Roots are chosen by a hash that is
reseeded every round, so long chains shrink by a constant factor regardless of node numbering. No task ever has to
collect an entire component or all edges of a node.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyforge.llm.arrays import mix64
from tallyforge.operators.graphs import merge_components
from tallyforge.operators.relational import LookupTable, lookup
from tallyforge.runtime import materialize, materialize_with_total, sql

EDGES_PER_BATCH = 1 << 19


def connected_components(
    edges: DataFrame, edges_per_batch: int = EDGES_PER_BATCH, seed: int = 0
) -> DataFrame:
    """Label each `node` with its `component`, identified by one of the component's node IDs.

    Edges are given by the integer columns `a` and `b`. Self-loops are ignored.
    """

    def contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            while (
                batch.num_rows < edges_per_batch
                and (next_batch := next(batches, None)) is not None
            ):
                batch = pa.concat_batches([batch, next_batch])
            endpoints = np.append(batch["a"].to_numpy(), batch["b"].to_numpy())
            hashes = mix64(mix64(endpoints.view(np.uint64)) + seed).view(np.int64)
            hashes, first_idx, local_ids = np.unique(
                hashes, return_index=True, return_inverse=True
            )
            root_idx = merge_components(
                np.arange(len(hashes)), *local_ids.reshape(2, -1)
            )
            yield pa.record_batch(
                {
                    "node": endpoints[first_idx],
                    "root": endpoints[first_idx][root_idx],
                    "lot": hashes[root_idx],
                }
            )

    edges, n_edges = materialize_with_total(
        edges.where("a != b").selectExpr("bigint(a) AS a", "bigint(b) AS b")
    )
    # Fuller batches contract more, so scale the number of tasks with the remaining edge count.
    n_batches = n_edges // edges_per_batch + 1
    roots = materialize(
        edges.coalesce(n_batches).mapInArrow(
            contract_batches, "node bigint, root bigint, lot bigint"
        )
    )
    if n_batches == 1:
        return roots.selectExpr("node", "root AS component")
    node_parents = sql(
        "SELECT node, min_by(root, lot) AS parent FROM roots GROUP BY node", roots=roots
    )
    parent_lookup = LookupTable(node_parents, ["node"])
    contracted_edges = (
        parent_lookup.attach_to(roots, ["root"], "inner")
        .selectExpr("root AS a", "parent AS b")
        .distinct()
    )
    parent_components = connected_components(
        contracted_edges, edges_per_batch, seed + 1
    ).withColumnRenamed("node", "parent")
    labelled = lookup(parent_lookup.rows, parent_components, ["parent"], ["node"])
    return labelled.selectExpr("node", "coalesce(component, parent) AS component")
