"""Random walks over a directed, weighted graph: transition probabilities and the stationary distribution.

A walk follows an edge with probability proportional to its weight. When it takes an exit or reaches a dangling node,
it restarts at a uniformly chosen node in its component. The stationary distribution is computed by power iteration.
A small self-loop probability prevents oscillation on periodic chains without changing the limit.

Convergence is checked per component. Large components iterate together, with one join and one aggregation per step.
They use Anderson acceleration (Anderson, 1965), continuing from the combination of recent iterates that minimizes the
residual. This preserves the limit and speeds up convergence between weakly linked clusters. Components with a bounded
number of links iterate inside a single task, because a small chain may need thousands of steps.
"""

import logging
import math
from collections import defaultdict
from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row

from tallyforge.functions.literals import array
from tallyforge.operators.batches import to_numpy
from tallyforge.operators.edge_tables import Graph, connected_components
from tallyforge.operators.relational import SkewedLookupTable, concat, lookup
from tallyforge.runtime import create_local_df, materialize, make_checkpointer, sql

log = logging.getLogger(__name__)

SELF_LOOP_PROBABILITY = 0.125
LINKS_PER_TASK = 1 << 15
# A high-degree node's links are salted into buckets of about this size, and its score is replicated to each bucket.
LINKS_PER_PART = 1 << 10
# Each link partition shuffles one partial sum per target per step, so use few partitions, of up to this many links.
LINKS_PER_PARTITION = 1 << 23
MIN_PARTITIONS = 8
# Each step collects per-component aggregates to the driver, so large components run in batches of about this size.
COMPONENTS_PER_BATCH = 50_000
ANDERSON_HISTORY_SIZE = 5
# Anderson acceleration may not converge. After this many steps, fall back to plain power iteration, which always does.
ANDERSON_STEPS = 200


class NotConvergedError(RuntimeError):
    """Raised when an iteration reaches its step limit without meeting the tolerance."""


def transitions(graph: Graph) -> DataFrame:
    """Return the graph's `edges` with their transition `probability`. Exits account for the remaining probability."""
    totals = graph.nodes.where("n_links > 0").selectExpr(
        "node AS source", "out_weight", "n_links"
    )
    joined = SkewedLookupTable(totals, ["source"], "n_links").attach_to(
        graph.edges, ["target"], "inner"
    )
    return joined.selectExpr(
        "source", "target", "weight", "weight / out_weight AS probability"
    )


def stationary_distribution(
    graph: Graph, tolerance: float = 1e-6, max_steps: int = 1000, start: str = "1"
) -> DataFrame:
    """Return the rows of `connected_components` with each node's stationary `score`, starting from 1 per node.

    A component's scores sum to its size, and another step would change them by at most `tolerance` times that size in
    L1 norm. Transient nodes score near 0. Raises `NotConvergedError` if a component has not converged after
    `max_steps` join-based iterations. An empty graph returns no rows.

    `start` is a positive expression over the graph's nodes that sets their relative initial scores. A good initial
    guess saves iterations. It only affects the limit in components with multiple closed (absorbing) classes.
    """
    if not 1e-12 <= tolerance < 1:
        raise ValueError(f"the tolerance must lie in [1e-12, 1), not at {tolerance}")
    members = materialize(connected_components(graph))
    nodes = members.selectExpr(
        "id",
        "component",
        "component_size",
        "out_weight",
        "n_links",
        f"double({start}) AS guess",
        "coalesce(try_divide(exit_weight, out_weight), 1) AS restart",
        f"int(n_links DIV {LINKS_PER_PART} + 1) AS parts",
        f"component_links <= {LINKS_PER_TASK} AS is_small",
    )
    sources = nodes.selectExpr(
        "id AS source", "component", "out_weight", "parts", "is_small", "n_links"
    )
    moves = SkewedLookupTable(sources, ["source"], "n_links").attach_to(
        graph.links, ["target"], "inner"
    )
    moves = moves.selectExpr(
        "* EXCEPT (weight, out_weight, parts)",
        "weight / out_weight AS probability",
        "int(pmod(xxhash64(target), parts)) AS part",
    )
    small = _walk_in_tasks(nodes.where("is_small"), moves.where("is_small"), tolerance)
    n_batches = math.ceil(
        nodes.where("NOT is_small").select("component").distinct().count()
        / COMPONENTS_PER_BATCH
    )
    filters = (
        f"NOT is_small AND pmod(hash(component), {n_batches}) = {batch}"
        for batch in range(n_batches)
    )
    large = [
        df
        for cond in filters
        for df in _walk_by_joins(
            nodes.where(cond), moves.where(cond), tolerance, max_steps
        )
    ]
    return members.join(materialize(concat(small, *large)).hint("merge"), "id")


def _walk_in_tasks(nodes: DataFrame, moves: DataFrame, tolerance: float) -> DataFrame:
    def run_power_iteration(members: pa.Table, links: pa.Table) -> pa.Table:
        members = members.sort_by("id")
        ids = to_numpy(members["id"])
        restart = to_numpy(members["restart"])
        probability = to_numpy(links["probability"])
        source, target = (
            np.searchsorted(ids, to_numpy(links[endpoint]))
            for endpoint in ("source", "target")
        )
        score = to_numpy(members["guess"]) / to_numpy(members["guess"]).mean()
        while True:
            residual = (
                np.bincount(target, probability * score[source], len(ids))
                + (restart * score).mean()
                - score
            )
            if np.abs(residual).mean() <= tolerance:
                return pa.table({"id": ids, "score": score})
            score += (1 - SELF_LOOP_PROBABILITY) * residual

    grouped_links = moves.selectExpr(
        "component AS owner", "source", "target", "probability"
    ).groupBy("owner")
    grouped_nodes = nodes.select("component", "id", "restart", "guess").groupBy(
        "component"
    )
    return grouped_nodes.cogroup(grouped_links).applyInArrow(
        run_power_iteration, "id bigint, score double"
    )


def _walk_by_joins(
    nodes: DataFrame, moves: DataFrame, tolerance: float, max_steps: int
) -> Iterator[DataFrame]:
    """Yield scores as components converge. Links are shuffled once; after that, only scores are shuffled."""
    spark = nodes.sparkSession
    (n_links,) = nodes.selectExpr("coalesce(sum(n_links), 0)").first()
    parallelism = max(spark.sparkContext.defaultParallelism, MIN_PARTITIONS)
    partitions = parallelism * (n_links // (parallelism * LINKS_PER_PARTITION) + 1)
    checkpoint = make_checkpointer(spark)
    # Back the cache with a checkpoint so that cached partitions can be reloaded after an executor is lost.
    moves = (
        materialize(moves.drop("component", "is_small"))
        .repartition(partitions, "source", "part")
        .persist()
    )
    walks = sql(
        """
        SELECT component, min(id) AS walk, avg(guess) AS usual, sum(restart * guess) / sum(guess) AS restarting
        FROM nodes GROUP BY component
        """,
        nodes=nodes,
    )
    static_cols = ["id", "walk", "restart", "parts"]
    gram = defaultdict(lambda: np.zeros((0, 0)))
    state = lookup(nodes, walks, ["component"], ["id"]).selectExpr(
        *static_cols, "restarting", "guess / usual AS score"
    )
    try:
        moves.count()
        for step in range(1, max_steps + 1):
            stepped, lags = checkpoint(_step(state, moves)), range(
                min(step, ANDERSON_HISTORY_SIZE)
            )
            stats, weight_rows, scales = _convergence_stats(stepped, lags), [], []
            log.debug(
                "step %d changes the scores by %.3g on average",
                step,
                max(row.unrest for row in stats),
            )
            for row in stats:
                if row.unrest <= tolerance:
                    scales.append((row.walk, row.scale))
                    continue
                gram[row.walk] = _extend_gram_matrix(gram[row.walk], row.products)
                weights = (
                    _anderson_weights(gram[row.walk])
                    if step <= ANDERSON_STEPS
                    else np.eye(len(lags))[0]
                )
                weight_rows.append(
                    (row.walk, weights.tolist(), float(weights @ row.restarts))
                )
            if scales:
                converged = create_local_df(
                    spark, scales, "walk bigint, scale double"
                ).hint("broadcast")
                yield materialize(
                    stepped.join(converged, "walk").selectExpr(
                        "id", "greatest(score, 0) * scale AS score"
                    )
                )
            if not weight_rows:
                return
            weights_df = create_local_df(
                spark,
                weight_rows,
                "walk bigint, shares array<double>, restarting double",
            ).hint("broadcast")
            score = " + ".join(f"shares[{lag}] * result_{lag}" for lag in lags)
            retained = product(("result", "change"), lags[: ANDERSON_HISTORY_SIZE - 1])
            history = (f"{name}_{lag} AS {name}_{lag + 1}" for name, lag in retained)
            state = stepped.join(weights_df, "walk").selectExpr(
                *static_cols, "restarting", f"{score} AS score", *history
            )
    finally:
        moves.unpersist()
    raise NotConvergedError(
        f"the walk has not settled within {tolerance} after {max_steps} steps"
    )


def _step(state: DataFrame, moves: DataFrame) -> DataFrame:
    """Run one iteration, adding the full-step residual (`change_0`) and the next score with self-loops (`result_0`)."""
    return sql(
        f"""
        WITH sent AS (
            SELECT id AS source, explode(sequence(0, parts - 1)) AS part, score FROM state
        ), received AS (
            SELECT /*+ SHUFFLE_HASH(sent) */ target AS id, sum(probability * score) AS inflow
            FROM moves JOIN sent USING (source, part) GROUP BY target
        )
        SELECT /*+ SHUFFLE_HASH(received) */ * EXCEPT (inflow, restarting),
               coalesce(inflow, 0) + restarting - score AS change_0, score + {1 - SELF_LOOP_PROBABILITY}D * change_0 AS result_0
        FROM state LEFT JOIN received USING (id)
        """,
        state=state,
        moves=moves,
    )


def _convergence_stats(stepped: DataFrame, lags: range) -> list[Row]:
    """Collect the per-walk aggregates used for the convergence check and Anderson acceleration.

    Acceleration can produce slightly negative scores. Clipping them to 0 changes the residual by at most twice the
    clipped amount, which `unrest` includes.
    """
    return sql(
        f"""
        SELECT walk, avg(abs(change_0) + 2 * greatest(-score, 0)) AS unrest, 1 / avg(greatest(score, 0)) AS scale,
               {array(f"avg(change_0 * change_{lag})" for lag in lags)} AS products,
               {array(f"avg(restart * result_{lag})" for lag in lags)} AS restarts
        FROM stepped GROUP BY walk
        """,
        stepped=stepped,
    ).collect()


def _extend_gram_matrix(
    previous_gram: np.ndarray, inner_products: list[float]
) -> np.ndarray:
    """Extend the Gram matrix with the latest residual's inner products with itself and earlier residuals."""
    gram = np.pad(previous_gram, (1, 0))[: len(inner_products), : len(inner_products)]
    gram[0] = gram[:, 0] = inner_products
    return gram


def _anderson_weights(gram: np.ndarray) -> np.ndarray:
    """Solve for the weights, summing to 1, that minimize the norm of the combined residual."""
    weights = np.linalg.solve(
        gram + 1e-8 * np.diag(gram.diagonal()), np.ones(len(gram))
    )
    return weights / weights.sum()
