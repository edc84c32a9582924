"""Node and edge DataFrames for a single large graph, and connected components over them.

Implemented entirely in Spark SQL. A node's edges are only summed or compared, so Spark can partially aggregate them
before the shuffle, and node attributes are joined to edges through a `SkewedLookupTable`. High-degree nodes therefore
cause no task skew, and the edges of the highest-degree nodes are not shuffled.
"""

from dataclasses import dataclass
from itertools import count
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.types import IntegralType

from tallyforge.functions.literals import quote
from tallyforge.operators.ordering import with_position
from tallyforge.operators.relational import LookupTable, SkewedLookupTable, lookup
from tallyforge.runtime import materialize, make_checkpointer, sql


@dataclass(frozen=True)
class Graph:
    """A directed, weighted graph.

    `nodes` has one row per `node` with an integer `id`, its total outgoing weight (`out_weight`), the portion of that
    weight with a null target (`exit_weight`), and its out-degree including self-loops (`n_links`). `edges` has the
    `weight` of each `source` and `target` pair, and `links` has the same edges keyed by node ID.
    """

    nodes: DataFrame
    edges: DataFrame
    links: DataFrame

    @classmethod
    def of(
        cls,
        df: DataFrame,
        source: str = "source",
        target: str = "target",
        weight: str | None = None,
    ) -> Self:
        """Build a graph from an edge list with nodes of any orderable type, summing the weights of duplicate edges.

        Weights default to 1 unless a `weight` column is given. Edges with a null endpoint or a null or zero weight
        are dropped, but their nodes are kept. An edge with a null target counts toward its source's `exit_weight`.
        A negative or non-finite weight raises an error.
        """
        weight_expr = f"coalesce(double({quote(weight)}), 0D)" if weight else "1D"
        error_expr = (
            "raise_error('the weight of an edge must be finite and not negative')"
        )
        raw_edges = df.selectExpr(
            f"array({quote(source)}, {quote(target)}) AS ends",
            f"if({weight_expr} >= 0 AND {weight_expr} < double('inf'), {weight_expr}, {error_expr}) AS weight",
        )
        edge_weights = materialize(
            sql(
                "SELECT ends[0] AS source, ends[1] AS target, sum(weight) AS weight FROM rows GROUP BY ALL",
                rows=raw_edges,
            )
        )
        has_integer_nodes = isinstance(
            edge_weights.schema["source"].dataType, IntegralType
        )
        nodes = sql(
            """
            SELECT node, sum(sent) AS out_weight, sum(if(target IS NULL, sent, 0)) AS exit_weight,
                   count_if(sent > 0 AND target IS NOT NULL) AS n_links, count(*) AS degree
            FROM summed LATERAL VIEW stack(2, source, weight, target, 0D) AS node, sent
            WHERE node IS NOT NULL GROUP BY node
            """,
            summed=edge_weights,
        )
        id_expr = (
            "bigint(node)" if has_integer_nodes else "monotonically_increasing_id()"
        )
        indexed_nodes = materialize(nodes.selectExpr(f"{id_expr} AS id", "*"))
        nodes = indexed_nodes.drop("degree")
        edges = edge_weights.where(
            "source IS NOT NULL AND target IS NOT NULL AND weight > 0"
        )
        if has_integer_nodes:
            return cls(
                nodes,
                edges,
                edges.selectExpr(
                    "bigint(source) AS source", "bigint(target) AS target", "weight"
                ),
            )
        id_lookup = SkewedLookupTable(
            indexed_nodes.selectExpr("node AS old", "id AS new", "degree"),
            ["old"],
            "degree",
        )
        return cls(nodes, edges, materialize(_relabel_edges(edges, id_lookup)))


def connected_components(graph: Graph) -> DataFrame:
    """Return the graph's `nodes` with `component`, `component_size` and `component_links` columns.

    A component is identified by its smallest node. Edge direction is ignored, and an isolated node forms its own
    component.
    """
    labels = None
    for mapping in reversed(contractions(graph.links)):
        labels = (
            mapping
            if labels is None
            else LookupTable(_follow_pointers(mapping.rows, labels), ["old"])
        )
    members = graph.nodes.selectExpr("*", "id AS old")
    members = (
        labels.attach_to(members, ["id"])
        if labels
        else members.selectExpr("*", "id AS new")
    )
    members = materialize(
        members.selectExpr("* EXCEPT (old, new)", "coalesce(new, id) AS label")
    )
    component_stats = sql(
        """
        SELECT label, min(node) AS component, count(*) AS component_size, sum(n_links) AS component_links
        FROM members GROUP BY label
        """,
        members=members,
    )
    return lookup(members, component_stats, ["label"], ["id"], "inner").drop("label")


def with_component_numbers(members: DataFrame) -> DataFrame:
    """Add a zero-based `component_no` to `connected_components` output, by descending size and then smallest node."""
    components = members.where("node = component").select("component", "component_size")
    ranked = with_position(
        components, "component_size DESC, component", "component_no"
    ).drop("component_size")
    return lookup(members, ranked, ["component"], ["id"], "inner")


def contractions(links: DataFrame) -> list[LookupTable]:
    """Return `old` to `new` ID mappings that, applied in order, contract each component to a single node.

    In each iteration, every node takes the minimum label among itself and its neighbours, followed by one step of
    pointer jumping. Nodes with the same label are merged. Labels are ordered by a hash that is reseeded each iteration
    (Bögeholz, Brand and Todor, 2020), so even a path graph shrinks by a constant fraction regardless of its node IDs,
    and the number of iterations is logarithmic.
    """
    mappings = []
    remaining_edges = links.where("source != target").select("source", "target")
    checkpoint = make_checkpointer(links.sparkSession)
    for seed in count():
        if remaining_edges.isEmpty():
            return mappings
        parents = sql(
            f"""
            SELECT old, if(min(lot) < xxhash64({seed}, old), min_by(other, lot), old) AS new, count(*) AS degree
            FROM (SELECT *, xxhash64({seed}, other) AS lot FROM arcs) GROUP BY old
            """,
            arcs=remaining_edges.selectExpr(
                "stack(2, source, target, target, source) AS (old, other)"
            ),
        )
        parents = materialize(parents)
        grandparents = _follow_pointers(
            parents, LookupTable(parents.drop("degree"), ["old"]), "degree"
        )
        mappings.append(SkewedLookupTable(grandparents, ["old"], "degree"))
        contracted_edges = _relabel_edges(remaining_edges, mappings[-1]).where(
            "source != target"
        )
        ordered_endpoints = (
            "least(source, target) AS source",
            "greatest(source, target) AS target",
        )
        remaining_edges = checkpoint(
            contracted_edges.selectExpr(*ordered_endpoints).distinct()
        )


def _follow_pointers(
    pointers: DataFrame, mapping: LookupTable, *kept: str
) -> DataFrame:
    """Remap each pointer's `new` ID through `mapping`, preserving unmatched IDs and the `kept` columns."""
    joined = mapping.attach_to(
        pointers.selectExpr("old AS start", "new AS old", *kept), ["start"]
    )
    return joined.selectExpr("start AS old", "coalesce(new, old) AS new", *kept)


def _relabel_edges(edges: DataFrame, mapping: LookupTable) -> DataFrame:
    for endpoint, other_endpoint in (("source", "target"), ("target", "source")):
        joined = mapping.attach_to(
            edges.withColumnRenamed(endpoint, "old"), [other_endpoint], "inner"
        )
        edges = joined.drop("old").withColumnRenamed("new", endpoint)
    return edges
