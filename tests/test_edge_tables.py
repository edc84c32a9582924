"""Tests for connected components and random walks on graphs that span partitions."""

import random

import pytest

from tallyforge.operators import edge_tables, markov, relational
from tallyforge.operators.edge_tables import (
    Graph,
    connected_components,
    contractions,
    with_component_numbers,
)
from tallyforge.runtime import create_local_df
from tests.by_hand.graphs import find_connected_components, compute_random_walk_scores
from tests.support import assert_rows, max_partition_fraction

CHAIN = [(i, i + 1, 1.0) for i in range(40)]
STAR = [
    edge
    for leaf in range(101, 130)
    for edge in ((100, leaf, float(leaf)), (leaf, 100, 1.0))
]
CYCLE_WITH_TAIL = [(200, 201, 1.0), (201, 202, 2.0), (202, 203, 1.0), (203, 201, 5.0)]
TWO_ABSORBING_CLASSES = [
    (300, 301, 3.0),
    (300, 302, 1.0),
    (301, 301, 1.0),
    (302, 303, 1.0),
    (303, 302, 1.0),
]
ODD = [
    (400, None, 2.0),
    (None, 401, 1.0),
    (None, None, 1.0),
    (402, 403, 0.0),
    (404, 405, None),
    (400, 406, 1.0),
] * 2


def make_graph(spark, edges: list[tuple], node_type: str = "int") -> Graph:
    edges_df = create_local_df(
        spark, edges, f"`from it` {node_type}, id {node_type}, old double"
    ).repartition(3)
    return Graph.of(edges_df, "from it", "id", "old")


def make_random_edges(seed: int, nodes: range, n_edges: int) -> list[tuple]:
    rng = random.Random(seed)
    return [
        (rng.choice(nodes), rng.choice(nodes), rng.random()) for _ in range(n_edges)
    ]


def test_connected_components_handle_string_ids_nulls_and_zero_weights(spark):
    int_edges = (
        CHAIN
        + STAR
        + TWO_ABSORBING_CLASSES
        + ODD
        + make_random_edges(0, range(500, 1000), 300)
    )
    edges = [
        (*(None if end is None else f"né {end}" for end in ends), weight)
        for *ends, weight in int_edges
    ]
    nodes = {end for edge in edges for end in edge[:2]} - {None}
    components = find_connected_components(
        nodes, [edge[:2] for edge in edges if all(edge)]
    )
    result_df = with_component_numbers(
        connected_components(make_graph(spark, edges, "string"))
    )
    expected = [
        (node, members[0], len(members), i)
        for i, members in enumerate(components)
        for node in members
    ]
    assert_rows(
        result_df.select("node", "component", "component_size", "component_no"),
        expected,
    )


def test_long_chain_contracts_in_logarithmic_passes(spark, monkeypatch):
    passes = []
    monkeypatch.setattr(
        edge_tables,
        "contractions",
        lambda links: passes.extend(contractions(links)) or passes,
    )
    result_df = connected_components(
        Graph.of(spark.range(1 << 14).selectExpr("id AS source", "id + 1 AS target"))
    )
    assert_rows(
        result_df.groupBy("component", "component_size").count(),
        [(0, (1 << 14) + 1, (1 << 14) + 1)],
    )
    assert len(passes) <= 14


@pytest.mark.usefixtures("cluster_like")
def test_star_graph_edges_are_balanced_across_partitions(spark):
    graph = Graph.of(spark.range(1, 20_000).selectExpr("0 AS source", "id AS target"))
    contraction, *_ = contractions(graph.links)
    joined_df = contraction.attach_to(
        graph.links.withColumnRenamed("source", "old"), ["target"], "inner"
    )
    assert (
        max_partition_fraction(graph.links) < 0.2
        and max_partition_fraction(joined_df) < 0.3
    )


def test_hot_node_edges_are_not_shuffled_when_nodes_exceed_broadcast_limit(
    spark, monkeypatch
):
    int_edges = make_random_edges(4, range(10), 300) + [
        (leaf % 10, leaf, 1.0) for leaf in range(10, 200)
    ]
    int_edges += [
        (leaf, leaf % 7, 1.0) for leaf in range(10, 200)
    ] + TWO_ABSORBING_CLASSES
    edges = [
        (f"n{source}", f"n{target}", weight) for source, target, weight in int_edges
    ]
    salted_join_columns = []
    attach_to = relational.LookupTable.attach_to

    def spy_attach_to(lookup, df, *args):
        salted_join_columns.extend([] if lookup.is_broadcast else df.columns)
        return attach_to(lookup, df, *args)

    monkeypatch.setattr(relational, "MAX_BROADCAST_BYTES", 3000)
    monkeypatch.setattr(relational.LookupTable, "attach_to", spy_attach_to)
    graph = make_graph(spark, edges, "string")
    result_df = markov.stationary_distribution(graph, tolerance=1e-10)
    assert_rows(
        result_df.select("node", "score"),
        compute_random_walk_scores(edges).items(),
        tolerance=1e-6,
    )
    assert_rows(
        markov.transitions(graph).select("source", "target"),
        {edge[:2] for edge in edges},
    )
    assert not {"source", "target"} & set(salted_join_columns)


def test_transition_probabilities_account_for_exit_weight(spark):
    result_df = markov.transitions(make_graph(spark, TWO_ABSORBING_CLASSES[:3] + ODD))
    assert_rows(
        result_df,
        [
            (300, 301, 3.0, 0.75),
            (300, 302, 1.0, 0.25),
            (301, 301, 1.0, 1.0),
            (400, 406, 2.0, 1 / 3),
        ],
    )


def test_stationary_distribution_matches_matrix_powers_with_sinks_cycles_and_absorbing_classes(
    spark,
):
    edges = (
        CHAIN
        + STAR
        + CYCLE_WITH_TAIL
        + TWO_ABSORBING_CLASSES
        + ODD
        + make_random_edges(1, range(500, 600), 150)
    )
    result_df = markov.stationary_distribution(
        make_graph(spark, edges), tolerance=1e-10
    )
    assert_rows(
        result_df.select("node", "score"),
        compute_random_walk_scores(edges).items(),
        tolerance=1e-6,
    )


def test_join_based_iteration_matches_reference_and_splits_hub_across_partitions(
    spark, monkeypatch
):
    hub = [
        edge for node in range(1000, 1300) for edge in ((0, node, 1.0), (node, 0, 0.5))
    ]
    slow_mixing = [(50, 50, 999.0), (50, 51, 1.0), (51, 51, 997.0), (51, 50, 3.0)]
    edges = (
        hub
        + slow_mixing
        + CYCLE_WITH_TAIL
        + TWO_ABSORBING_CLASSES
        + ODD
        + make_random_edges(3, range(500, 510), 90)
    )
    monkeypatch.setattr(markov, "LINKS_PER_TASK", 0)
    monkeypatch.setattr(markov, "LINKS_PER_PART", 4)
    step_inputs, original_step = [], markov._step
    monkeypatch.setattr(
        markov,
        "_step",
        lambda state, df: step_inputs.append(df) or original_step(state, df),
    )
    result_df = markov.stationary_distribution(make_graph(spark, edges), tolerance=1e-6)
    assert_rows(
        result_df.select("node", "score"),
        compute_random_walk_scores(edges).items(),
        tolerance=1e-3,
    )
    assert result_df.where("score < 0").isEmpty()
    assert (
        len(step_inputs) < 20
        and max_partition_fraction(step_inputs[0].where("source = 0")) < 0.3
    )


def test_stationary_distribution_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr(markov, "LINKS_PER_TASK", 0)
    with pytest.raises(markov.NotConvergedError):
        markov.stationary_distribution(make_graph(spark, CHAIN[:1]), max_steps=1)


def test_accepts_empty_graph_and_rejects_negative_weight(spark):
    assert markov.stationary_distribution(make_graph(spark, [], "string")).isEmpty()
    with pytest.raises(Exception, match="not negative"):
        make_graph(spark, [(1, 2, -1.0)])
