"""Tests for SimHash fingerprints, the grid range join and connected components."""

import random
from collections import defaultdict
from itertools import pairwise

import pytest

from tallyforge.llm import jobs
from tallyforge.llm.components import connected_components
from tallyforge.llm.simhash import group_near_duplicates, links
from tallyforge.runtime import create_local_df
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    find_connected_components,
    make_documents_df,
    find_near_duplicate_clusters,
    generate_text,
    simhash,
)
from tests.support import assert_rows, configured, collect_dicts


def expected_rows(rows: list[dict]) -> list[tuple]:
    """Return each row's ID, its fingerprint and the minimum ID in its connected component."""
    fingerprints = [simhash(row["text"]) for row in rows]
    clusters = find_near_duplicate_clusters(fingerprints, 2)
    ids_by_cluster = defaultdict(list)
    for row, fingerprint in zip(rows, fingerprints):
        ids_by_cluster[clusters[fingerprint]] += (
            [] if row["doc_id"] is None else [row["doc_id"]]
        )
    return [
        (row["doc_id"], bits, min(ids_by_cluster[clusters[bits]], default=None))
        for row, bits in zip(rows, fingerprints)
    ]


@pytest.mark.parametrize(
    "max_distance, segments", [(0, 16), (1, 2), (2, 16), (2, 32), (3, 8)]
)
def test_grid_join_components_match_all_pairs_comparison(spark, max_distance, segments):
    rng = random.Random(segments)
    fingerprints = [0, (1 << 64) - 1, *(rng.getrandbits(64) for _ in range(40))]
    # These fingerprints have two set bits in every 4-bit segment, so they map to the same grid cell.
    fingerprints += [
        int("".join(rng.choices("3569", k=4)) + "c" * 12, 16) for _ in range(60)
    ]
    for _ in range(400):
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        )
    signed_fingerprints = {bits - (bits >> 63 << 64) for bits in fingerprints}
    df = create_local_df(spark, zip(signed_fingerprints), "fingerprint bigint")
    edges = links(df, max_distance, segments, points_per_slice=16).collect()
    assert find_connected_components(
        signed_fingerprints, edges
    ) == find_near_duplicate_clusters(signed_fingerprints, max_distance)


def test_connected_components_handles_chains_and_stars_spanning_batches(spark):
    rng = random.Random(0)
    edges = [
        *pairwise(range(1_500)),
        *((-1, -leaf) for leaf in range(2, 900)),
        (7_000, 7_000),
        (3, 4),
    ]
    edges += [
        (rng.randrange(2_000, 4_000), rng.randrange(4_000, 6_000)) for _ in range(1_500)
    ]
    rng.shuffle(edges)
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}):
        actual = connected_components(
            create_local_df(spark, edges, "a int, b int"), edges_per_batch=250
        ).collect()
    nodes = {node for edge in edges for node in edge} - {7_000}
    expected = find_connected_components(
        nodes, [edge for edge in edges if edge[0] != edge[1]]
    )
    assert len(actual) == len(nodes) and all(
        component in expected[node] for node, component in actual
    )
    assert len({component for _, component in actual}) == len(set(expected.values()))


def test_groups_edge_case_documents_and_near_duplicates(spark, documents, cluster_like):
    words = generate_text(5, 900).split()
    near_duplicates = [
        documents[0] | {"doc_id": 20_000 - i, "text": " ".join(words[i : i + 800])}
        for i in range(60)
    ]
    rows = [*documents, *near_duplicates]
    grouped_df = group_near_duplicates(
        make_documents_df(spark, rows).selectExpr("*", "'old' AS fingerprint")
    )
    assert grouped_df.columns == [
        *documents[0],
        *CONFLICTING_COLUMNS,
        "fingerprint",
        "component_id",
        "is_representative",
    ]
    actual = collect_dicts(grouped_df)
    expected = expected_rows(rows)
    assert_rows(
        [
            (row["doc_id"], row["fingerprint"] % (1 << 64), row["component_id"])
            for row in actual
        ],
        expected,
    )

    clusters = find_near_duplicate_clusters((row["fingerprint"] for row in actual), 2)
    representatives = [row for row in actual if row["is_representative"]]
    assert max(map(len, clusters.values())) > 5
    assert all(row["doc_id"] == row["component_id"] for row in representatives)
    assert (
        len(representatives)
        == len({clusters[row["fingerprint"]] for row in representatives})
        == len(set(clusters.values()))
    )


def test_empty_input_returns_no_rows(spark):
    assert group_near_duplicates(make_documents_df(spark, [])).isEmpty()


def test_job_matches_brute_force(spark, tiny):
    expected = [
        (doc_id, f"{bits:016x}", min_id, doc_id == min_id)
        for doc_id, bits, min_id in expected_rows(tiny.rows("documents"))
    ]
    assert_rows(jobs.near_duplicates(spark, tiny.dir), expected)
