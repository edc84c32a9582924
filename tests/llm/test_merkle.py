from itertools import batched
from zlib import crc32

import numpy as np
import pytest

from tallyforge.llm import jobs, merkle
from tallyforge.llm.merkle import Manifest
from tallyforge.llm.veb_layout import VebLayout
from tests.llm.corpus import CONFLICTING_COLUMNS, make_documents_df, sha256
from tests.support import assert_rows, collect_dicts

FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]


def digest(*texts: str) -> str:
    return sha256("".join(texts).encode())


def leaf_of(row: dict) -> str:
    return digest(
        *(
            "-" if row[name] is None else f"{len(str(row[name]).encode())}:{row[name]}"
            for name in FIELDS
        )
    )


def build_reference_tree(
    leaves: list[str], arity: int
) -> tuple[str, list[list[tuple[str, str]]]]:
    """Build a Merkle tree level by level using lists, and return its root and each leaf's inclusion proof."""
    level = leaves
    proofs = [[] for _ in leaves]
    span = 1
    while len(level) > 1:
        groups = list(batched(level, arity))
        for position, proof in enumerate(proofs):
            group_index, offset = divmod(position // span, arity)
            proof.append(
                (
                    "".join(groups[group_index][:offset]),
                    "".join(groups[group_index][offset + 1 :]),
                )
            )
        level = [digest(*group) for group in groups]
        span = span * arity
    return level[0], proofs


def build_reference_manifest(rows: list[dict], arity: int = 3) -> list[tuple]:
    """Return a (row, leaf, subroot, root, proof) tuple for each row."""
    sources = sorted(
        {row["source"] for row in rows},
        key=lambda name: (name is not None, (name or "").encode()),
    )
    sorted_rows = sorted(
        rows,
        key=lambda row: (row["doc_id"] is not None, row["doc_id"] or 0, leaf_of(row)),
    )
    rows_by_source = [
        [row for row in sorted_rows if row["source"] == source] for source in sources
    ]
    trees = [
        build_reference_tree(list(map(leaf_of, source_rows)), arity)
        for source_rows in rows_by_source
    ]
    root, subroot_proofs = build_reference_tree(
        [subroot for subroot, _ in trees], arity
    )
    return [
        (row, leaf_of(row), subroot, root, proof + subroot_proof)
        for source_rows, (subroot, proofs), subroot_proof in zip(
            rows_by_source, trees, subroot_proofs
        )
        for row, proof in zip(source_rows, proofs)
    ]


def reference_veb_order(
    arity: int, levels: int, depth: int = 0, index: int = 0
) -> list[tuple[int, int]]:
    """Return a subtree's nodes in van Emde Boas order: the top half, then each bottom subtree."""
    if levels == 1:
        return [(depth, index)]
    top = levels // 2
    subtrees = (
        reference_veb_order(arity, levels - top, depth + top, index * arity**top + i)
        for i in range(arity**top)
    )
    return reference_veb_order(arity, top, depth, index) + [
        node for subtree in subtrees for node in subtree
    ]


@pytest.mark.parametrize("arity", [2, 3, 4])
@pytest.mark.parametrize("height", range(7))
def test_addresses_match_reference_veb_order(arity, height):
    layout = VebLayout(arity, height)
    order = reference_veb_order(arity, height + 1)
    assert layout.size == len(order)
    for depth in range(height + 1):
        addresses = layout.address(depth, np.arange(arity**depth))
        assert [order[address] for address in addresses] == [
            (depth, index) for index in range(arity**depth)
        ]


def test_block_matches_reference_tree():
    for n_leaves in range(10, 28):
        leaves = [digest(str(i)) for i in range(n_leaves)]
        root, proofs = build_reference_tree(leaves, 3)
        nodes = VebLayout(3, 3).build(bytes.fromhex("".join(leaves)))
        actual = (
            VebLayout(3, 3).siblings(nodes, n_leaves, np.arange(n_leaves)).to_pylist()
        )
        assert (
            nodes[:32].hex() == root
            and [[tuple(step.values()) for step in proof] for proof in actual] == proofs
        )


@pytest.mark.parametrize(("arity", "block_height"), [(3, 6), (3, 2), (2, 3)])
def test_edge_case_proofs_are_independent_of_block_height(
    spark, documents, arity, block_height, request
):
    if arity == 2:
        request.getfixturevalue("cluster_like")
    singleton_rows = [documents[1] | {"source": source} for source in ("", "～", "😀")]
    boundary_rows = [
        documents[2] | {"doc_id": -i, "source": f"of {size}"}
        for size in (9, 10, 81, 82)
        for i in range(size)
    ]
    rows = [*documents, *singleton_rows, *boundary_rows]
    input_df = make_documents_df(spark, rows).selectExpr(
        "*", "1 AS tree", "2 AS digest", "3 AS proof"
    )
    keep_columns = ["doc_id", *CONFLICTING_COLUMNS, "tree", "digest", "proof"]
    proofs_df = Manifest.build(
        input_df, "doc_id", "source", FIELDS, keep_columns, arity, block_height
    ).proofs()
    assert proofs_df.columns == [*keep_columns[:-1], "leaf", "subroot", "root", "proof"]
    steps_expr = (
        "array_join(transform(proof, step -> step.before || '*' || step.after), ' ')"
    )
    actual_df = proofs_df.selectExpr(
        "doc_id", "leaf", "subroot", "root", steps_expr, merkle.fold("leaf", "proof")
    )
    expected = [
        (row["doc_id"], leaf, subroot, root, " ".join(map("*".join, proof)), root)
        for row, leaf, subroot, root, proof in build_reference_manifest(rows, arity)
    ]
    assert_rows(actual_df, expected)


def test_single_row_root_equals_leaf_and_empty_input_has_no_root(spark, documents):
    leaf = leaf_of(documents[0])
    single_row_manifest = Manifest.build(
        make_documents_df(spark, documents[:1]), "doc_id", "source", FIELDS
    )
    assert_rows(
        single_row_manifest.proofs(), [(documents[0]["doc_id"], leaf, leaf, leaf, [])]
    )
    empty_manifest = Manifest.build(
        make_documents_df(spark, []), "doc_id", "source", FIELDS
    )
    assert empty_manifest.root is None and empty_manifest.proofs().count() == 0


def test_audit_flags_only_modified_texts_and_persists_manifest(spark, sample, tmp_path):
    manifest = build_reference_manifest(sample.rows("documents"))
    expected = []
    for row, leaf, subroot, root, proof in manifest:
        is_changed = crc32(str(row["doc_id"]).encode()) % 2 == 0 and "\n" in row["text"]
        node = (
            leaf_of(row | {"text": row["text"].replace("\n", "")})
            if is_changed
            else leaf
        )
        for before, after in proof:
            node = digest(before, node, after)
        expected.append(
            (
                row["doc_id"],
                leaf,
                subroot,
                root,
                digest(*map("".join, proof)),
                node,
                not is_changed,
            )
        )
    assert_rows(jobs.audit_manifest(spark, sample.dir, str(tmp_path)), expected)

    loaded_manifest = Manifest.load(spark, str(tmp_path / "manifest"))
    assert loaded_manifest.root == manifest[0][3]
    selected_proofs = collect_dicts(
        loaded_manifest.proofs("doc_id IN (5, 77)").drop("shown")
    )
    assert_rows(
        selected_proofs,
        [(row["doc_id"], *rest) for row, *rest in manifest if row["doc_id"] in (5, 77)],
    )
