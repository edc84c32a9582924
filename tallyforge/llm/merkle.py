"""Merkle manifest of a dataset (Merkle, 1987): one root digest over all rows, with a short inclusion proof for each.

Each source has a Merkle tree over its rows, and a top-level tree combines their roots. Trees are stored as blocks:
aligned subtrees of bounded height, each in van Emde Boas order (see `veb_layout`). The roots of one tier of blocks
become the leaves of the next, until one block remains. This distributes the work across all tasks regardless of the
size or number of sources, and only digests are shuffled. A proof reads its siblings from one block per tier.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import Self

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyforge.functions.literals import quote
from tallyforge.llm.rows import unnest_columns, nest_columns
from tallyforge.llm.veb_layout import DIGEST_BYTES, VebLayout
from tallyforge.operators.ordering import running_totals
from tallyforge.operators.relational import concat
from tallyforge.runtime import create_local_df, materialize, materialize_with_total

MAX_BLOCK_LEAVES = 1 << 16

PROOF_SCHEMA = "array<struct<before: string, after: string>>"
BLOCK_SCHEMA = "tree string, block bigint, n_blocks bigint, height int, n_leaves int, digest binary, nodes binary"
SUMMARY_SCHEMA = "root string, arity int, height int, sources int, crown int"


def row_digest(exprs: Iterable[str]) -> str:
    """Return SQL for a row's leaf hash: the SHA-256 of its values, each encoded as `<bytes>:<text>`, or `-` if null."""
    encoded_fields = (
        f"coalesce(concat(octet_length(string({expr})), ':', string({expr})), '-')"
        for expr in exprs
    )
    return f"sha2(concat({', '.join(encoded_fields)}), 256)"


def fold(leaf: str, proof: str) -> str:
    """Return SQL that recomputes the root from a leaf and its proof. It matches the manifest only if the row is intact."""
    return f"aggregate({proof}, {leaf}, (node, step) -> sha2(concat(step.before, node, step.after), 256))"


@dataclass(frozen=True)
class MerkleForest:
    """A collection of Merkle trees, stored as tiers of blocks from the leaves up."""

    tiers: list[DataFrame]
    layout: VebLayout

    @classmethod
    def grow(cls, leaves_df: DataFrame, layout: VebLayout) -> Self:
        """Build the trees from leaves with columns `tree`, `size` (its leaf count), `position` and binary `digest`."""
        leaves_per_block = layout.arity**layout.height
        tiers = []

        def build_block(leaves: pa.Table) -> pa.Table:
            tree, block, size = (
                leaves[name][0].as_py() for name in ("tree", "block", "size")
            )
            # Only a tree's root block may be shorter. All others are hashed to full height, even if partially filled.
            height = next(
                (h for h in range(layout.height) if size <= layout.arity**h),
                layout.height,
            )
            nodes = VebLayout(layout.arity, height).build(
                b"".join(leaves.sort_by("position")["digest"].to_pylist())
            )
            size_columns = {
                "height": pa.array([height], pa.int32()),
                "n_leaves": pa.array([leaves.num_rows], pa.int32()),
            }
            location_columns = {
                "tree": [tree],
                "block": [block],
                "n_blocks": [-(-size // leaves_per_block)],
            }
            return pa.table(
                location_columns
                | size_columns
                | {"digest": [nodes[:DIGEST_BYTES]], "nodes": [nodes]}
            )

        while True:
            assigned_df = leaves_df.selectExpr(
                "tree",
                f"position DIV {leaves_per_block} AS block",
                "size",
                "position",
                "digest",
            )
            blocks_df = assigned_df.groupBy("tree", "block").applyInArrow(
                build_block, BLOCK_SCHEMA
            )
            tier, n_non_root_blocks = materialize_with_total(
                blocks_df, "int(n_blocks > 1)"
            )
            tiers.append(tier)
            if not n_non_root_blocks:
                return cls(tiers, layout)
            leaves_df = tier.where("n_blocks > 1").selectExpr(
                "tree", "n_blocks AS size", "block AS position", "digest"
            )

    @property
    def roots(self) -> DataFrame:
        """The binary root `digest` of each `tree`."""
        return concat(
            *(
                tier.where("n_blocks = 1").select("tree", "digest")
                for tier in self.tiers
            )
        )

    def with_proofs(self, leaves_df: DataFrame, root_proofs_df: DataFrame) -> DataFrame:
        """Add an inclusion `proof` to each leaf, identified by `tree` and `position`.

        `root_proofs_df` has one row per tree. Its `proof` is appended to the proofs of that tree's leaves, and its
        other columns are propagated to them.
        """
        non_root_proofs = []
        for tier, child_tier in reversed(list(zip(self.tiers, [None, *self.tiers]))):
            paths_df = concat(
                tier.where("n_blocks = 1")
                .select("tree", "block")
                .join(root_proofs_df, "tree"),
                *non_root_proofs,
            )
            targets_df = (
                leaves_df
                if child_tier is None
                else child_tier.where("n_blocks > 1").selectExpr(
                    "tree", "block AS position"
                )
            )
            # Force a sort-merge join: there are far fewer paths than leaves, but they scale with the data, so
            # broadcasting them is unsafe.
            proofs_df = self._climb(
                targets_df,
                tier.join(paths_df.hint("merge"), ["tree", "block"]),
                root_proofs_df.drop("tree").columns,
            )
            non_root_proofs = [proofs_df.withColumnRenamed("position", "block")]
        return proofs_df

    def _climb(
        self, targets_df: DataFrame, blocks_df: DataFrame, inherited_cols: Sequence[str]
    ) -> DataFrame:
        """Look up the sibling digests of each position within its block, then append the block's own proof."""
        arity = self.layout.arity
        leaves_per_block = self.layout.arity**self.layout.height

        def lookup_siblings(targets: pa.Table, block: pa.Table) -> pa.Table:
            height, n_leaves, nodes = (
                block[name][0].as_py() for name in ("height", "n_leaves", "nodes")
            )
            steps = VebLayout(arity, height).siblings(
                nodes, n_leaves, targets["position"].to_numpy() % leaves_per_block
            )
            inherited = block.select(inherited_cols).take(
                pa.repeat(0, targets.num_rows)
            )
            return pa.table(
                [*targets.columns, *inherited.columns, steps],
                [*targets.column_names, *inherited_cols, "steps"],
            )

        assigned_df = targets_df.selectExpr(
            "*", f"position DIV {leaves_per_block} AS block"
        )
        schema = StructType(
            [
                *assigned_df.schema,
                *blocks_df.select(*inherited_cols).schema,
                *StructType.fromDDL(f"steps {PROOF_SCHEMA}"),
            ]
        )
        cogrouped = assigned_df.groupBy("tree", "block").cogroup(
            blocks_df.groupBy("tree", "block")
        )
        siblings_df = cogrouped.applyInArrow(lookup_siblings, schema)
        return siblings_df.selectExpr(
            "* EXCEPT (block, proof, steps)", "concat(steps, proof) AS proof"
        )


@dataclass(frozen=True)
class Manifest:
    """One entry per row with its leaf position, the per-source trees, and the top-level tree (`crown`) over their roots."""

    entries: DataFrame
    sources: MerkleForest
    subroots: DataFrame
    crown: MerkleForest

    @classmethod
    def build(
        cls,
        df: DataFrame,
        key_col: str,
        source_col: str,
        hash_cols: Sequence[str],
        keep: Sequence[str] | None = None,
        arity: int = 3,
        block_height: int = 6,
    ) -> Self:
        """Build a manifest over the `hash_cols` of every row. Entries retain the `keep` columns, by default only the key.

        Within a source, leaves are sorted by `key_col`, and every `arity` consecutive nodes are hashed into a parent
        until one remains. Sources are sorted in byte order. Nulls sort first and are distinct from every value,
        including the empty string. Ties on the key are broken by leaf hash, and duplicate rows each get their own
        leaf. Empty input produces no entries and no root.
        """
        if arity < 2 or block_height < 1 or arity**block_height > MAX_BLOCK_LEAVES:
            raise ValueError(
                f"a block must branch, and may have at most {MAX_BLOCK_LEAVES} leaves"
            )
        layout = VebLayout(arity, block_height)
        tree_expr = f"coalesce('+' || string({quote(source_col)}), '')"
        digest_expr = f"unhex({row_digest(map(quote, hash_cols))})"
        entries_df = _with_leaf_positions(
            nest_columns(
                df,
                [key_col] if keep is None else keep,
                tree=tree_expr,
                key=quote(key_col),
                digest=digest_expr,
            )
        )
        source_forest = MerkleForest.grow(entries_df, layout)
        subroots_df = _with_leaf_positions(
            source_forest.roots.selectExpr("'' AS tree", "tree AS key", "digest")
        )
        return cls(
            entries_df,
            source_forest,
            subroots_df,
            MerkleForest.grow(subroots_df, layout),
        )

    @property
    def root(self) -> str | None:
        """The hex root digest of the dataset, or None if it is empty."""
        return next((row.digest.hex() for row in self.crown.roots.collect()), None)

    def proofs(self, condition: str = "true") -> DataFrame:
        """Return the retained columns plus `leaf`, `subroot`, `root` and `proof` for entries matching `condition`.

        `condition` is a SQL predicate on the retained columns. A proof has one step per level from leaf to root. Each
        step holds the sibling digests `before` and `after` the node on the path, and either may be empty. Use `fold`
        to verify a proof.
        """
        root_df = self.crown.roots.selectExpr(
            "tree",
            "lower(hex(digest)) AS root",
            f"cast(array() AS {PROOF_SCHEMA}) AS proof",
        )
        subroot_proofs_df = self.crown.with_proofs(self.subroots, root_df)
        subroot_proofs_df = materialize(
            subroot_proofs_df.selectExpr(
                "key AS tree", "lower(hex(digest)) AS subroot", "root", "proof"
            )
        )
        entries_df = self.entries.selectExpr(
            "carried.*", "struct(carried, tree, position, digest) AS `manifest entry`"
        )
        proofs_df = self.sources.with_proofs(
            entries_df.where(condition).select("`manifest entry`.*"), subroot_proofs_df
        )
        return unnest_columns(
            proofs_df.selectExpr("*", "lower(hex(digest)) AS leaf"),
            "leaf",
            "subroot",
            "root",
            "proof",
        )

    def save(self, path: str) -> None:
        """Write the manifest as Parquet tables without overwriting. `summary`, which holds the root, is written last."""
        tables = {"entries": self.entries, "subroots": self.subroots}
        layout = self.crown.layout
        for name, forest in (("sources", self.sources), ("crown", self.crown)):
            tables |= {f"{name}/tier_{i}": tier for i, tier in enumerate(forest.tiers)}
        summary = (
            self.root,
            layout.arity,
            layout.height,
            len(self.sources.tiers),
            len(self.crown.tiers),
        )
        tables["summary"] = create_local_df(
            self.entries.sparkSession, [summary], SUMMARY_SCHEMA
        )
        for name, df in tables.items():
            df.write.parquet(f"{path}/{name}")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a saved manifest, which can generate proofs without the original dataset."""
        summary = spark.read.parquet(f"{path}/summary").first()

        def load_forest(name: str) -> MerkleForest:
            tiers = [
                spark.read.parquet(f"{path}/{name}/tier_{i}")
                for i in range(summary[name])
            ]
            return MerkleForest(tiers, VebLayout(summary.arity, summary.height))

        entries_df, subroots_df = (
            spark.read.parquet(f"{path}/{name}") for name in ("entries", "subroots")
        )
        return cls(
            entries_df, load_forest("sources"), subroots_df, load_forest("crown")
        )


def _with_leaf_positions(leaves_df: DataFrame) -> DataFrame:
    """Add each leaf's `position` in `key` order and its tree's `size`, without moving a whole tree into one task."""
    totals_df = running_totals(
        materialize(leaves_df).selectExpr("*", "1L AS n"),
        ["tree"],
        ["key", "digest"],
        ["n"],
    )
    return materialize(
        totals_df.selectExpr(
            *leaves_df.columns, "n_before AS position", "n_total AS size"
        )
    )
