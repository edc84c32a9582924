"""A complete Merkle tree stored in van Emde Boas layout (Prokop, 1999; Brodal, Fagerberg and Jacob, 2002).

The tree is split at half its height. The top half is stored first, followed by each bottom subtree, all laid out
recursively in one array. A leaf-to-root path then touches few cache lines or disk pages, regardless of their size.
No pointers are stored: a node's address is computed from its depth and its index within that level.
"""

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tallyforge.llm.arrays import build_binary_array, lengths_to_offsets
from tallyforge.operators.batches import to_list_array

DIGEST_BYTES = 32
HEX_DIGITS = 2 * DIGEST_BYTES


@dataclass(frozen=True)
class VebLayout:
    """Layout of a tree with up to `arity` children per node and leaves `height` levels below the root."""

    arity: int
    height: int

    @property
    def size(self) -> int:
        """The number of node slots in the array."""
        return (self.arity ** (self.height + 1) - 1) // (self.arity - 1)

    def address(self, depth: int, index: np.ndarray) -> np.ndarray:
        """Return the array addresses of nodes at `depth`, given their left-to-right indices within that level."""
        if not depth:
            return np.zeros_like(index)
        split_depth = (self.height + 1) // 2
        top = VebLayout(self.arity, split_depth - 1)
        bottom = VebLayout(self.arity, self.height - split_depth)
        if depth < split_depth:
            return top.address(depth, index)
        subtree_idx, local_idx = np.divmod(index, self.arity ** (depth - split_depth))
        return (
            top.size
            + subtree_idx * bottom.size
            + bottom.address(depth - split_depth, local_idx)
        )

    def build(self, leaves: bytes) -> bytes:
        """Compute all raw node digests from those of the leftmost leaves. The root is first; unused slots are zero.

        A parent is the SHA-256 of its children's concatenated lowercase hex digests, even if it has only one child.
        """
        nodes = np.zeros((self.size, DIGEST_BYTES), np.uint8)
        group_bytes = self.arity * HEX_DIGITS
        addresses = self.address(self.height, np.arange(len(leaves) // DIGEST_BYTES))
        nodes[addresses] = _digests_to_matrix(leaves)
        for depth in reversed(range(self.height)):
            children_hex = _to_hex(nodes[addresses])
            parents = [
                hashlib.sha256(children_hex[offset : offset + group_bytes]).digest()
                for offset in range(0, len(children_hex), group_bytes)
            ]
            addresses = self.address(depth, np.arange(len(parents)))
            nodes[addresses] = _digests_to_matrix(b"".join(parents))
        return nodes.tobytes()

    def siblings(
        self, nodes: bytes, n_leaves: int, leaf_idx: np.ndarray
    ) -> pa.ListArray:
        """Return each leaf's Merkle proof: the sibling digests `before` and `after` its path at each level, bottom up."""
        addresses = np.zeros((len(leaf_idx), self.height, self.arity), int)
        relative_pos = np.zeros_like(addresses)
        for level in range(self.height):
            ancestor_idx = leaf_idx[:, None] // self.arity**level
            last_idx = (n_leaves - 1) // self.arity**level
            sibling_idx = (
                ancestor_idx - ancestor_idx % self.arity + np.arange(self.arity)
            )
            addresses[:, level], relative_pos[:, level] = self.address(
                self.height - level, sibling_idx
            ), (sibling_idx - ancestor_idx) * (sibling_idx <= last_idx)
        hex_arrays = [
            build_binary_array(
                _to_hex(_digests_to_matrix(nodes)[addresses[mask]]),
                HEX_DIGITS * lengths_to_offsets(mask.sum(axis=2).ravel()),
            )
            for mask in (relative_pos < 0, relative_pos > 0)
        ]
        proof_steps = pa.StructArray.from_arrays(
            [hex_array.cast(pa.string()) for hex_array in hex_arrays],
            ["before", "after"],
        )
        return to_list_array(proof_steps, np.full(len(leaf_idx), self.height))


def _digests_to_matrix(digests: bytes) -> np.ndarray:
    return np.frombuffer(digests, np.uint8).reshape(-1, DIGEST_BYTES)


def _to_hex(digests: np.ndarray) -> bytes:
    return digests.tobytes().hex().encode()
