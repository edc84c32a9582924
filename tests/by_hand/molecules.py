"""Reference implementations of MOL2 parsing, molecular descriptors and CNN inference."""

from collections import Counter, defaultdict
from functools import cache
from typing import NamedTuple

import numpy as np

from tests.by_hand.text import components
from tests.support import Tables


class MoleculeRecord(NamedTuple):
    file_id: int
    name: str
    mol_set: str
    number: int
    atoms: list[list[str]]
    bonds: list[list[str]]

    @property
    def elements(self) -> Counter:
        return Counter(atom[5].split(".")[0] for atom in self.atoms if len(atom) > 5)

    @property
    def rings(self) -> int:
        atom_ids = [atom[0] for atom in self.atoms]
        adjacency = np.eye(len(atom_ids), dtype=bool)
        for _, a, b, *_ in self.bonds:
            if a in atom_ids and b in atom_ids:
                adjacency[atom_ids.index(a), atom_ids.index(b)] = True
        return (
            len(self.bonds) - len(self.atoms) + len(components(adjacency | adjacency.T))
        )


def get_valid_records(tables: Tables) -> list[MoleculeRecord]:
    """Return valid records in file order. Within a file, valid records with the same name cancel out in pairs."""
    valid_records = []
    for file in sorted(tables.rows("mol2_files"), key=lambda row: row["file_id"]):
        chunks, records_by_name = [[]], {}
        for line in file["mol2_text"].replace(",", "").split("\n"):
            if line.startswith("@<TRIPOS>MOLECULE"):
                chunks.append([])
            chunks[-1].append(line.strip())
        for record_no, lines in enumerate(chunks[1:]):
            sections, header = defaultdict(list), None
            for line in filter(None, lines):
                if line.startswith("@<TRIPOS>"):
                    header = line
                else:
                    sections[header].append(line.split())
            _, name, counts_line, *_ = [*lines, "", ""]
            atoms = sections["@<TRIPOS>ATOM"]
            bonds = sections["@<TRIPOS>BOND"]
            is_valid = (
                name
                and atoms
                and counts_line.split()[:2] == [str(len(atoms)), str(len(bonds))]
            )
            if is_valid and not records_by_name.pop(name, None):
                records_by_name[name] = MoleculeRecord(
                    file["file_id"], name, file["mol_set"], record_no, atoms, bonds
                )
        valid_records += records_by_name.values()
    return valid_records


def get_latest_records(tables: Tables) -> dict[tuple[str, str], MoleculeRecord]:
    return {
        (record.mol_set, record.name): record for record in get_valid_records(tables)
    }


def current_molecules(tables: Tables) -> list[tuple]:
    file_counts = Counter(
        (record.mol_set, record.name) for record in get_valid_records(tables)
    )
    latest = get_latest_records(tables).items()
    return [
        (*key, r.file_id, r.number, len(r.atoms), len(r.bonds), file_counts[key])
        for key, r in latest
    ]


@cache
def network_outputs(tables: Tables) -> dict[str, tuple[np.ndarray, float]]:
    """Return the last block's [position, filter] activations and the predicted score for each encodable molecule."""
    symbol_vectors = dict(zip(*tables.tensor("symbols")))
    layer_names = ("conv1", "conv2", "norm1", "norm2", "norm3", "dense1", "dense2")
    w = {name: tables.tensor(name)[1] for name in layer_names}
    outputs = {}
    pool_mask = np.abs(np.subtract.outer(np.arange(240), np.arange(240))) <= 2
    for row in tables.rows("molecule_strings"):
        if not 1 <= len(row["smiles"] or "") <= 240:
            continue
        x = np.zeros((240, 42))
        for position, symbol in enumerate(row["smiles"]):
            x[position] = symbol_vectors.get(symbol, 0)
        for conv, norm in ((w["conv1"], w["norm1"]), (w["conv2"], w["norm2"])):
            padded = np.pad(x, ((5, 5), (0, 0)))
            windows = np.array([np.append(padded[p : p + 11], 1) for p in range(240)])
            x = (
                pool_mask
                / pool_mask.sum(axis=1, keepdims=True)
                @ (np.maximum(windows @ conv.T, 0) * norm[:, 0] + norm[:, 1])
            )
        hidden = (
            np.maximum(w["dense1"] @ np.append(x.max(axis=0), 1), 0) * w["norm3"][:, 0]
            + w["norm3"][:, 1]
        )
        outputs[row["mol_name"]] = x, float(w["dense2"][0] @ np.append(hidden, 1))
    return outputs
