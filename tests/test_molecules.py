from itertools import combinations

import numpy as np
import pytest

from tallyforge.plans import molecules
from tallyforge.plans.molecules_sql import DOCKING_SCORES_SQL
from tallyforge.sources.tables import read_table
from tests.by_hand.molecules import (
    current_molecules,
    get_valid_records,
    get_latest_records,
)
from tests.support import (
    assert_matches_sql,
    assert_rows,
    configured,
    correlation,
    is_finite,
    collect_dicts,
    split_by_md5,
    read_output_rows,
)


def test_docking_scores_match_sql(spark, tables):
    assert_matches_sql(
        molecules.docking_scores(spark, tables.dir), tables, DOCKING_SCORES_SQL
    )


def test_ingest_writes_molecules_atoms_and_bonds_idempotently(spark, tables, tmp_path):
    valid_records = get_valid_records(tables)
    molecules.ingest_files(spark, tables.dir, str(tmp_path))
    result_df = molecules.ingest_files(spark, tables.dir, str(tmp_path))
    assert_rows(
        result_df,
        [
            (*record[:4], len(record.atoms), len(record.bonds))
            for record in valid_records
        ],
    )
    atoms = [
        (a["file_id"], a["mol_name"], a["atom_id"], a["y"], a["atom_type"])
        for a in read_output_rows(tmp_path, "atoms")
    ]
    assert_rows(
        atoms,
        [
            (r.file_id, r.name, int(a[0]), float(a[3]), a[5])
            for r in valid_records
            for a in r.atoms
        ],
    )
    bonds = [
        (r.file_id, r.name, *map(int, bond[:3]), bond[3])
        for r in valid_records
        for bond in r.bonds
    ]
    assert_rows(read_output_rows(tmp_path, "bonds"), bonds)
    n_records = sum(
        f"\n{row['mol2_text']}".count("\n@<TRIPOS>MOLECULE")
        for row in tables.rows("mol2_files")
    )
    assert len(read_output_rows(tmp_path, "rejected_records")) == n_records - len(
        valid_records
    )


@pytest.mark.parametrize(
    ("policy", "expected"),
    [
        ("toggle", {"RING": 0, "THRICE": 5}),
        ("drop_all", {"RING": 0}),
        ("last", {"RING": 0, "TWICE": 2, "THRICE": 5}),
    ],
)
def test_name_deduplication_policies(spark, awkward, policy, expected):
    (file_id,) = (
        row["file_id"]
        for row in awkward.rows("mol2_files")
        if "TWICE" in row["mol2_text"]
    )
    result_df = molecules.ingest_files(spark, awkward.dir, policy=policy).where(
        f"file_id = {file_id}"
    )
    assert dict(result_df.select("mol_name", "record_no").collect()) == expected


def test_ingest_reads_directory_with_input_splits_smaller_than_a_record(
    spark, awkward, tmp_path
):
    files = sorted(awkward.rows("mol2_files"), key=lambda row: row["file_id"])
    file_id_map = {
        row["file_id"]: number
        for number, row in enumerate((row for row in files if row["mol2_text"]), 1)
    }
    for row in files:
        folder = tmp_path / "mol2_files" / row["mol_set"]
        folder.mkdir(parents=True, exist_ok=True)
        (folder / f"{file_id_map.get(row['file_id'], 9999):04d}.mol2").write_bytes(
            row["mol2_text"].encode()
        )
    baseline_rows = collect_dicts(molecules.ingest_files(spark, awkward.dir))
    expected = [row | {"file_id": file_id_map[row["file_id"]]} for row in baseline_rows]
    settings = {
        "spark.sql.files.maxPartitionBytes": "3000",
        "spark.sql.files.maxPartitionNum": "8",
    }
    with configured(spark, settings):
        assert_rows(molecules.ingest_files(spark, str(tmp_path)), expected)


def test_merge_is_order_independent_and_idempotent(spark, tables, tmp_path):
    files_df = read_table(spark, tables.dir, "mol2_files")
    for batch_filter in (
        "file_id % 3 = 2",
        "file_id % 3 != 1",
        "false",
        "file_id % 3 = 1",
        "true",
    ):
        merged_df = molecules.merge_files(files_df.where(batch_filter), str(tmp_path))
    assert_rows(merged_df.drop("atoms", "bonds"), current_molecules(tables))
    expected = [
        (*key, [a[5] for a in r.atoms], len(r.bonds))
        for key, r in get_latest_records(tables).items()
    ]
    assert_rows(
        merged_df.selectExpr("mol_set", "mol_name", "atoms.atom_type", "size(bonds)"),
        expected,
    )


def test_interrupted_load_can_be_retried(spark, tiny, tmp_path, monkeypatch):
    def fail(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(molecules.MergedTable, "add", fail)
        molecules.update_molecules(spark, tiny.dir, str(tmp_path))
    assert_rows(
        molecules.update_molecules(spark, tiny.dir, str(tmp_path)),
        current_molecules(tiny),
    )


def get_library_elements(tables) -> list[str]:
    return sorted(
        {
            e
            for r in get_latest_records(tables).values()
            if r.mol_set == "library"
            for e in r.elements
        }
    )


def test_element_counts(spark, tables, tmp_path):
    latest = get_latest_records(tables)
    elements = get_library_elements(tables)
    expected = [
        (*key, element, record.elements[element])
        for key, record in latest.items()
        for element in elements
    ]
    assert_rows(molecules.element_counts(spark, tables.dir, str(tmp_path)), expected)
    assert_rows(read_output_rows(tmp_path, "element_vocabulary"), enumerate(elements))
    wide_rows = read_output_rows(tmp_path, "element_counts")
    assert list(wide_rows[0])[2:] == [f"num_of_{element}" for element in elements]
    assert_rows(
        wide_rows,
        [
            (*key, *(record.elements[e] for e in elements))
            for key, record in latest.items()
        ],
    )


def expected_descriptors(tables) -> list[dict]:
    tpsa_by_name = {
        row["mol_name"]: row["tpsa"]
        for row in tables.rows("molecule_strings")
        if is_finite(row["tpsa"])
    }
    scores = {
        row["mol_name"]: row["score"]
        for row in tables.query(DOCKING_SCORES_SQL).to_pylist()
    }
    descriptors = []
    for (mol_set, name), record in get_latest_records(tables).items():
        n, counts, charge = len(record.atoms), record.elements, record.atoms[0][8]
        all_masses_known = set(counts) <= set(molecules.MASSES)
        descriptors.append(
            {
                "mol_set": mol_set,
                "mol_name": name,
                "num_atoms": n,
                "num_bonds": len(record.bonds),
                "num_heavy": n - counts["H"],
                "num_heteroatoms": n - counts["H"] - counts["C"],
                "heavy_share": (n - counts["H"]) / n,
                "mol_w": (
                    sum(molecules.MASSES[element] for element in counts.elements())
                    if all_masses_known
                    else None
                ),
                "num_rings": record.rings,
                "first_charge": None if "*" in charge else float(charge),
                "tpsa": tpsa_by_name.get(name),
                "score": scores.get(name),
            }
        )
    return descriptors


def test_descriptors(spark, tables):
    assert_rows(molecules.descriptors(spark, tables.dir), expected_descriptors(tables))


def expected_correlations(rows: list[dict], columns) -> list[tuple]:
    expected = []
    for a, b in combinations(sorted(columns), 2):
        complete = [row for row in rows if is_finite(row.get(a), row.get(b))]
        expected.append(
            (
                a,
                b,
                len(complete),
                correlation([row[a] for row in complete], [row[b] for row in complete]),
            )
        )
    return expected


def test_descriptor_correlations(spark, tables):
    latest = get_latest_records(tables)
    library_rows = [
        row
        | {
            f"num_of_{element}": n
            for element, n in latest["library", row["mol_name"]].elements.items()
        }
        for row in expected_descriptors(tables)
        if row["mol_set"] == "library"
    ]
    columns = ["tpsa", "mol_w", "num_rings", "first_charge", "heavy_share", "score"]
    columns += [
        f"num_of_{element}"
        for element in get_library_elements(tables)
        if element not in ("H", "I", "Br")
    ]
    assert_rows(
        molecules.descriptor_correlations(spark, tables.dir),
        expected_correlations(library_rows, columns),
    )


def fit_reference_ridge(x: np.ndarray, y: np.ndarray, alpha: float) -> np.ndarray:
    centred = x - x.mean(axis=0)
    norms = np.where(np.ptp(x, axis=0) > 0, np.linalg.norm(centred, axis=0), np.inf)
    design = np.vstack([centred / norms, np.sqrt(alpha) * np.eye(x.shape[1])])
    weights = (
        np.linalg.lstsq(design, np.r_[y - y.mean(), np.zeros(x.shape[1])])[0] / norms
    )
    return np.r_[weights, y.mean() - x.mean(axis=0) @ weights]


def test_ridge_training_and_scoring_of_new_molecules(spark, tables, tmp_path):
    descriptors = expected_descriptors(tables)
    latest = get_latest_records(tables)
    base_features = [
        "tpsa",
        "mol_w",
        "num_heteroatoms",
        "num_rings",
        "first_charge",
        "heavy_share",
    ]
    elements = [
        element
        for element in get_library_elements(tables)
        if element not in ("H", "I", "Br")
    ]

    def featurize(rows):
        counts = [
            [latest[row["mol_set"], row["mol_name"]].elements[e] for e in elements]
            for row in rows
        ]
        x = np.c_[
            np.array([[row[name] for name in base_features] for row in rows], float),
            counts,
        ]
        return np.c_[x, x**2], np.array([row["score"] for row in rows], float)

    def predict(model, x):
        return x @ model[:-1] + model[-1]

    complete = [
        row
        for row in descriptors
        if row["mol_set"] == "library" and None not in row.values()
    ]
    (x, y), (x_test, y_test) = map(featurize, split_by_md5(complete, "mol_name", 5))

    def compute_fold_mse(val_idx, alpha):
        model = fit_reference_ridge(
            np.delete(x, val_idx, axis=0), np.delete(y, val_idx), alpha
        )
        return ((predict(model, x[val_idx]) - y[val_idx]) ** 2).mean()

    folds = np.array_split(np.arange(len(x)), 5)
    cv_errors = {
        alpha: np.mean([compute_fold_mse(val_idx, alpha) for val_idx in folds])
        for alpha in molecules.ALPHAS
    }
    alpha = min(cv_errors, key=cv_errors.get)
    model = fit_reference_ridge(x, y, alpha)
    residuals = predict(model, x_test) - y_test
    metrics = (
        alpha,
        np.abs(residuals).mean(),
        (residuals**2).mean(),
        1 - (residuals**2).mean() / y_test.var(),
    )
    names = base_features + [f"num_of_{element}" for element in elements]
    terms = zip([*names, *(f"{name}_sqr" for name in names), "intercept"], model)
    expected = [
        (name, weight, name != "intercept" and abs(weight) >= 1, *metrics)
        for name, weight in terms
    ]
    assert_rows(
        molecules.train_ridge(spark, tables.dir, str(tmp_path)),
        expected,
        tolerance=1e-7,
    )
    assert_rows(
        read_output_rows(tmp_path, "ridge_coefficients"), expected, tolerance=1e-7
    )
    assert_rows(
        read_output_rows(tmp_path, "descriptor_correlations"),
        expected_correlations(complete, molecules.DESCRIPTORS),
    )
    assert_rows(
        read_output_rows(tmp_path, "ridge_cv_errors"), cv_errors.items(), tolerance=1e-5
    )

    new_rows = [row for row in descriptors if row["mol_set"] == "new"]
    predicted = [
        None if np.isnan(score) else score
        for score in predict(model, featurize(new_rows)[0])
    ]
    for model_path in (None, str(tmp_path / molecules.RIDGE_MODEL)):
        scored_df = molecules.score_new_molecules(spark, tables.dir, model=model_path)
        assert_rows(
            scored_df,
            zip([row["mol_name"] for row in new_rows], predicted),
            tolerance=1e-7,
        )
