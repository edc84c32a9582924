"""MOL2 file ingestion, molecular descriptors and a ridge regression model of the docking score."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from tallyforge.functions.arrays import value_counts, vector
from tallyforge.functions.literals import literal, quote, recode, unique_names
from tallyforge.functions.numeric import finite, zero_if_close
from tallyforge.models.least_squares import (
    LinearRegressionStage,
    fit_ridge,
    ridge_cv_errors,
)
from tallyforge.models.moments import Moments, grouped_moments
from tallyforge.operators.correlation import pearson_matrix
from tallyforge.operators.encoding import (
    distinct_levels,
    with_expressions,
    with_squares,
)
from tallyforge.operators.graphs import with_component_count
from tallyforge.operators.metrics import regression_errors
from tallyforge.operators.relational import keep_latest
from tallyforge.operators.sampling import holdout_with_folds
from tallyforge.runtime import concurrently, create_local_df, materialize, sql
from tallyforge.sources import docking, files, mol2
from tallyforge.sources.merged_table import MergedTable
from tallyforge.sources.outputs import Outputs
from tallyforge.sources.tables import read_table

LIBRARY = "mol_set = 'library'"
NEW = "mol_set = 'new'"
RECORD_COLUMNS = ("mol_set", "mol_name", "file_id", "record_no", "n_atoms", "n_bonds")
DESCRIPTORS = (
    "num_atoms",
    "num_bonds",
    "num_heavy",
    "num_heteroatoms",
    "heavy_share",
    "mol_w",
    "num_rings",
    "first_charge",
    "tpsa",
    "score",
)

# The mass of each element's most abundant isotope, in daltons.
MASSES = {
    "H": 1.007825,
    "C": 12.0,
    "N": 14.003074,
    "O": 15.994915,
    "F": 18.998403,
    "P": 30.973762,
    "S": 31.972071,
    "Cl": 34.968853,
    "Br": 78.918338,
    "I": 126.904473,
}

# The ridge features are these descriptors, the element counts and the square of each.
RIDGE_DESCRIPTORS = (
    "tpsa",
    "mol_w",
    "num_heteroatoms",
    "num_rings",
    "first_charge",
    "heavy_share",
)
CORRELATED_DESCRIPTORS = (
    "tpsa",
    "mol_w",
    "num_rings",
    "first_charge",
    "heavy_share",
    "score",
)
UNCOUNTED_ELEMENTS = ("H", "I", "Br")
# Candidate regularisation strengths for cross-validation.
ALPHAS = (1e-8, 1e-7, 1e-6, 1e-5, 1e-4, 1e-3, 1e-2, 1e-1, 1.0, 5.0, 10.0, 20.0)
FOLDS, TEST_SHARE = 5, Fraction(1, 5)
INFLUENCE_THRESHOLD = 1.0
RIDGE_MODEL = "ridge_model"


def latest_molecules(molecules: DataFrame) -> DataFrame:
    """Deduplicate by set and name, keeping the row from the latest file and summing `n_files`."""
    return keep_latest(molecules, ["mol_set", "mol_name"], "file_id", "n_files")


def filter_valid_records(records: DataFrame, *extra_exprs: str) -> DataFrame:
    """Drop malformed records and those flagged as in-file duplicates. Include `extra_exprs` in the output."""
    flagged = mol2.flag_duplicates(
        records.selectExpr(*RECORD_COLUMNS, "1L AS n_files", "defect", *extra_exprs)
    )
    return flagged.where("defect IS NULL").drop("defect")


def ingest_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    policy: str = "toggle",
) -> DataFrame:
    """Load MOL2 files into molecule, atom and bond tables, quarantining malformed records and flagged duplicates."""
    records = materialize(
        mol2.flag_duplicates(
            mol2.parse_records(read_table(spark, data_dir, "mol2_files")), policy
        )
    )
    valid_records = records.where("defect IS NULL")
    with Outputs(spark, output) as out:
        out.write(
            "atoms",
            valid_records.selectExpr(
                "file_id", "mol_name", f"inline({mol2.ATOMS_EXPR})"
            ),
        )
        out.write(
            "bonds",
            valid_records.selectExpr(
                "file_id", "mol_name", f"inline({mol2.BONDS_EXPR})"
            ),
        )
        out.write("rejected_records", records.where("defect IS NOT NULL"))
        return out.store(
            "molecules", valid_records.drop("atom_lines", "bond_lines", "defect")
        )


def merge_files(incoming: DataFrame, output: str | None = None) -> DataFrame:
    """Upsert molecules from incoming files and return the merged table, including atoms and bonds.

    A manifest of loaded files is stored next to the table, so a redelivered file is not parsed or counted twice.
    A batch's manifest only takes effect once its molecules are committed, so an interrupted load is safe to retry.
    """
    spark = incoming.sparkSession
    with Outputs(spark, output) as out:
        table = MergedTable(spark, out.path("current_molecules"), latest_molecules)
        batch_id = table.last_batch() + 1
        manifests = [
            out.path(f"loaded_files/{previous_id}") for previous_id in range(batch_id)
        ]
        new_files = incoming.join(
            files.read_parquet_dirs(spark, manifests, "file_id bigint"),
            "file_id",
            "left_anti",
        )
        out.store(f"loaded_files/{batch_id}", new_files.select("file_id").distinct())
        structure_exprs = (f"{mol2.ATOMS_EXPR} AS atoms", f"{mol2.BONDS_EXPR} AS bonds")
        molecules = filter_valid_records(
            mol2.parse_records(new_files, source=incoming), *structure_exprs
        )
        table.add(batch_id, molecules)
        return table.read(molecules.schema)


def update_molecules(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the stored molecule table with files that have not been loaded yet."""
    return merge_files(read_table(spark, data_dir, "mol2_files"), output).drop(
        "atoms", "bonds"
    )


def _element_vocabulary(molecules: DataFrame) -> list[str]:
    return distinct_levels(
        molecules.where(LIBRARY), "explode(map_keys(element_counts))"
    )


def _count_features(elements: Sequence[str]) -> dict[str, str]:
    return {
        f"num_of_{element}": f"coalesce(element_counts[{literal(element)}], 0)"
        for element in elements
    }


def element_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count each molecule's atoms per element, for the elements that occur in the library."""
    records = mol2.with_atom_summary(
        mol2.parse_records(read_table(spark, data_dir, "mol2_files"))
    )
    molecules = materialize(
        latest_molecules(
            filter_valid_records(
                records, f"{value_counts('elements')} AS element_counts"
            )
        )
    )
    vocabulary = _element_vocabulary(molecules)
    count_exprs = _count_features(vocabulary)
    count_columns = [
        f"{expr} AS {quote(name)}"
        for name, expr in zip(unique_names(count_exprs), count_exprs.values())
    ]
    with Outputs(spark, output) as out:
        out.write(
            "element_vocabulary",
            create_local_df(
                spark, enumerate(vocabulary), "position int, element string"
            ),
        )
        out.write(
            "element_counts",
            molecules.selectExpr("mol_set", "mol_name", *count_columns),
        )
    return sql(
        f"""
        SELECT mol_set, mol_name, element, coalesce(element_counts[element], 0) AS n_atoms
        FROM molecules LATERAL VIEW explode(cast({literal(vocabulary)} AS array<string>)) AS element
        """,
        molecules=molecules,
    )


def _compute_descriptors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute descriptors and element counts. Records are reduced to these values first to keep shuffles small."""
    records = mol2.with_atom_summary(
        mol2.parse_records(read_table(spark, data_dir, "mol2_files"))
    )
    summarised = records.selectExpr(
        "*",
        f"{mol2.BONDS_EXPR} AS bonds",
        f"{value_counts('elements')} AS element_counts",
        f"aggregate(elements, 0D, (mass, element) -> mass + {recode('element', MASSES)}) AS mol_w",
    )
    extra_cols = ["element_counts", "mol_w", "first_charge"]
    keep_cols = [*RECORD_COLUMNS, "defect", *extra_cols]
    with_components = with_component_count(
        summarised, "atom_ids", "bonds.from_atom", "bonds.to_atom", keep_cols
    )
    return sql(
        f"""
        SELECT mol_set, mol_name, n_atoms AS num_atoms, n_bonds AS num_bonds,
               n_atoms - coalesce(element_counts['H'], 0) AS num_heavy,
               num_heavy - coalesce(element_counts['C'], 0) AS num_heteroatoms,
               num_heavy / n_atoms AS heavy_share, mol_w, n_bonds - n_atoms + n_components AS num_rings,
               first_charge, {finite("tpsa")} AS tpsa, score, element_counts
        FROM molecules LEFT JOIN strings USING (mol_name) LEFT JOIN scores USING (mol_name)
        """,
        molecules=latest_molecules(
            filter_valid_records(with_components, *extra_cols, "n_components")
        ),
        strings=read_table(spark, data_dir, "molecule_strings"),
        scores=docking_scores(spark, data_dir),
    )


def docking_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each molecule's latest docking score, reading the full docking summary in one batch."""
    return docking.latest_scores(
        docking.parse_scores(read_table(spark, data_dir, "docking_lines"))
    )


def descriptors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each molecule's size, mass, ring count, charge, polar surface area and docking score."""
    return _compute_descriptors(spark, data_dir).drop("element_counts")


def descriptor_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Pearson correlations of the library's descriptors, element counts and docking score.

    Uses pairwise-complete observations. The count of an element absent from a molecule is null rather than zero.
    """
    library = materialize(_compute_descriptors(spark, data_dir).where(LIBRARY))
    elements = [
        element
        for element in _element_vocabulary(library)
        if element not in UNCOUNTED_ELEMENTS
    ]
    columns = {name: name for name in CORRELATED_DESCRIPTORS}
    columns |= {
        f"num_of_{element}": f"element_counts[{literal(element)}]"
        for element in elements
    }
    return with_expressions(
        pearson_matrix(library, columns), {"pearson": zero_if_close("pearson", 1e-9)}
    )


def _fit_ridge(molecules: DataFrame, out: Outputs) -> DataFrame:
    """Cross-validate alpha, refit, save the model and return its coefficients. All 61 fits share a single scan."""
    spark = molecules.sparkSession
    schema = (
        "feature string, estimate double, influential boolean, alpha double, test_mae double, test_mse double, "
        "test_r2 double"
    )
    vocabulary, dataset = concurrently(
        spark,
        lambda: _element_vocabulary(molecules),
        lambda: holdout_with_folds(
            molecules.where(LIBRARY).dropna(), "mol_name", TEST_SHARE, FOLDS
        ),
    )
    count_exprs = _count_features(
        [element for element in vocabulary if element not in UNCOUNTED_ELEMENTS]
    )
    features = with_squares({name: name for name in RIDGE_DESCRIPTORS} | count_exprs)
    train = dataset.where("fold IS NOT NULL")
    fold_moments = list(
        grouped_moments(train, vector([*features.values(), "score"]), ["fold"]).values()
    )
    if not fold_moments:
        return create_local_df(spark, [], schema)

    cv_errors = ridge_cv_errors(fold_moments, ALPHAS)
    alpha = min(cv_errors, key=cv_errors.get, default=ALPHAS[0])
    model = fit_ridge(Moments.merge(fold_moments), alpha)
    stage = LinearRegressionStage.of(features, model, "predicted_score")
    out.save(RIDGE_MODEL, stage)
    out.write(
        "ridge_cv_errors",
        create_local_df(spark, cv_errors.items(), "alpha double, mse double"),
    )
    out.write("descriptor_correlations", pearson_matrix(dataset, DESCRIPTORS))

    test = stage.transform(dataset.where("fold IS NULL"))
    _, *test_metrics = regression_errors(test, "score", "predicted_score").first()
    ranked = sorted(
        zip(features, model.weights.tolist()), key=lambda term: -abs(term[1])
    )
    terms = [
        (name, weight, abs(weight) >= INFLUENCE_THRESHOLD) for name, weight in ranked
    ]
    terms.append(("intercept", model.intercept, False))
    coefficients = create_local_df(
        spark, [(*term, alpha, *test_metrics) for term in terms], schema
    )
    out.write("ridge_coefficients", coefficients)
    return coefficients


def train_ridge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a cross-validated ridge model from MOL2 files and docking scores, and return its ranked coefficients."""
    with Outputs(spark, output) as out:
        return _fit_ridge(materialize(_compute_descriptors(spark, data_dir)), out)


def score_new_molecules(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Score the 'new' molecule set with the ridge model saved at `model`, training one if no path is given."""
    molecules = _compute_descriptors(spark, data_dir)
    with Outputs(spark, output) as out:
        if model is None:
            molecules = materialize(molecules)
            model = (
                None if _fit_ridge(molecules, out).isEmpty() else out.path(RIDGE_MODEL)
            )
            out.wait()
        new_molecules = molecules.where(NEW).selectExpr(
            "*", "double(NULL) AS predicted_score"
        )
        scored = (
            LinearRegressionStage.load(model).transform(new_molecules)
            if model
            else new_molecules
        )
        return out.store(
            "new_molecule_scores", scored.select("mol_name", "predicted_score")
        )


JOBS = (
    ingest_files,
    update_molecules,
    element_counts,
    docking_scores,
    descriptors,
    descriptor_correlations,
    train_ridge,
    score_new_molecules,
)
