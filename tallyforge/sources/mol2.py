"""Parse MOL2 molecule files with built-in Spark functions."""

from pyspark.sql import DataFrame

from tallyforge.functions.literals import literal
from tallyforge.functions.numeric import parse_decimal, parse_id
from tallyforge.functions.text import LINE_FEED, fields, strip
from tallyforge.runtime import spread, sql

SECTION_DELIMITER = "\n@<TRIPOS>"
RECORD_DELIMITER = f"{SECTION_DELIMITER}MOLECULE"
NON_BLANK_LINE_PATTERN = r"\n[ \t\r]*+([^\n]+)"

# Predicates over `copies` and `is_last` that select which record to keep when a file has duplicate molecule names.
DEDUP_POLICIES = {
    "toggle": "is_last AND copies % 2 = 1",
    "drop_all": "copies = 1",
    "last": "is_last",
}

_ELEMENT_EXPR = "substring_index(get(f, 5), '.', 1)"

# SQL expressions over a record's `atom_lines` and `bond_lines`.
ATOM_FIELDS_EXPR = f"transform(atom_lines, line -> {fields('line')})"
ATOMS_EXPR = f"""transform({ATOM_FIELDS_EXPR}, f -> struct(
    try_cast(f[0] AS int) AS atom_id, get(f, 1) AS atom_name,
    try_cast(get(f, 2) AS double) AS x, try_cast(get(f, 3) AS double) AS y, try_cast(get(f, 4) AS double) AS z,
    get(f, 5) AS atom_type, {_ELEMENT_EXPR} AS element,
    try_cast(get(f, 6) AS int) AS residue_id, get(f, 7) AS residue, try_cast(get(f, 8) AS double) AS charge))"""
BONDS_EXPR = f"""transform(transform(bond_lines, line -> {fields("line")}), f -> struct(
    try_cast(f[0] AS int) AS bond_id, try_cast(get(f, 1) AS int) AS from_atom,
    try_cast(get(f, 2) AS int) AS to_atom, get(f, 3) AS bond_order))"""


def parse_records(files_df: DataFrame, source: DataFrame | None = None) -> DataFrame:
    """Split (file_id, mol_set, mol2_text) rows into molecule records with their name, counts and section lines.

    `defect` holds the validation error, or null for a valid record. If `files_df` is the result of a join, pass
    the underlying scan as `source`. A file may span multiple rows, each with its own `first_record_no`.
    """
    text_expr = f"concat({LINE_FEED}, replace(mol2_text, ',', ''))"
    offset_expr = (
        "first_record_no"
        if "first_record_no" in files_df.columns
        else "0 AS first_record_no"
    )
    chunks_df = files_df.selectExpr(
        "file_id",
        "mol_set",
        offset_expr,
        f"posexplode(split({text_expr}, {literal(RECORD_DELIMITER)})) AS (piece, record)",
    )
    return sql(
        f"""
        WITH parsed AS (
            SELECT file_id, mol_set, first_record_no + piece - 1 AS record_no,
                   {fields(_extract_line("record", 3))} AS declared, {_extract_line("record", 2)} AS mol_name,
                   {_extract_section_lines("ATOM")} AS atom_lines, {_extract_section_lines("BOND")} AS bond_lines
            FROM (SELECT *, split(record, {literal(SECTION_DELIMITER)}) AS sections FROM pieces)
        )
        SELECT file_id, mol_name, mol_set, record_no, size(atom_lines) AS n_atoms, size(bond_lines) AS n_bonds,
               atom_lines, bond_lines,
               CASE WHEN mol_name = '' THEN 'no name'
                    WHEN n_atoms = 0 THEN 'no atoms'
                    WHEN n_atoms IS DISTINCT FROM {parse_id("get(declared, 0)")} THEN 'atoms not as declared'
                    WHEN n_bonds IS DISTINCT FROM {parse_id("get(declared, 1)")} THEN 'bonds not as declared'
               END AS defect
        FROM parsed
        """,
        pieces=spread(chunks_df.where("piece > 0"), source),
    )


def with_atom_summary(records_df: DataFrame) -> DataFrame:
    """Add each record's `atom_ids`, `elements` and `first_charge`, without parsing the other atom fields."""
    return records_df.selectExpr("*", f"{ATOM_FIELDS_EXPR} AS _fields").selectExpr(
        "* EXCEPT (_fields)",
        "transform(_fields, f -> try_cast(f[0] AS int)) AS atom_ids",
        f"transform(_fields, f -> {_ELEMENT_EXPR}) AS elements",
        f"{parse_decimal('get(get(_fields, 0), 8)')} AS first_charge",
    )


def flag_duplicates(records_df: DataFrame, policy: str = "toggle") -> DataFrame:
    """Set `defect` to 'repeated name' on valid records that `policy` rejects as duplicates within their file.

    With 'toggle', duplicates cancel out in pairs: an even count keeps no record and an odd count keeps the last.
    This shuffles every input column, so select only the required columns first.
    """
    return sql(
        f"""
        WITH counted AS (
            SELECT *, count(*) OVER namesakes AS copies, record_no = max(record_no) OVER namesakes AS is_last
            FROM records WINDOW namesakes AS (PARTITION BY file_id, mol_name, defect)
        )
        SELECT * EXCEPT (copies, is_last, defect),
               coalesce(defect, if({DEDUP_POLICIES[policy]}, NULL, 'repeated name')) AS defect
        FROM counted
        """,
        records=records_df,
    )


def _extract_line(text: str, line_no: int) -> str:
    """Build a SQL expression for line `line_no` (one-based) of `text`, with whitespace trimmed."""
    return strip(
        f"split_part(substring_index({text}, {LINE_FEED}, {line_no}), {LINE_FEED}, {line_no})"
    )


def _extract_section_lines(section_name: str) -> str:
    """Build a SQL expression for the non-blank lines of all sections named `section_name`."""
    sections_expr = (
        f"filter(sections, section -> {_extract_line('section', 1)} = '{section_name}')"
    )
    return f"flatten(transform({sections_expr}, section -> regexp_extract_all(section, {literal(NON_BLANK_LINE_PATTERN)}, 1)))"
