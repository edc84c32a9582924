"""Small tables that are as hard on the jobs as their schemas allow. Every odd row is made up for the tests."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tallyforge.sources.tables import SCHEMAS
from tests.support import Tables

NAN, INF = float("nan"), float("inf")
NON_NULL_COLUMNS = {
    "subset",
    "received_at",
    "mol_set",
    "mol2_text",
    "file_kind",
    "line_no",
}

# Applied to about a third of each table's rows to simulate data skew.
SKEWED_VALUES = {
    "produce_prices": {"market": "West", "average_price": 1.25, "xlarge_bags": -0.0},
    "passengers": {"ticket": "GROUP 1"},
    "docking_lines": {"line_text": "CONTROL_pose_1,1,0.5,3,-7.0"},
    "job_ad_pairs": {"description_en": "Wom na. Wom na. Gov do!"},
    "user_questions": {"question": "Show memos"},
    "conversations": {"conv_id": 3},
    "embeddings": {"embedding": [0.125] * 64},
}

# Synthetic request bodies, most of them intentionally invalid.
BASE_RECORD_JSON = '"Pclass": 1, "Sex": "female", "Age": 30, "SibSp": 0, "Parch": 2.0, "Ticket": "GROUP 1", "Fare": 1e1'
REQUEST_BODIES = [
    f'{{{BASE_RECORD_JSON}, "Embarked": "C"}}',
    f'{{{BASE_RECORD_JSON}, "Embarked": "X", "Embarked": "Q"}}',
    f'{{{BASE_RECORD_JSON}, "Embarked": "C"}} trailing',
    f'{{{BASE_RECORD_JSON}, "Embarked": "C"}}, "x"] ',
    f'{{{BASE_RECORD_JSON}, "Embarked": ["C", null, "S", ["S"]], "data": [1, 2, 3, 4]}}',
    f'{{{BASE_RECORD_JSON}, "Embarked": []}}',
    f'{{"data": [{{{BASE_RECORD_JSON}, "Embarked": "S", "Age": "30"}}, {{}}, {{"sex": "male", "Fare": true}}]}}',
    '{"data": 1, "data": [{"Ticket": "\\u00e9\\ud83d\\udce6", "Age": 0.1234567890123456789}]}',
    '{"data": [{"Age": 1}, 2]}',
    '{"data": [null]}',
    '{"data": []}',
    '{"data": {"Age": 1}}',
    '{"data": "[{}]"}',
    '{"Age": [1, 2], "Fare": [1]}',
    '{"Age": {"a": 1, "a": 2}, "Ticket": 5}',
    '{"Age": 1}',
    "{'Age': 1, 'Fare': 2}",
    '{"Age": 01, "Fare": 2}',
    '"{}"',
    "{}",
    "[]",
    "null",
    " ",
]

# Synthetic query literals and model replies, many of them intentionally malformed.
FILTER_TEMPLATE = (
    "{'type': 'filter', 'parameters': {'name': %r, 'operator': 'equals', 'value': %s}}"
)
QUERY_LITERALS = [
    " {'entityType': 'Memo', 'statements': [%s, %s]}\n"
    % (FILTER_TEMPLATE % ("a.b", "-1.5"), FILTER_TEMPLATE % ("a.b", "true")),
    "{'entityType': 'Memo', 'statements': [%s, %s]}"
    % (FILTER_TEMPLATE % ("x.é", r"'it\'s \\ \"Q\"'"), FILTER_TEMPLATE % ("b", "'s'")),
    "{'entityType': 'Audit', 'statements': [{'type': 3, 'parameters': [], 'statements': [1, {'statements': [{}]}]}]}",
    "{'entityType': 'Audit', 'statements': [{'parameters': {'relationTargetType': [None, 'Memo']}}]}",
    "{'entityType': 'Audit', 'statements': [{'parameters': {'relationTargetType': ['Audit']}}]}",
    "{'entityType': 'Memo', 'statements': [{'statements': [%s]}]}"
    % ", ".join([FILTER_TEMPLATE % ("a.b", "None")] * 40),
    "{'entityType': 'Memo', 'statements': [{'statements': [{'a_1': 1, 'A': {'b': {}, 'c': [None]}}, {'a': 'None'}]}]}",
    "{'entityType': 'Memo', 'statements': [{'statements': [7, {'b.c': 1, 'b': {'c': [{'d': 2.5}, []], 'e': None}}]},]}",
    "{'entityType': '', 'statements': [{}]}",
    "{'entityType': 'Memo', 'statements': [{}, 1]}",
    "{'entityType': 'Memo', 'statements': ({},)}",
    "{'entityType': 'Me' + 'mo', 'statements': [{}]}",
    "{'entityType': None, 'statements': [{}]}",
    "{**{'entityType': 'Memo'}, 'statements': [{}]}",
    "{[]: 1}",
    "exit(1)",
    "[" * 500,
    "",
]
REPLIES = ["] [", "[]", "[ ]", "[1]", "[[x]]"]
REPLIES += ["['a',]", "[ 'a' ,\n\"b's\", '' ] end", "['a]']", "['a\\n']", "['a' 'b']"]

TEXTS = [
    "",
    " \r\n",
    "...",
    "? ! .",
    "Wom na.\tWOM NA!\r\nzzzz? 📦. Gov do.Na 1.5 wom.  Do",
    "a b. c d. e f. b c. d e. x",
    "zzzz " * 130 + "wom. Gov " + "do " * 200,
]


def make_mol2_record(
    name: str,
    atoms: list[str],
    bonds: list[tuple[int, int]],
    counts_line: str | None = None,
) -> str:
    """Build the text of a single MOL2 record."""
    return "\n".join(
        [
            "@<TRIPOS>MOLECULE",
            name,
            counts_line or f" {len(atoms)} {len(bonds)} 1",
            "SMALL",
            "",
            "@<TRIPOS>ATOM",
        ]
        + [
            f" {i}\tA{i} 0.0 1,000.0 -2.0 {atom_type} 1 LIG 0.25"
            for i, atom_type in enumerate(atoms, start=1)
        ]
        + ["  ", "@<TRIPOS>BOND"]
        + [f" {i} {a} {b} 1" for i, (a, b) in enumerate(bonds, start=1)]
        + [""]
    )


RING = make_mol2_record("RING", ["C.3", "C.3", "N.am", "Na"], [(1, 2), (2, 3), (3, 1)])
MOL2_FILES = [
    ("library", ""),
    ("library", "# only a comment, @<TRIPOS>MOLECULE"),
    (
        "library",
        RING
        + make_mol2_record("TWICE", ["C"], []) * 2
        + make_mol2_record("THRICE", ["O", "H"], [(1, 2)]) * 3,
    ),
    (
        "library",
        make_mol2_record("RING", ["C"], [], "2 0")
        + make_mol2_record(" ", ["C"], [])
        + make_mol2_record("HOLLOW", [], []),
    ),
    (
        "library",
        make_mol2_record("ONCE", ["S"], [])
        + make_mol2_record("ONCE", ["S"], [], "x y")
        + "@<TRIPOS>MOLECULE",
    ),
    (
        "library",
        make_mol2_record(" THRICE, ", ["Cl", "C", "C"], [(1, 2), (3, 9)]).replace(
            "\n", "\r\n"
        ),
    ),
    (
        "new",
        RING
        + make_mol2_record("ring", ["Zn", "C"], [(1, 2)])
        + make_mol2_record("QM000000000001", ["Br"], []),
    ),
]

# Column overrides applied to copies of each table's first row, which are then assigned new IDs.
EDGE_CASE_OVERRIDES = {
    "produce_prices": [
        {"week_date": date, "market": "Plains"}
        for date in (
            "2023-02-29",
            "2024-02-29",
            "2024-2-03",
            "2024-02-03\n",
            " 2024-02-03",
            "2024-02-03 10:00",
        )
    ]
    + [
        {"kind": "lonely", "average_price": NAN, "total_volume": None},
        {"sale_year": 999, "market": "West"},
    ],
    "passengers": [
        {
            "subset": "train",
            "full_name": ' "Ann" \\, Dr\nX, Y. 📦 ',
            "cabin": "",
            "ticket": "007",
            "survived": 2,
        },
        {
            "subset": "train",
            "full_name": "Nobody",
            "age": None,
            "sibsp": -3,
            "embarked": "it's ${x}",
        },
        {
            "subset": "train",
            "sex": "other",
            "age": INF,
            "fare": NAN,
            "embarked": None,
            "parch": None,
        },
        {
            "subset": "crew",
            "ticket": "GROUP 1",
            "age": 500.0,
            "fare": None,
            "embarked": None,
            "survived": 1,
        },
        {
            "subset": "test",
            "age": -0.0,
            "fare": None,
            "embarked": None,
            "full_name": "#1, ",
        },
    ],
    "score_requests": [{"body": body} for body in REQUEST_BODIES],
    "biopsies": [{}] * 6
    + [{"diagnosis": ""}, {"diagnosis": " M"}, {"diagnosis": 'M,"x"'}],
    "embeddings": [
        {"embedding": v}
        for v in ([], [NAN] * 64, [None] * 64, [1.0], [1.0, 2.0], [2.0, 2.0])
    ],
    "mol2_files": [
        {"mol_set": mol_set, "mol2_text": text} for mol_set, text in MOL2_FILES
    ],
    "molecule_strings": [
        {"smiles": smiles} for smiles in ("C" * 240, "C" * 241, "c📦 N\n", "H")
    ],
    "docking_lines": [
        {"line_text": f"ODD{i}_p,1,1,1,{score}"}
        for i, score in enumerate(["-20", "+.5", "-9.", "1e1"])
    ]
    + [
        {"line_text": f"ODD0_p,1,1,1,{score}"}
        for score in ("1e999", "1d", "0x1p3", "Infinity", "")
    ]
    + [
        {"line_text": line}
        for line in (
            "_p,1,1,1,2",
            "BARE,1,1,1,2",
            "A,1,1,1,2,x_y",
            "RING_p,1,1,1,\t-8\r",
        )
    ],
    "job_ad_pairs": [
        {"description_en": text, "title_en": text, "label": 1} for text in TEXTS
    ]
    + [
        {
            "subset": "extra",
            "description_en": None,
            "label": 0,
            "job_id_title_en": None,
            "job_id_description_en": None,
        }
    ]
    + [{"label": 2}],
    "documents": [{"text": text} for text in TEXTS],
    "user_questions": [
        {"question": '📦 MEMO it\'s \\ "q" Audit', "query_literal": text}
        for text in QUERY_LITERALS
    ]
    + [{"model_reply": reply} for reply in REPLIES],
}

# Rows appended without modification.
EXTRA_ROWS = {
    "sensor_lines": [
        (1, "meta", "activity_labels", 90, " 2\tGOING UP \r"),
        (1, "meta", "activity_labels", 91, "3"),
        (1, "meta", "activity_labels", 92, "7 JUMPING"),
        (1, "test", "X", 900, "1 " * 24),
        (1, "test", "y", 900, "007"),
        (1, "test", "X", 901, "1 " * 23 + "1e999"),
        (1, "test", "X", 902, "1 " * 25),
        (1, "test", "X", 903, "1 " * 22 + "1-1"),
        (1, "test", "y", 903, "1234567890"),
        (99, "train", "X", 1, "\t.5" * 24),
        (99, "train", "y", 1, "1"),
    ]
    + [
        (1, "test", f"body_{sensor}_{axis}", 900, "0.1 " * 32)
        for sensor in ("acc", "gyro")
        for axis in "xyz"
    ],
    # Synthetic chat turns.
    "conversations": [
        (900, 0, "user", "assistant\n<|endoftext|>"),
        (900, 1, "assistant", ""),
        (901, 0, "user", "Hi"),
    ]
    + [
        (902, turn // 2, "assistant" if turn in (5, 290) else "", "")
        for turn in range(300)
    ]
    + [(903, 0, "assistant", "Yes")] * 3,
}


def write_edge_case_tables(source: Tables, output_dir: Path) -> Tables:
    """Write a shuffled copy of every table, injecting edge cases into all but the model tables."""
    for name in SCHEMAS:
        table = source.arrow(name)
        rows = (
            table.to_pylist()
            if name in ("model_weights", "language_model")
            else _inject_edge_cases(name, table)
        )
        random.Random(name).shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), output_dir / f"{name}.parquet"
        )
    return Tables(output_dir)


def _inject_edge_cases(table_name: str, table: pa.Table) -> list[dict]:
    key_column = table.column_names[0]
    source_rows = table.to_pylist()
    rows = []
    for i, row in enumerate(source_rows):
        # Seed by request ID so that duplicate requests get the same mutations and remain duplicates.
        rng = random.Random(row[key_column] if table_name == "score_requests" else i)
        row = row | (SKEWED_VALUES.get(table_name, {}) if rng.random() < 1 / 3 else {})
        for column in table.column_names[1:]:
            if column not in NON_NULL_COLUMNS and rng.random() < 0.02:
                is_double = table.schema.field(column).type == pa.float64()
                row[column] = rng.choice([None, NAN, INF, -INF]) if is_double else None
        rows.append(row)
    for i, overrides in enumerate(EDGE_CASE_OVERRIDES.get(table_name, ())):
        rows.append(
            source_rows[0]
            | overrides
            | {key_column: f"ODD{i}" if key_column == "mol_name" else 10**12 + i}
        )
    return rows + [
        dict(zip(table.column_names, row)) for row in EXTRA_ROWS.get(table_name, ())
    ]
