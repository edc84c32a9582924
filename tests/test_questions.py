import json
import re
from collections import Counter

import pytest

from tallyforge.plans import questions
from tallyforge.runtime import create_local_df
from tallyforge.sources import python_literals, readings
from tests.by_hand import questions as by_hand
from tests.support import assert_rows, collect_dicts, report, read_output_rows


def test_statements_are_flattened_and_invalid_rows_quarantined(spark, tables, tmp_path):
    expected = [statement[:-1] for statement in by_hand.statements(tables)]
    assert_rows(questions.statements(spark, tables.dir, str(tmp_path)), expected)
    distinct_pairs = {
        (row["question"], row["query_literal"]) for row in tables.rows("user_questions")
    }
    assert len(read_output_rows(tmp_path, "unsound_questions")) == len(
        distinct_pairs
    ) - len(by_hand.readings(tables))
    assert all(
        len(row["relation_targets"]) > 1 for row in report(tmp_path, "several_targets")
    )


def test_literals_are_never_executed(spark, tmp_path):
    # Synthetic malicious literal: executing it would create a file.
    payload = f"open({str(tmp_path / 'ran')!r}, 'w')"
    df = spark.createDataFrame(
        [(1, "q", payload)], "question_id bigint, question string, query_literal string"
    )
    assert questions.parse_questions(df).first().defect == "not a literal"
    assert not (tmp_path / "ran").exists()


def test_nested_statements(spark, tables, tmp_path):
    def get_children(statement):
        nested = statement.get("statements")
        return (
            [(i, c) for i, c in enumerate(nested) if isinstance(c, dict)]
            if isinstance(nested, list)
            else []
        )

    queue = [
        (key, str(i), root)
        for key, _, query in by_hand.readings(tables)
        for i, root in get_children(query)
    ]
    expected = []
    for key, path, parent in queue:
        for i, child in get_children(parent):
            queue.append((key, f"{path}.{i}", child))
            fields = (
                by_hand.string(parent.get("type")),
                *by_hand.get_statement_fields(child),
                len(get_children(child)),
            )
            expected.append((key, f"{path}.{i}", path.count(".") + 1, *fields))
    assert_rows(questions.nested_statements(spark, tables.dir, str(tmp_path)), expected)
    wide_rows = read_output_rows(tmp_path, "child_statements")
    n_operators = sum(
        value is not None
        for row in wide_rows
        for name, value in row.items()
        if name.startswith("operator")
    )
    assert "operator_1" in wide_rows[0] and n_operators == sum(
        row[2] == 1 and row[6] is not None for row in expected
    )
    type_flags = [
        (by_hand.string(statement.get("type")), bool(get_children(statement)))
        for *_, statement in queue
    ]
    leaf_counts = {
        kind: Counter(type_flags)[kind, False]
        for kind, has_children in set(type_flags)
        if has_children
    }
    assert_rows(report(tmp_path, "childless_statements"), leaf_counts.items())


def test_common_literals_are_parsed_in_jvm_and_match_python_parser(
    spark, tables, monkeypatch
):
    texts = list({row["query_literal"] for row in tables.rows("user_questions")})
    df = create_local_df(spark, enumerate(texts), "id int, text string")
    jvm_parsable = [
        row.text
        for row in df.where(
            f"{python_literals.as_variant('text')} IS NOT NULL"
        ).collect()
    ]
    assert len(jvm_parsable) > 0.75 * len(texts)
    assert all(
        any(re.search(f": {pattern}", text) for text in jvm_parsable)
        for pattern in ("None", "(True|False)")
    )
    parsers = readings.with_readings, readings.with_families
    hybrid_results = [collect_dicts(parse(df, "text", ["id"])) for parse in parsers]
    monkeypatch.setattr(
        python_literals, "as_variant", lambda text: "cast(NULL AS variant)"
    )
    python_results = [collect_dicts(parse(df, "text", ["id"])) for parse in parsers]
    for family in (
        family
        for row in hybrid_results[1] + python_results[1]
        for family in row["families"]
    ):
        family["cells"].sort(key=lambda cell: cell["name"])
        for cell in family["cells"]:
            cell["json"] = cell["json"] and json.dumps(
                json.loads(cell["json"], parse_int=float), sort_keys=True
            )
    for actual, expected in zip(hybrid_results, python_results):
        assert_rows(actual, expected)


@pytest.mark.parametrize("depth", [4, 5, 1500])
def test_query_is_parsed_at_any_nesting_depth(spark, depth):
    text = (
        "{'entityType': 'Memo', "
        + "'statements': [{" * depth
        + "'type': 'last'"
        + "}]" * depth
        + "}"
    )
    (row,) = collect_dicts(
        readings.with_readings(
            create_local_df(spark, [[text]], "text string"), "text", []
        )
    )
    assert [len(statement["path"]) for statement in row["statements"]] == list(
        range(1, depth + 1)
    )
    assert row["statements"][-1]["statement_type"] == "last"


def test_child_statements(spark, tables, tmp_path):
    def flatten(value, path):
        if isinstance(value, dict):
            return [
                cell
                for key, item in value.items()
                for cell in flatten(item, [*path, key])
            ]
        return [] if value is None else [(".".join(path), value)]

    expected = {}
    for question_id, _, query in by_hand.readings(tables):
        for position, parent in enumerate(query["statements"]):
            nested = (
                parent["statements"]
                if isinstance(parent.get("statements"), list)
                else []
            )
            if children := {
                i: child for i, child in enumerate(nested) if isinstance(child, dict)
            }:
                cells = {
                    name + f"_{i}" * (i > 0): v
                    for i, child in children.items()
                    for name, v in flatten(child, [])
                }
                expected[question_id, position] = (
                    by_hand.string(parent.get("type")),
                    len(children),
                    sorted(cells.items()),
                )
    actual = {}
    for row in collect_dicts(
        questions.child_statements(spark, tables.dir, str(tmp_path))
    ):
        (
            question_id,
            position,
            parent_type,
            n_children,
            cell_names,
            texts,
            json_texts,
        ) = row.values()
        values = [
            json.loads(json_text) if text is None else text
            for text, json_text in zip(texts, json_texts)
        ]
        actual[question_id, position] = (
            parent_type,
            n_children,
            list(zip(cell_names, values)),
        )
    assert actual == expected
    column_names = {name for *_, cells in expected.values() for name, _ in cells}
    wide_rows = read_output_rows(tmp_path, "wide_statements")
    assert len(wide_rows[0]) == 2 + len(column_names)
    assert sorted(
        sum(v is not None for v in row.values()) - 2 for row in wide_rows
    ) == sorted(len(cells) for *_, cells in expected.values())
    counts = [
        (word, sum(word in name.lower() for name in column_names))
        for word in ("entity", "relation")
    ]
    assert_rows(report(tmp_path, "wide_columns"), counts)


def test_statement_with_thousands_of_children_yields_one_row_with_all_columns(
    spark, tiny, tmp_path
):
    children = [
        {"type": "filter", "parameters": {"name": "a.b", "operator": "is", "value": i}}
        for i in range(3000)
    ]
    large_question = {"question_id": -1, "question": "q"}
    large_question["query_literal"] = repr(
        {"entityType": "Memo", "statements": [{"statements": children}]}
    )
    tables = tiny.changed(
        tmp_path / "input", "user_questions", lambda rows: [*rows, large_question]
    )
    (row,) = collect_dicts(
        questions.child_statements(spark, tables.dir, str(tmp_path)).where(
            "question_id = -1"
        )
    )
    assert (row["n_children"], len(row["cell_names"])) == (3000, 12_000)
    parts = [
        read_output_rows(tmp_path, folder.name)
        for folder in tmp_path.glob("wide_statements*")
    ]
    cells = [
        cell
        for part in parts
        for wide in part
        if wide["question_id"] == -1
        for cell in list(wide.items())[2:]
    ]
    values = (
        text or json_text
        for text, json_text in zip(row["cell_texts"], row["cell_json"])
    )
    assert sorted(cell for cell in cells if cell[1]) == list(
        zip(row["cell_names"], values)
    )


def test_catalog_audit(spark, tables):
    statements = by_hand.statements(tables)
    catalog_entities = {row["entity_name"] for row in tables.rows("field_catalog")}
    expected = []
    for entity in (
        catalog_entities
        | {s.entity for s in statements}
        | {s.target for s in statements}
    ) - {None}:
        n_questions = len({s.question_id for s in statements if s.entity == entity})
        targets = sorted({s.target for s in statements if s.entity == entity} - {None})
        sources = sorted({s.entity for s in statements if s.target == entity})
        expected.append(
            (
                entity,
                entity in catalog_entities,
                n_questions,
                entity in catalog_entities and not n_questions,
                targets,
                sources,
            )
        )
    assert_rows(questions.catalog_audit(spark, tables.dir), expected)


def test_entity_conflicts(spark, tables):
    expected = []
    for question, group in by_hand.group_by(
        by_hand.statements(tables), lambda s: s.question
    ).items():
        entities = sorted({s.entity for s in group})
        ids = {s.question_id for s in group}
        expected += [(question, entities, len(ids), min(ids))] * (len(entities) > 1)
    assert expected
    assert_rows(questions.entity_conflicts(spark, tables.dir), expected)


def test_labels(spark, tables):
    assert_rows(questions.labels(spark, tables.dir), by_hand.labels(tables))


def test_mention_rates(spark, tables, tmp_path):
    expected = by_hand.compute_mention_rates(tables)
    assert_rows(questions.mention_rates(spark, tables.dir, str(tmp_path)), expected)
    total_hits = sum(row["n_hits"] for row in read_output_rows(tmp_path, "value_rates"))
    assert total_hits == sum(
        n_mentioned for kind, _, _, n_mentioned, *_ in expected if kind == "operator"
    )


def test_spans(spark, tables):
    assert_rows(questions.spans(spark, tables.dir), by_hand.spans(tables))


@pytest.mark.usefixtures("cluster_like")
def test_spans_when_distributed(spark, awkward):
    assert_rows(questions.spans(spark, awkward.dir), by_hand.spans(awkward))
