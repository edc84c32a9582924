"""Tests for user-defined row expansions and aggregates, and the jobs built on them."""

import json
import math
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from tallyforge.operators import custom
from tallyforge.operators.custom import Aggregate, aggregate_groups, expand_rows
from tallyforge.plans import statement_fields
from tests.by_hand import questions as by_hand
from tests.support import assert_rows, configured, collect_dicts

TYPE_NAMES = {
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
    list: "list",
    dict: "dict",
    type(None): None,
}


def make_exact_sum() -> Aggregate:
    class ExactSum(Aggregate):
        """Sum reciprocals as an exact fraction and track the maximum row count of any partial aggregate."""

        def start(self):
            return Fraction(0), 0

        def add(self, state, value):
            return state[0] + Fraction(1, value), state[1] + 1

        def merge(self, left, right):
            return left[0] + right[0], max(left[1], right[1])

        def finish(self, state):
            return str(state[0]), state[1]

    return ExactSum()


def test_expand_rows_emits_zero_or_many_rows_per_input(spark):
    def generate_divisors(n, label):
        yield from (
            (d, [label] * 2) for d in range(1, (n or 0) + 1) if n % d == 0 or n > 100
        )

    df = spark.sql(
        "VALUES (1, 6, 'a'), (2, NULL, 'b'), (NULL, 10000, NULL) AS t(`a.b`, n, label)"
    )
    expanded_df = expand_rows(
        df,
        generate_divisors,
        ["n", "upper(label)"],
        "n int, labels array<string>",
        keep=["a.b"],
    )
    assert expanded_df.columns == ["a.b", "n", "labels"]
    assert_rows(
        expanded_df,
        [
            *((1, d, ["A", "A"]) for d in (1, 2, 3, 6)),
            *((None, d, [None] * 2) for d in range(1, 10001)),
        ],
    )
    assert "Exchange" not in expanded_df._jdf.queryExecution().executedPlan().toString()
    assert expand_rows(
        df.where("n < 0"),
        generate_divisors,
        ["n", "label"],
        "n int, labels array<string>",
    ).isEmpty()


def test_skewed_group_is_partially_aggregated_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(custom, "FAN_IN", 3)
    monkeypatch.setattr(custom, "OPEN_GROUPS", 4)
    columns = "if(id % 3 = 0, NULL, id % 7) AS part", "id % 11 + 1 AS state"
    df = spark.range(3000, numPartitions=10).selectExpr(*columns)
    expected = Counter()
    for key, value in df.collect():
        expected[key] += Fraction(1, value)
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "200"}):
        actual = collect_dicts(
            aggregate_groups(
                df, ["part"], make_exact_sum(), ["state"], "`group` string, most int"
            )
        )
    assert {row["part"]: row["group"] for row in actual} == {
        key: str(total) for key, total in expected.items()
    }
    assert len(actual) == 8 and max(row["most"] for row in actual) <= 100


def test_aggregate_handles_edge_case_keys_no_keys_and_empty_input(spark):
    df = spark.range(4, numPartitions=2).selectExpr(
        "double('nan') AS x", "array(id % 2) AS tags"
    )
    actual = collect_dicts(
        aggregate_groups(
            df, ["x", "tags"], make_exact_sum(), ["3"], "total string, most int"
        )
    )
    assert sorted(
        (math.isnan(row["x"]), *row["tags"], row["total"]) for row in actual
    ) == [(1, 0, "2/3"), (1, 1, "2/3")]
    assert_rows(
        aggregate_groups(df, [], make_exact_sum(), ["3"], "total string, most int"),
        [("4/3", 2)],
    )
    assert aggregate_groups(
        df.limit(0), ["x"], make_exact_sum(), ["3"], "total string, most int"
    ).isEmpty()


@pytest.fixture(scope="module")
def asked(tables, tmp_path_factory):
    """Add a synthetic question with colliding field names, edge-case lists and untyped statements."""
    edge_case_statements = [
        {
            "a": {"b": 1},
            "a.b": "later",
            "one": [None],
            "none": [],
            "deep": [[1, 2]],
            "two": [1],
            "gone": {},
        },
        {
            "a.b": "",
            "one": [],
            "none": [],
            "deep": [{"k": 1.5}],
            "two": ["x", "y"],
            "gone": "😀",
        },
    ]
    extra_row = {
        "question_id": -1,
        "question": "",
        "query_literal": repr(
            {"entityType": "Odd", "statements": edge_case_statements}
        ),
    }
    return tables.changed(
        tmp_path_factory.mktemp("asked"),
        "user_questions",
        lambda rows: [*rows, extra_row],
    )


def flatten_statement_groups(tables) -> dict[tuple, dict[tuple, dict]]:
    def flatten(value, path):
        if isinstance(value, dict):
            return [
                field
                for key, child in value.items()
                for field in flatten(child, [*path, str(key)])
            ]
        return [] if value is None else [(".".join(path), value)]

    groups = defaultdict(dict)
    for key, _, parsed_query in by_hand.readings(tables):
        for index, statement in enumerate(parsed_query["statements"]):
            groups[parsed_query["entityType"], by_hand.string(statement.get("type"))][
                key, index
            ] = dict(flatten(statement, []))
    return groups


def test_field_shapes(spark, asked):
    expected = []
    for group, statements in flatten_statement_groups(asked).items():
        for name in set().union(*statements.values()):
            values = [fields[name] for fields in statements.values() if name in fields]
            strings, lists = (
                [value for value in values if isinstance(value, value_type)]
                for value_type in (str, list)
            )
            max_lengths = (
                max(map(len, typed_values), default=None)
                for typed_values in (strings, lists)
            )
            has_records = any(
                isinstance(item, dict) for value in lists for item in value
            )
            type_names = sorted({TYPE_NAMES[type(value)] for value in values})
            expected.append(
                (
                    *group,
                    name,
                    len(statements),
                    len(values),
                    type_names,
                    *max_lengths,
                    has_records,
                )
            )
    assert_rows(statement_fields.field_shapes(spark, asked.dir), expected)


def test_tidy_statements(spark, asked):
    expected = {}
    for group, statements in flatten_statement_groups(asked).items():
        for name in set.intersection(*map(set, statements.values())):
            raw_values = {key: fields[name] for key, fields in statements.items()}
            is_unwrapped = {type(raw_value) for raw_value in raw_values.values()} == {
                list
            } and max(map(len, raw_values.values())) == 1
            for key, raw_value in raw_values.items():
                value = next(iter(raw_value), None) if is_unwrapped else raw_value
                expected[*key, name] = (
                    *group,
                    is_unwrapped,
                    TYPE_NAMES[type(value)],
                    value,
                )
    rows = [
        list(row.values())
        for row in collect_dicts(statement_fields.tidy_statements(spark, asked.dir))
    ]
    actual = {
        tuple(row[:3]): (*row[3:7], row[7] if row[8] is None else json.loads(row[8]))
        for row in rows
    }
    assert actual == expected and len(rows) == len(expected)
    for *_, type_name, string_value, json_value in rows:
        assert (string_value is None, json_value is None) == (
            type_name != "string",
            type_name in ("string", None),
        )
