"""Reference implementations of query parsing, labelling and span extraction for search questions."""

import ast
import re
from collections import defaultdict
from functools import cache
from typing import NamedTuple

from tests.support import Tables

STRING_OR_WORD_PATTERN = re.compile(r"""'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*"|\w+""")
JSON_CONSTANTS = {"true": "True", "false": "False", "null": "None"}


class Statement(NamedTuple):
    question_id: int
    number: int
    entity: str
    kind: str | None
    field: str | None
    operator: str | None
    value: str | None
    value_kind: str | None
    target: str | None
    question: str


def string(value):
    return value if isinstance(value, str) else None


def parameters(statement: dict) -> dict:
    return (
        statement["parameters"] if isinstance(statement.get("parameters"), dict) else {}
    )


def get_statement_fields(statement: dict) -> list:
    return [
        string(statement.get("type")),
        *map(string, map(parameters(statement).get, ("name", "operator", "value"))),
    ]


@cache
def readings(tables: Tables) -> list[tuple[int, str, dict]]:
    min_question_ids, valid_queries = {}, []
    for row in sorted(
        tables.rows("user_questions"), key=lambda row: row["question_id"]
    ):
        min_question_ids.setdefault(
            (row["question"], row["query_literal"]), row["question_id"]
        )
    for (question, literal), question_id in min_question_ids.items():
        try:
            query = ast.literal_eval(
                STRING_OR_WORD_PATTERN.sub(
                    lambda m: JSON_CONSTANTS.get(m[0], m[0]), literal or ""
                )
            )
        except (SyntaxError, ValueError, TypeError):
            continue
        if (
            question is not None
            and isinstance(query, dict)
            and isinstance(query.get("entityType"), str)
        ):
            raw_statements = query.get("statements")
            if isinstance(raw_statements, list) and all(
                isinstance(statement, dict) for statement in raw_statements
            ):
                valid_queries.append((question_id, question, query))
    return valid_queries


def statements(tables: Tables) -> list[Statement]:
    type_names = {
        "str": "string",
        "int": "number",
        "float": "number",
        "bool": "boolean",
        "list": "list",
        "dict": "dict",
    }
    rows = []
    for question_id, question, query in readings(tables):
        for index, statement in enumerate(query["statements"]):
            value, targets = map(
                parameters(statement).get, ("value", "relationTargetType")
            )
            target = (
                string(targets[0]) if isinstance(targets, list) and targets else None
            )
            rest = type_names.get(type(value).__name__), target, question
            rows.append(
                Statement(
                    question_id,
                    index,
                    query["entityType"],
                    *get_statement_fields(statement),
                    *rest
                )
            )
    return rows


def group_by(items, key) -> dict:
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def labels(tables: Tables) -> list[tuple]:
    groups = group_by(statements(tables), lambda s: (s.question, s.entity)).values()
    deduplicated = (
        min(group, key=lambda s: (s.target is None, s.target or "", s.question_id))
        for group in groups
    )
    return [
        (
            s.question_id,
            s.question,
            s.entity,
            s.target,
            [s.entity] + [s.target] * (s.target is not None),
        )
        for s in deduplicated
    ]


def is_mentioned(value: str | None, question: str) -> bool:
    return bool(value) and value.lower() in question.lower()


def compute_mention_rates(tables: Tables) -> list[tuple]:
    all_statements, rates = statements(tables), []
    for entity, group in group_by(all_statements, lambda s: s.entity).items():
        rates.append(
            (
                "entity",
                entity,
                [is_mentioned(entity, text) for text in {s.question for s in group}],
                0.85,
            )
        )
    for operator, group in group_by(
        (s for s in all_statements if s.operator is not None), lambda s: s.operator
    ).items():
        rates.append(
            (
                "operator",
                operator,
                [is_mentioned(s.value, s.question) for s in group],
                0.7,
            )
        )
    return [
        (
            kind,
            item,
            len(hits),
            sum(hits),
            sum(hits) / len(hits),
            sum(hits) / len(hits) >= threshold,
        )
        for kind, item, hits, threshold in rates
    ]


def spans(tables: Tables) -> list[tuple]:
    reliable_keys = {rate[:2] for rate in compute_mention_rates(tables) if rate[-1]}
    rows = []
    for question_id, group in group_by(
        statements(tables), lambda s: s.question_id
    ).items():
        question = group[0].question
        entity = group[0].entity
        tags = []
        if ("entity", entity) in reliable_keys and is_mentioned(entity, question):
            tags.append((entity.upper(), entity.upper(), entity))
        for s in group:
            if (
                ("operator", s.operator) in reliable_keys
                and is_mentioned(s.value, question)
                and "." in (s.field or "")
            ):
                tags.append((s.field.rpartition(".")[2].upper(), s.value, s.value))
        for span_no, (tag, value, search_term) in enumerate(tags):
            start = question.lower().index(search_term.lower())
            rows.append(
                (question_id, span_no, tag, value, start, start + len(value) - 1)
            )
    return rows
