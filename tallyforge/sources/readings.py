"""Extract nested statements and flattened child cells from readings (structured parses of search questions).

Each extraction is implemented twice: in Spark SQL for simple literals, and in Python as a fallback for the rest.
"""

import warnings
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame

from tallyforge.functions.literals import literal, recode
from tallyforge.sources.python_literals import (
    MAX_SIMPLE_DEPTH,
    UNPARSEABLE,
    parse,
    to_json,
    with_literal_columns,
)

READING_SCHEMA = """
    defect string, entity_type string,
    statements array<struct<
        path: array<int>, parent_type: string, statement_type: string, field_name: string, operator: string,
        value_text: string, value_kind: string, relation_targets: array<string>, n_children: int>>"""

STATEMENT_GROUP_SCHEMA = """
    families array<struct<
        parent_type: string, n_children: int, cells: array<struct<name: string, text: string, json: string>>>>"""

FLAT_STATEMENT_SCHEMA = """
    statement_no int, entity_type string, statement_type string,
    cells array<struct<
        column_name: string, value: struct<kind: string, text: string, json: string>, n_items: int,
        first_item: struct<kind: string, text: string, json: string>, has_records: boolean>>"""

INVALID_READING_ERROR = "no entity type with a list of statements"

_PYTHON_TYPE_NAMES = {
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
    list: "list",
    dict: "dict",
}
_VARIANT_TYPE_NAMES = {"STR": "string", "BOO": "boolean", "ARR": "list", "OBJ": "dict"}
_VARIANT_TYPE_NAMES |= dict.fromkeys(("BIG", "DEC", "DOU"), "number")


def with_readings(df: DataFrame, column: str, keep: Sequence[str]) -> DataFrame:
    """Add each literal's `entity_type` and `statements` from all nesting levels, or a validation error in `defect`.

    A statement's `path` lists its indices from the root, so top-level statements have a path of length 1.
    """
    statements_expr = _statements_sql(
        "parsed",
        "cast(array() AS array<int>)",
        "string(NULL)",
        (MAX_SIMPLE_DEPTH - 1) // 2,
    )
    variant_exprs = [
        f"if({_is_valid_sql()}, NULL, {literal(INVALID_READING_ERROR)})",
        f"if(defect IS NULL, {_text_sql('parsed', '.entityType')}, NULL)",
        f"if(defect IS NULL, {statements_expr}, array())",
    ]
    return with_literal_columns(
        df, column, keep, READING_SCHEMA, variant_exprs, _parse_reading
    )


def with_families(df: DataFrame, column: str, keep: Sequence[str]) -> DataFrame:
    """Add `families`: for each top-level statement of a valid reading, its children flattened in order into `cells`.

    A cell's name is its dot-separated key path, suffixed with the child's index if that is greater than 0.
    Strings are stored in `text`, and all other non-null values in `json`.
    """
    cells_expr = _cells_sql(
        "child", "string(NULL)", "if(i > 0, '_' || i, '')", MAX_SIMPLE_DEPTH - 4
    )
    children_expr = f"transform({_list_sql('top')}, (child, i) -> if({_dict_sql('child')} IS NULL, array(), {cells_expr}))"
    group_expr = f"struct({_text_sql('top', '.type')}, {_child_count_sql('top')}, flatten({children_expr}))"
    groups_expr = f"if({_is_valid_sql()}, transform({_list_sql('parsed')}, top -> {group_expr}), array())"
    return with_literal_columns(
        df, column, keep, STATEMENT_GROUP_SCHEMA, [groups_expr], _parse_statement_groups
    )


def flat_statements(text: str | None) -> Iterator[tuple]:
    """Yield a `FLAT_STATEMENT_SCHEMA` row for each top-level statement of a valid reading, regardless of its keys.

    Cells are named as in `with_families`; if names collide, the last value is kept. Lists are not flattened. Their
    cells also record the item count, the first item, and whether any item is a dict.
    """
    with warnings.catch_warnings(action="ignore"):
        reading = parse(text or "")
    for statement_no, statement in enumerate(
        reading["statements"] if _is_valid_reading(reading) else []
    ):
        cells = [
            (name, _describe_value(value), *_describe_list(value))
            for name, value in dict(_flatten_record(statement)).items()
        ]
        yield statement_no, _normalize_string(reading["entityType"]), _normalize_string(
            statement.get("type")
        ), cells


def _dict_sql(value: str) -> str:
    return f"try_variant_get({value}, '$', 'map<string, variant>')"


def _list_sql(variant: str, path: str = ".statements") -> str:
    return f"coalesce(try_variant_get({variant}, '${path}', 'array<variant>'), array())"


def _type_name_sql(variant: str, path: str) -> str:
    return recode(
        f"left(schema_of_variant(try_variant_get({variant}, '${path}')), 3)",
        _VARIANT_TYPE_NAMES,
    )


def _text_sql(variant: str, path: str = "") -> str:
    value_expr = f"try_variant_get({variant}, '${path}')"
    return f"if(schema_of_variant({value_expr}) = 'STRING', string({value_expr}), NULL)"


def _child_count_sql(statement: str) -> str:
    return (
        f"size(filter({_list_sql(statement)}, item -> {_dict_sql('item')} IS NOT NULL))"
    )


def _is_valid_sql() -> str:
    statements_expr = "try_variant_get(parsed, '$.statements', 'array<variant>')"
    return f"{_text_sql('parsed', '.entityType')} IS NOT NULL AND forall({statements_expr}, s -> {_dict_sql('s')} IS NOT NULL)"


def _statements_sql(
    parent: str, parent_path: str, parent_type: str, max_depth: int
) -> str:
    statement = f"statement_{max_depth}"
    path = f"array_append({parent_path}, position_{max_depth})"
    text_exprs = [
        _text_sql(statement, ".type"),
        *(
            _text_sql(statement, f".parameters.{key}")
            for key in ("name", "operator", "value")
        ),
    ]
    targets_expr = f"transform({_list_sql(statement, '.parameters.relationTargetType')}, target -> {_text_sql('target')})"
    fields = [
        path,
        parent_type,
        *text_exprs,
        _type_name_sql(statement, ".parameters.value"),
        targets_expr,
        _child_count_sql(statement),
    ]
    descendants_expr = (
        _statements_sql(statement, path, text_exprs[0], max_depth - 1)
        if max_depth > 1
        else "array()"
    )
    subtree_expr = f"if({_dict_sql(statement)} IS NULL, array(), concat(array(struct({', '.join(fields)})), {descendants_expr}))"
    return f"flatten(transform({_list_sql(parent)}, ({statement}, position_{max_depth}) -> {subtree_expr}))"


def _cells_sql(value: str, name: str, suffix: str, max_depth: int) -> str:
    cell_expr = f"struct({name} || {suffix}, {_text_sql(value)}, if({_text_sql(value)} IS NULL, to_json({value}), NULL))"
    leaf_expr = f"if(is_variant_null({value}), array(), array({cell_expr}))"
    if not max_depth:
        return leaf_expr
    entry = f"entry_{max_depth}"
    nested_expr = _cells_sql(
        f"{entry}.value", f"concat_ws('.', {name}, {entry}.key)", suffix, max_depth - 1
    )
    return f"coalesce(flatten(transform(map_entries({_dict_sql(value)}), {entry} -> {nested_expr})), {leaf_expr})"


def _is_valid_reading(reading: object) -> bool:
    match reading:
        case {"entityType": str(), "statements": list(statements)}:
            return all(isinstance(item, dict) for item in statements)
    return False


def _parse_reading(reading: object) -> tuple[str | None, str | None, list[tuple]]:
    if not _is_valid_reading(reading):
        return (
            "not a literal" if reading is UNPARSEABLE else INVALID_READING_ERROR,
            None,
            [],
        )
    return (
        None,
        _normalize_string(reading["entityType"]),
        list(_walk_statements(reading)),
    )


def _parse_statement_groups(reading: object) -> list[list[tuple]]:
    statements = reading["statements"] if _is_valid_reading(reading) else []
    return [
        [
            (
                _normalize_string(parent.get("type")),
                len(_get_children(parent)),
                list(_iter_child_cells(parent)),
            )
            for parent in statements
        ]
    ]


def _walk_statements(reading: dict) -> Iterator[tuple]:
    stack = [
        ([position], None, root) for position, root in reversed(_get_children(reading))
    ]
    while stack:
        path, parent_type, statement = stack.pop()
        statement_type, parameters = _normalize_string(
            statement.get("type")
        ), _get_or_empty(statement, "parameters", dict)
        yield (
            path,
            parent_type,
            statement_type,
            *(
                _normalize_string(parameters.get(name))
                for name in ("name", "operator", "value")
            ),
            _PYTHON_TYPE_NAMES.get(type(parameters.get("value"))),
            list(
                map(
                    _normalize_string,
                    _get_or_empty(parameters, "relationTargetType", list),
                )
            ),
            len(children := _get_children(statement)),
        )
        stack += [
            ([*path, position], statement_type, child)
            for position, child in reversed(children)
        ]


def _iter_child_cells(parent: dict) -> Iterator[tuple]:
    for position, child in _get_children(parent):
        for name, value in _flatten_record(child):
            yield name + f"_{position}" * (position > 0), *_describe_value(value)[1:]


def _flatten_record(record: dict) -> Iterator[tuple[str, object]]:
    """Flatten nested dicts into (dot-separated key path, value) pairs in insertion order, skipping None values."""
    stack = [((), record)]
    while stack:
        key_path, value = stack.pop()
        if isinstance(value, dict):
            stack += [
                ((*key_path, str(key)), child) for key, child in reversed(value.items())
            ]
        elif value is not None:
            yield _normalize_string(".".join(key_path)), value


def _describe_value(value: object) -> tuple[str | None, str | None, str | None]:
    return (
        _PYTHON_TYPE_NAMES.get(type(value)),
        _normalize_string(value),
        None if isinstance(value, str | None) else to_json(value),
    )


def _describe_list(value: object) -> tuple[int | None, tuple | None, bool]:
    if not isinstance(value, list):
        return None, None, False
    return (
        len(value),
        _describe_value(value[0] if value else None),
        any(isinstance(item, dict) for item in value),
    )


def _get_children(statement: dict) -> list[tuple[int, dict]]:
    return [
        (i, child)
        for i, child in enumerate(_get_or_empty(statement, "statements", list))
        if isinstance(child, dict)
    ]


def _get_or_empty(record: dict, key: str, expected_type: type):
    return (
        record[key] if isinstance(record.get(key), expected_type) else expected_type()
    )


def _normalize_string(value: object) -> str | None:
    """Combine escaped surrogate pairs so the string can be encoded as UTF-8. Return None for non-strings."""
    if not isinstance(value, str):
        return None
    return (
        value
        if value.isascii()
        else value.encode("utf-16", "surrogatepass").decode("utf-16", "replace")
    )
