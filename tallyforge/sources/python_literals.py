"""Parse columns of Python-style literals without executing them.

A simple literal differs from JSON only in its quoting and in `True`, `False` and `None`, so it is parsed as a variant
in the JVM. The rest, such as deeply nested literals or those with uncommon escapes, fall back to an iterative Python
parser.
"""

import ast
import json
import re
import warnings
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tallyforge.functions.literals import literal, quote
from tallyforge.functions.text import SPACE
from tallyforge.operators.batches import with_batch_columns
from tallyforge.runtime import materialize

# Maximum bracket nesting depth of a simple literal.
MAX_SIMPLE_DEPTH = 10

# Sentinel returned by the Python parser for text that is not a valid literal.
UNPARSEABLE = ...

_JSON_CONSTANTS = {"true": True, "false": False, "null": None}
_SIMPLE_STRING_PATTERN = "|".join(
    rf"""{delim}(?:[^{delim}\\\x00-\x1f]++|\\[\\'"nrt])*+{delim}""" for delim in "'\""
)
_ANY_STRING_PATTERN = "|".join(
    rf"{delim}(?:\\.|(?!{delim}).)*+{delim}" for delim in ("'''", '"""', "'", '"')
)
_TOKEN_PATTERN = re.compile(
    rf"""{_ANY_STRING_PATTERN}|#[^\r\n]*|[^][{{}}'"#]+|.""", re.DOTALL
)


def with_literal_columns(
    df: DataFrame,
    column: str,
    keep: Sequence[str],
    schema: str,
    variant_exprs: Sequence[str],
    fallback_fn: Callable[[object], Sequence],
) -> DataFrame:
    """Return the `keep` columns plus the `schema` columns derived from each row's literal.

    `variant_exprs` are SQL expressions over the variant column `parsed`. `fallback_fn` takes the parsed Python value,
    or `UNPARSEABLE`. The two must produce equivalent results.
    """

    def parse_batch(literals: pa.Array) -> list[list]:
        with warnings.catch_warnings(action="ignore"):
            return [
                list(values)
                for values in zip(
                    *(fallback_fn(parse(text)) for text in literals.to_pylist())
                )
            ]

    passthrough_columns = list(map(quote, keep))
    output_schema = StructType.fromDDL(schema)
    parsed_df = materialize(
        df.selectExpr("*", f"{as_variant(quote(column))} AS parsed").selectExpr(
            *passthrough_columns,
            *(
                f"cast({expr} AS {f.dataType.simpleString()}) AS {f.name}"
                for expr, f in zip(variant_exprs, output_schema)
            ),
            f"if(parsed IS NULL, coalesce({quote(column)}, ''), NULL) AS _unusual",
        )
    )
    fallback_df = with_batch_columns(
        parsed_df.where("_unusual IS NOT NULL"),
        parse_batch,
        ["_unusual"],
        schema,
        keep,
        2048,
    )
    return (
        parsed_df.where("_unusual IS NULL")
        .drop("_unusual")
        .union(materialize(fallback_df))
    )


def as_variant(text: str) -> str:
    """Build a SQL expression that parses a simple dict literal as a variant and returns null for any other text.

    Variants sort their keys. Key order only matters when flattening to dot-separated names, so literals with a dot
    in any key are excluded.
    """
    string_pattern = rf"""'[^'.\\\x00-\x1f]*+'|"[^".\\\x00-\x1f]*+"|(?:{_SIMPLE_STRING_PATTERN})(?!{SPACE}*+:)"""
    keyword_pattern = "|".join(
        f"{keyword}|{value}" for keyword, value in _JSON_CONSTANTS.items()
    )
    token_pattern = rf"[ \t\r\n,:]++|{string_pattern}|-?+[0-9]{{1,18}}+(?:\.[0-9]++)?+(?![0-9])|{keyword_pattern}"
    content_pattern = f"(?:{token_pattern})*+"
    for _ in range(MAX_SIMPLE_DEPTH - 1):
        content_pattern = rf"(?:{token_pattern}|[\[{{]{content_pattern}[\]}}])*+"
    json_expr = text
    for keyword, value in _JSON_CONSTANTS.items():
        search_pattern = (
            rf"""\G((?:{_SIMPLE_STRING_PATTERN}|[^'"{str(value)[0]}]++)*+){value}"""
        )
        json_expr = f"regexp_replace({json_expr}, {literal(search_pattern)}, {literal('$1' + keyword)})"
    dict_pattern = literal(rf"\A{SPACE}*+\{{{content_pattern}\}}{SPACE}*+\z")
    return f"if({text} RLIKE {dict_pattern}, get(from_json(concat('[', {json_expr}, ']'), 'array<variant>'), 0), NULL)"


def parse(text: str) -> object:
    """Parse arbitrarily nested dicts, lists, strings, numbers, booleans and nulls, or return `UNPARSEABLE`.

    Each container is parsed at its closing bracket and replaced by the placeholder `_` in its parent.
    """
    stack: list[tuple[list[str], list]] = [([], [])]
    try:
        for token in _TOKEN_PATTERN.findall(text.strip(" \t\r\n")):
            if token in ("[", "{"):
                stack.append(([], []))
            stack[-1][0].append(token)
            if token in ("]", "}"):
                container = _parse_flat_literal(*stack.pop())
                stack[-1][0].append("(_)")
                stack[-1][1].append(container)
        (root,) = stack
        return _parse_flat_literal(*root)
    except (
        SyntaxError,
        ValueError,
        TypeError,
        IndexError,
        RecursionError,
        MemoryError,
    ):
        return UNPARSEABLE


def to_json(value: object) -> str:
    """Serialize a parsed value to JSON, with no limit on nesting depth."""
    chunks, stack = [], [("", value)]
    while stack:
        prefix, *items = stack.pop()
        chunks.append(prefix)
        for item in items:
            if isinstance(item, list | dict):
                key_prefixes = (
                    f"{json.dumps(str(key))}:" if isinstance(item, dict) else ""
                    for key in item
                )
                entries = zip(
                    key_prefixes, item.values() if isinstance(item, dict) else item
                )
                open_bracket, close_bracket = "{}" if isinstance(item, dict) else "[]"
                children = [
                    ("," * bool(i) + key_prefix, child)
                    for i, (key_prefix, child) in enumerate(entries)
                ]
                stack += [(close_bracket,), *reversed(children), (open_bracket,)]
            else:
                chunks.append(json.dumps(item))
    return "".join(chunks)


def _parse_flat_literal(pieces: list[str], nested_values: list) -> object:
    return _value(ast.parse("".join(pieces), mode="eval").body, iter(nested_values))


def _value(node: ast.expr | None, nested_values: Iterator) -> object:
    """Convert an AST node to a value. Unlike `ast.literal_eval`, accept JSON constants and reject tuples and sets."""
    match node:
        case ast.Constant(str() | int() | float() | None as value):
            return value
        case ast.Dict(keys, values):
            return {
                _value(key, nested_values): _value(value, nested_values)
                for key, value in zip(keys, values)
            }
        case ast.List(items):
            return [_value(item, nested_values) for item in items]
        case ast.Name("_") if (container := next(nested_values, None)) is not None:
            return container
        case ast.Name(keyword) if keyword in _JSON_CONSTANTS:
            return _JSON_CONSTANTS[keyword]
        case ast.UnaryOp(operand=ast.Constant(int() | float())):
            return ast.literal_eval(node)
    raise ValueError("not a literal")
