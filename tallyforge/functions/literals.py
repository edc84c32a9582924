"""Format Python names and values as Spark SQL identifiers and literals."""

import math
from collections.abc import Iterable, Mapping

import numpy as np


def quote(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def names(*columns: str) -> str:
    """Return a comma-separated list of quoted identifiers."""
    return ", ".join(map(quote, columns))


def column_list_prefix(columns: Iterable[str]) -> str:
    """Return quoted identifiers with trailing commas to prefix a column list, or an empty string if there are none."""
    return "".join(f"{quote(column)}, " for column in columns)


def unique_names(candidates: Iterable[str], reserved: Iterable[str] = ()) -> list[str]:
    """Append underscores to make names unique. Column names are case-insensitive, so 'CL' and 'Cl' would collide."""
    seen = {name.lower(): None for name in reserved}
    for name in candidates:
        while not name or name.lower() in seen:
            name += "_"
        seen[name.lower()] = name
    return [name for name in seen.values() if name]


def literal(value: object) -> str:
    """Format a string, number, boolean, None or nested sequence as a SQL literal that round-trips exactly."""
    if isinstance(value, (np.ndarray, np.generic)):
        value = value.tolist()
    if value is None:
        return "NULL"
    if isinstance(value, str):
        # Escape dollar signs because Spark would apply variable substitution to ${...}.
        return (
            "'"
            + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
            + "'"
        )
    if isinstance(value, float):
        return f"{value!r}D" if math.isfinite(value) else f"double('{value}')"
    if isinstance(value, int):
        return str(value)
    return array(map(literal, value))


def array(expressions: Iterable[str]) -> str:
    """Build a SQL array from the given expressions."""
    return f"array({', '.join(expressions)})"


def recode(value: str, mapping: Mapping) -> str:
    """Map values using a small dictionary. Unmapped values become null."""
    branches = " ".join(
        f"WHEN {literal(old)} THEN {literal(new)}" for old, new in mapping.items()
    )
    return f"CASE {value} {branches} END"


def is_in(value: str, allowed: Iterable) -> str:
    """Check whether the value is in a small set of constants."""
    return f"{value} IN ({', '.join(map(literal, allowed))})"
