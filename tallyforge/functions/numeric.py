"""Numeric SQL expressions for missing values, strict parsing, label encoding and binning."""

from collections.abc import Sequence

from tallyforge.functions.literals import literal

DECIMAL_PATTERN = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"

# Tolerance for comparisons with a computed threshold, so that summation order cannot change the result.
TOLERANCE = 1e-9


def is_finite(value: str) -> str:
    """Return true for finite numbers, false for NaN and infinities, and null for null."""
    return f"({value} > double('-inf') AND {value} < double('inf'))"


def finite(value: str) -> str:
    """Replace NaN and infinities with null so that aggregates skip them."""
    return f"if({is_finite(value)}, {value}, NULL)"


def all_finite(values: Sequence[str]) -> str:
    """Check whether all values are finite."""
    return " AND ".join(map(is_finite, values))


def parse_decimal(text: str) -> str:
    """Parse a finite decimal number, or return null. Unlike a cast, this rejects 'NaN', 'inf', '1d' and hexadecimal."""
    pattern = literal(rf"\A{DECIMAL_PATTERN}\z")
    number = finite(f"try_cast({text} AS double)")
    return f"if({text} RLIKE {pattern}, {number}, NULL)"


def parse_id(text: str) -> str:
    """Parse one to nine digits as an integer, returning null for any other input."""
    return (
        f"if({text} RLIKE {literal(r'\A[0-9]{1,9}\z')}, try_cast({text} AS int), NULL)"
    )


def indicator(value: str, category: object) -> str:
    """Return 1 if the value equals `category` and 0 otherwise, using null-safe equality."""
    return f"int({value} <=> {literal(category)})"


def to_signed_label(label: str) -> str:
    """Convert a 0/1 label to -1/+1."""
    return f"(2 * {label} - 1)"


def is_below(value: str, threshold: str) -> str:
    """Check whether the value is below the threshold by more than the floating-point tolerance."""
    return f"({threshold} - {value} > {literal(TOLERANCE)})"


def zero_if_close(value: str, tolerance: float) -> str:
    """Replace values within `tolerance` of zero with 0."""
    return f"if(abs({value}) <= {literal(tolerance)}, 0D, {value})"


def bin_index(value: str, upper_edges: Sequence[float]) -> str:
    """Return the zero-based index of the right-closed bin containing the value. The last bin has no upper bound."""
    branches = " ".join(
        f"WHEN {value} <= {literal(edge)} THEN {i}"
        for i, edge in enumerate(upper_edges)
    )
    return f"CASE {branches} WHEN {value} IS NOT NULL THEN {len(upper_edges)} END"
