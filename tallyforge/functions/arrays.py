"""SQL expressions for arrays and dense vectors."""

from collections.abc import Sequence

from tallyforge.functions.literals import array, literal
from tallyforge.functions.numeric import indicator, is_finite


def vector(values: Sequence[str]) -> str:
    """Combine scalar expressions into an array of doubles."""
    return array(f"double({value})" for value in values)


def is_finite_vector(values: str) -> str:
    """Check whether an array is non-empty and contains only finite numbers."""
    return f"coalesce(size({values}) > 0 AND forall({values}, v -> {is_finite('v')}), false)"


def linear(values: str, weights: Sequence[float], intercept: float = 0.0) -> str:
    """Compute the dot product of an array and constant weights plus an intercept, unrolled for code generation."""
    terms = [
        f"{values}[{i}] * {literal(float(weight))}" for i, weight in enumerate(weights)
    ]
    return f"({' + '.join([literal(float(intercept)), *terms])})"


def dot(left: str, right: str) -> str:
    """Compute the dot product of two equal-length arrays in double precision."""
    return f"aggregate(zip_with({left}, {right}, (a, b) -> double(a) * b), 0D, (total, term) -> total + term)"


def norm(values: str) -> str:
    """Compute the L2 norm of an array."""
    return f"sqrt(aggregate({values}, 0D, (total, v) -> total + double(v) * v))"


def euclidean(left: str, right: str) -> str:
    """Compute the Euclidean distance between two equal-length arrays."""
    return norm(f"zip_with({left}, {right}, (a, b) -> double(a) - b)")


def cosine(left: str, right: str) -> str:
    """Compute the cosine similarity of two equal-length arrays, or 0 if either is a zero vector."""
    return (
        f"({dot(left, right)} / coalesce(nullif({norm(left)} * {norm(right)}, 0), 1))"
    )


def arg_max(values: str) -> str:
    """Return the zero-based index of the first occurrence of the maximum."""
    return f"int(array_position({values}, array_max({values})) - 1)"


def top_k_indices(values: str, k: int, decimals: int = 9) -> str:
    """Return the indices of the top `k` values, largest first. Ties after rounding to `decimals` keep index order."""
    ranked = f"sort_array(transform({values}, (v, i) -> struct(-round(v, {decimals}) AS cost, i AS position)))"
    return f"slice({ranked}, 1, {k}).position"


def value_counts(values: str) -> str:
    """Return a map from each distinct non-null element to its count."""
    entry = f"struct(item, size({values}) - size(array_remove({values}, item)))"
    return f"map_from_entries(transform(array_distinct(array_compact({values})), item -> {entry}))"


def one_hot(value: str, categories: Sequence) -> str:
    """One-hot encode a value with one entry per category. Null and unseen values produce all zeros."""
    return f"cast({array(indicator(value, category) for category in categories)} AS array<int>)"


def pad_left(values: str, width: str, pad_value: object) -> str:
    """Left-pad an array to `width` elements with `pad_value`."""
    return f"concat(array_repeat({literal(pad_value)}, {width} - size({values})), {values})"


def pad_right(values: str, width: str, pad_value: object) -> str:
    """Right-pad an array to `width` elements with `pad_value`."""
    return f"concat({values}, array_repeat({literal(pad_value)}, {width} - size({values})))"


def collect_ordered_list(value: str, order_by: str) -> str:
    """Aggregate a group's values into an array sorted by `order_by`. The group size must be bounded."""
    return f"sort_array(collect_list(struct({order_by} AS position, {value} AS item))).item"
