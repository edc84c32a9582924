"""SQL expressions for sparse vectors, stored as structs of distinct, ascending `terms` and their `weights`."""

from tallyforge.functions.arrays import norm


def count_vector(items: str) -> str:
    """Build a sparse count vector from an array. Null elements are ignored, and a null array is treated as empty.

    Uses a single sort regardless of the array length.
    """
    starts = "filter(transform(sorted, (item, i) -> i), i -> sorted[i] IS DISTINCT FROM get(sorted, i - 1))"
    counts = "transform(starts, (start, i) -> double(coalesce(get(starts, i + 1), size(sorted)) - start))"
    vector = _let(
        "starts", starts, _vector("transform(starts, start -> sorted[start])", counts)
    )
    return _let(
        "sorted", f"sort_array(array_compact(coalesce({items}, array())))", vector
    )


def hashed_count_vector(items: str, n_buckets: int) -> str:
    """Build a `count_vector` of zero-based bucket indices using feature hashing (Weinberger et al., 2009)."""
    if not 0 < n_buckets < 1 << 31:
        raise ValueError(
            f"the number of slots must be a positive 32-bit integer, not {n_buckets}"
        )
    return count_vector(
        f"transform(array_compact({items}), item -> int(pmod(xxhash64(item), {n_buckets})))"
    )


def unit(vector: str) -> str:
    """Normalize a vector to unit L2 norm. A zero vector is returned unchanged."""
    scaled = _vector(
        "whole.terms",
        "transform(whole.weights, weight -> coalesce(try_divide(weight, length), 0))",
    )
    return _let("whole", vector, _let("length", norm("whole.weights"), scaled))


def sparse_dot(left: str, right: str) -> str:
    """Compute the dot product of two sparse vector columns in linear time, or 0 if either vector is empty."""
    maps = ", ".join(
        f"map_from_arrays({vector}.terms, {vector}.weights)" for vector in (left, right)
    )
    products = f"map_values(map_zip_with({maps}, (term, a, b) -> a * b))"
    return (
        f"aggregate({products}, 0D, (total, product) -> total + coalesce(product, 0))"
    )


def _vector(terms: str, weights: str) -> str:
    return f"named_struct('terms', {terms}, 'weights', {weights})"


def _let(name: str, value: str, body: str) -> str:
    """Evaluate `value` once and bind it to `name` in `body`. Inside a lambda, Spark would recompute it per element."""
    return f"transform(array({value}), {name} -> {body})[0]"
