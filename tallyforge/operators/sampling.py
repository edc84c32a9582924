"""Deterministic splits, folds and shuffles.

All randomness comes from hashing the row's key. The same keys and seed give the same result regardless of
partitioning or row order, and a task retried after a failure produces identical output.
"""

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import DataFrame

from tallyforge.functions.literals import literal, quote
from tallyforge.operators.ordering import with_batches, with_position
from tallyforge.runtime import sql

DIGEST_DIGITS = 32
DIGITS_PER_SCAN = 3


def digest(key: str, seed: int | None = None) -> str:
    """Return a SQL expression for the MD5 hex digest used to order keys randomly. With no seed, hash the key alone."""
    return (
        f"md5(string({quote(key)}))"
        if seed is None
        else f"md5(concat('{seed}:', {quote(key)}))"
    )


def holdout_sizes(n: int, shares: Iterable[Fraction]) -> list[int]:
    """Return split sizes, applying each share to the remaining rows and rounding up. The last size is the remainder."""
    sizes = []
    for share in shares:
        sizes.append(math.ceil(share * (n - sum(sizes))))
    return [*sizes, n - sum(sizes)]


def fold_sizes(n: int, folds: int) -> list[int]:
    """Return fold sizes that differ by at most one, largest first."""
    return [n // folds + (fold < n % folds) for fold in range(folds)]


def exact_split_expr(
    df: DataFrame, key: str, sizes: Callable[[int], Mapping], seed: int | None = None
) -> str:
    """Return a SQL expression that assigns rows to contiguous, exact-size splits in the digest order of a unique key.

    `sizes` maps the row count to {split label: size}. The rows are neither sorted nor shuffled: a few scans of
    the key find the boundary digests, and each row is labeled by comparing its digest with those constants.
    """
    digests = df.selectExpr(f"{digest(key, seed)} AS digest")
    histogram = _count_prefixes(digests, [""], DIGITS_PER_SCAN)
    split_sizes = sizes(sum(histogram.values()))
    *leading_labels, last_label = [
        label for label, size in split_sizes.items() if size
    ] or list(split_sizes)[-1:]
    boundaries = _digests_at(
        digests,
        histogram,
        list(accumulate(split_sizes[label] for label in leading_labels)),
    )
    label = literal(last_label)
    for split_label, upper_bound in reversed(list(zip(leading_labels, boundaries))):
        label = f"if({digest(key, seed)} < '{upper_bound}', {literal(split_label)}, {label})"
    return label


def holdout_label(
    df: DataFrame,
    key: str,
    shares: Mapping[str, Fraction],
    default_label: str = "train",
    seed: int | None = None,
) -> str:
    """Return a SQL expression for each row's subset. Sizes are exact; each share applies to the remaining rows."""
    return exact_split_expr(
        df,
        key,
        lambda n: dict(
            zip([*shares, default_label], holdout_sizes(n, shares.values()))
        ),
        seed,
    )


def holdout_split(
    df: DataFrame, key: str, shares: Mapping[str, Fraction], seed: int | None = None
) -> DataFrame:
    """Add a `subset` column with a holdout label from `shares`, or 'train' for the remaining rows."""
    return df.selectExpr("*", f"{holdout_label(df, key, shares, seed=seed)} AS subset")


def holdout_with_folds(
    df: DataFrame, key: str, share: Fraction, folds: int, seed: int | None = None
) -> DataFrame:
    """Add a `fold` column that is null for the holdout share and splits the remaining rows into near-equal folds."""

    def get_split_sizes(n: int) -> dict[int | None, int]:
        n_holdout, n_train = holdout_sizes(n, [share])
        return {None: n_holdout} | dict(enumerate(fold_sizes(n_train, folds)))

    return df.selectExpr(
        "*", f"int({exact_split_expr(df, key, get_split_sizes, seed)}) AS fold"
    )


def consecutive_folds(df: DataFrame, key: str, folds: int) -> DataFrame:
    """Add a zero-based `fold` column that splits rows into contiguous key ranges of near-equal size, largest first."""
    ordered = with_position(df, quote(key), "_position")
    fold_ends = accumulate(fold_sizes(ordered.count(), folds))
    fold_expr = " + ".join(f"int(_position >= {end})" for end in fold_ends)
    return ordered.selectExpr("* EXCEPT (_position)", f"{fold_expr} AS fold")


def stratified_folds(
    df: DataFrame, key: str, label: str, folds: int, seed: int
) -> DataFrame:
    """Add a zero-based `fold` column by assigning the shuffled rows of each class round-robin.

    Fold sizes differ by at most one, both within each class and in total.
    """
    ordered = with_position(df, f"{quote(label)}, {digest(key, seed)}", "_position")
    return ordered.selectExpr(
        "* EXCEPT (_position)", f"int(_position % {folds}) AS fold"
    )


def shuffled_batches(df: DataFrame, key: str, size: int, seed: int) -> DataFrame:
    """Shuffle the rows into numbered batches of `size`; only the last may be smaller."""
    return with_batches(df, digest(key, seed), size)


def bernoulli_expr(key: str, probability: float, seed: int) -> str:
    """Return a SQL expression that is true with the given probability, independently for each key."""
    return f"(bigint(conv(left({digest(key, seed)}, 12), 16, 10)) < {round(probability * 16**12)})"


def fixed_size_sample(df: DataFrame, key: str, size: int, seed: int) -> DataFrame:
    """Return a uniform sample of at most `size` rows, in random order."""
    return sql(
        f"TABLE df ORDER BY xxhash64({seed}, {quote(key)}), {quote(key)} LIMIT {size}",
        df=df,
    )


def _count_prefixes(
    digests: DataFrame, within: Sequence[str], n_digits: int
) -> dict[str, int]:
    """Count the digests that start with one of `within`, grouped and sorted by their first `n_digits` digits."""
    predicate = " OR ".join(f"startswith(digest, '{prefix}')" for prefix in within)
    counts = sql(
        f"SELECT left(digest, {n_digits}) AS prefix, count(*) AS n FROM digests WHERE {predicate} GROUP BY ALL",
        digests=digests,
    )
    return dict(sorted(counts.collect()))


def _digests_at(
    digests: DataFrame, histogram: dict[str, int], ranks: list[int]
) -> list[str]:
    """Find the digests at the given ranks by radix selection. Each scan returns at most 4,096 counts per rank."""
    targets, n_digits = [("", rank) for rank in ranks], DIGITS_PER_SCAN
    while targets:
        targets = [
            _find_rank_bucket(histogram, prefix, rank) for prefix, rank in targets
        ]
        if n_digits == DIGEST_DIGITS:
            break
        prefixes = [prefix for prefix, _ in targets]
        fits_in_one_scan = (
            max(histogram[prefix] for prefix in prefixes) <= 16**DIGITS_PER_SCAN
        )
        n_digits = (
            DIGEST_DIGITS
            if fits_in_one_scan
            else min(n_digits + DIGITS_PER_SCAN, DIGEST_DIGITS)
        )
        histogram = _count_prefixes(digests, prefixes, n_digits)
    return [prefix for prefix, _ in targets]


def _find_rank_bucket(
    histogram: dict[str, int], prefix: str, rank: int
) -> tuple[str, int]:
    for bucket_prefix, count in histogram.items():
        if bucket_prefix.startswith(prefix):
            if rank < count:
                return bucket_prefix, rank
            rank -= count
    raise RuntimeError("the table changed while it was being split")
