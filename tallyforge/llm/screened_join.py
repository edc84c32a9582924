"""Bloom filter joins that attach results to documents while shuffling only the likely matches.

Even when a table is too large to broadcast, its keys can fit in a Bloom filter at a few bits each. The blocked filter
is a table of 64-bit words, and each key sets all its bits in one word (Putze et al., 2007), so a single broadcast join
prefilters the rows map-side. A false positive only sends a row through the exact join, where it finds no match.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyforge.functions.literals import quote
from tallyforge.operators.relational import LookupTable, concat
from tallyforge.runtime import materialize, sql

# Maximum number of (word index, bits) rows in the Bloom filter, regardless of the key count.
MAX_WORDS = 1 << 20

BITS_PER_KEY = 3

# The false positive rate is about 1% at the target load and 50% at the maximum, where prefiltering stops paying off.
KEYS_PER_WORD = 4
MAX_KEYS_PER_WORD = 32


def prefiltered_lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    spread_by: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Run a prefiltered 'left' or 'inner' `lookup`, for rows so wide that an extra scan is cheaper than a full shuffle.

    The join key must have the same type on both sides. Null keys never match.
    """
    lookup_table = LookupTable(lookup_df, [key])
    if (
        lookup_table.is_broadcast
        or (n_keys := lookup_table.rows.count()) > MAX_WORDS * MAX_KEYS_PER_WORD
    ):
        return lookup_table.attach_to(rows, spread_by, how)
    candidates, unmatched = split_by_likely_match(
        rows, lookup_table.rows, key, _filter_word_count(n_keys)
    )
    joined = lookup_table.attach_to(candidates, spread_by, how)
    return joined if how == "inner" else concat(joined, unmatched)


def filter_likely_matches(rows: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Return all rows whose key is in the materialized `lookup_df`, plus false positives, without shuffling them."""
    if (n_keys := lookup_df.count()) > MAX_WORDS * MAX_KEYS_PER_WORD:
        return rows
    return split_by_likely_match(rows, lookup_df, key, _filter_word_count(n_keys))[0]


def split_by_likely_match(
    rows: DataFrame, lookup_df: DataFrame, key: str, n_words: int
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches and definite non-matches against `lookup_df`, without shuffling them."""
    hash_expr = f"xxhash64({quote(key)}) AS _hash"
    word = f"pmod(_hash >> {6 * BITS_PER_KEY}, {n_words}) AS _word"
    mask = " | ".join(
        f"shiftleft(1L, int(_hash >> {6 * bit} & 63))" for bit in range(BITS_PER_KEY)
    )
    bloom = sql(
        f"SELECT {word}, bit_or({mask}) AS _bits FROM hashes GROUP BY ALL",
        hashes=lookup_df.selectExpr(hash_expr),
    )
    probes = rows.selectExpr("*", hash_expr).selectExpr(
        "* EXCEPT (_hash)", word, f"{mask} AS _mask"
    )
    probed = probes.join(materialize(bloom).hint("broadcast"), "_word", "left")
    may_match = "coalesce(_bits, 0) & _mask = _mask"
    return tuple(
        probed.where(cond).drop("_word", "_mask", "_bits")
        for cond in (may_match, f"NOT ({may_match})")
    )


def _filter_word_count(n_keys: int) -> int:
    return min(n_keys // KEYS_PER_WORD + 1, MAX_WORDS)
