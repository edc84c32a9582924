"""URL allowlist and blocklist filtering by host and path, using a Bloom filter cascade instead of a join.

Rules are keyed by `host + path`. A URL's lookup keys combine its host suffixes with its path prefixes, limited to the
lengths that occur in the rules. The cascade is built over the keys of all URLs, so matching is exact and needs no
shuffle of the pages, and a host that dominates the corpus causes no skew.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyforge.functions.literals import array, is_in, literal, quote
from tallyforge.llm.bloom_cascade import Level, build_cascades, hash_key, is_listed
from tallyforge.llm.rows import unnest_columns, nest_columns, map_column
from tallyforge.operators.batches import to_list_array
from tallyforge.runtime import collect_at_most, materialize, materialize_with_total

# At most 6 bytes per rule are broadcast, even for a universe of 10^14 keys. Longer lists take several passes.
RULES_PER_PASS = 8_000_000
MAX_RULE_SHAPES = 10_000
KEYS_PER_BATCH = 1 << 18

# In order of precedence among rules of equal length.
VERDICTS = ("block", "allow")

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER = "abcdefghijklmnopqrstuvwxyz"


def classify_urls(
    df: DataFrame,
    rules_df: DataFrame,
    url: str = "url",
    default: str = "allow",
    keep: Sequence[str] | None = None,
    rules_per_pass: int = RULES_PER_PASS,
) -> DataFrame:
    """Match URLs against `rules_df` (host, path, verdict), adding `host`, `path`, the matched `rule` and `verdict`.

    The host runs from the first `://` to `/`, `?` or `#` and is ASCII-lowercased. The path runs from there to `?`
    or `#`. Both are empty if the URL is null or has no `://`. A rule matches its host and all subdomains when its path
    is a prefix of the URL's. The longest rule takes precedence, with ties broken by longer host, then by `block`.
    If no rule matches, `rule` is null and the verdict is `default`.

    A null rule path is treated as empty. Invalid rules are ignored: those with a missing host, a slash in the host,
    a non-empty path without a leading slash, or a verdict other than `allow` or `block`.
    Empty input returns an empty DataFrame.
    """
    valid_rules_df, n_rules = materialize_with_total(_prepare_rules(rules_df))
    rule_shapes = collect_at_most(
        valid_rules_df.select("labels", "path_length").distinct(),
        MAX_RULE_SHAPES,
        "sizes of rules",
    )
    url_parts = [
        f"coalesce(regexp_extract({quote(url)}, '://([^/?#]*)([^?#]*)', {group}), '')"
        for group in (1, 2)
    ]
    pages_df = nest_columns(
        df, keep, host=_ascii_lower(url_parts[0]), path=url_parts[1]
    ).selectExpr("*", f"{_lookup_keys(rule_shapes)} AS keys")

    classified_df = pages_df.selectExpr(
        "*", f"bigint(size(keys)) * {len(VERDICTS)} AS best"
    )
    n_passes = math.ceil(n_rules / rules_per_pass)
    for pass_idx in range(n_passes):
        pass_rules_df = valid_rules_df.where(
            f"pmod(xxhash64(key), {n_passes}) = {pass_idx}"
        )
        rules_by_verdict = [
            pass_rules_df.where(f"verdict = '{verdict}'") for verdict in VERDICTS
        ]
        cascades = build_cascades(
            rules_by_verdict, pages_df.selectExpr("explode(keys) AS key")
        )
        classified_df = _update_best_match(
            materialize(classified_df) if pass_idx else classified_df, cascades
        )
    rule = f"get(keys, int(best DIV {len(VERDICTS)}))"
    verdict = f"if({rule} IS NULL, {literal(default)}, {literal(VERDICTS)}[best % {len(VERDICTS)}])"
    return unnest_columns(classified_df, "host", "path", rule=rule, verdict=verdict)


def _ascii_lower(expr: str) -> str:
    return f"translate({expr}, '{UPPER}', '{LOWER}')"


def _prepare_rules(rules_df: DataFrame) -> DataFrame:
    return (
        rules_df.selectExpr(
            f"{_ascii_lower('host')} AS host", "coalesce(path, '') AS path", "verdict"
        )
        .where(
            f"host != '' AND host NOT LIKE '%/%' AND left(path, 1) IN ('', '/') AND {is_in('verdict', VERDICTS)}"
        )
        .selectExpr(
            "host || path AS key",
            "verdict",
            "size(split(host, '[.]')) AS labels",
            "length(path) AS path_length",
        )
    )


def _lookup_keys(rule_shapes: Sequence[tuple[int, int]]) -> str:
    """Build a SQL expression for a URL's lookup keys in precedence order, given (label count, path length) pairs."""
    shapes_expr = array(
        f"named_struct('labels', {n_labels}, 'prefix', {path_length})"
        for n_labels, path_length in sorted(rule_shapes)
    )
    filtered_expr = f"filter(cast({shapes_expr} AS array<struct<labels: int, prefix: int>>), s -> s.prefix <= length(path))"
    key_expr = "substring_index(host, '.', -s.labels) || left(path, s.prefix)"
    ranked_expr = f"transform({filtered_expr}, s -> named_struct('length', length({key_expr}), 'prefix', -s.prefix, 'key', {key_expr}))"
    return f"array_distinct(sort_array({ranked_expr}, false).key)"


def _update_best_match(pages_df: DataFrame, cascades: list[list[Level]]) -> DataFrame:
    """Probe the cascades and update `best`, the index of each page's first matching (key, verdict) pair so far."""
    broadcast_cascades = pages_df.sparkSession.sparkContext.broadcast(cascades)

    def probe_cascades(batch: pa.RecordBatch) -> list[pa.Array]:
        hashes = batch["hashes"].flatten()
        counts = np.asarray(batch["hashes"].value_lengths())
        return [
            to_list_array(is_listed(levels, hashes), counts)
            for levels in broadcast_cascades.value
        ]

    hashed_df = pages_df.selectExpr(
        "*", f"transform(keys, key -> {hash_key('key')}) AS hashes"
    )
    flags_schema = ", ".join(f"{verdict} array<boolean>" for verdict in VERDICTS)
    match_exprs = (
        f"(array_position(array_append({verdict}, true), true) - 1) * {len(VERDICTS)} + {verdict_idx}"
        for verdict_idx, verdict in enumerate(VERDICTS)
    )
    probed_df = map_column(
        hashed_df, "hashes", probe_cascades, flags_schema, KEYS_PER_BATCH
    )
    return probed_df.selectExpr(
        "carried",
        "host",
        "path",
        "keys",
        f"least(best, {', '.join(match_exprs)}) AS best",
    )
