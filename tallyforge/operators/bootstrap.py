"""Bootstrap confidence intervals without resampling rows.

In a Poisson bootstrap each row gets a Poisson(1) weight in each resample. This needs no coordination between
tasks, and a value that occurs n times needs only one draw, since its total weight is Poisson(n).
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyforge.functions.literals import column_list_prefix, literal, names
from tallyforge.functions.numeric import is_finite
from tallyforge.operators.batches import to_numpy, with_batch_columns
from tallyforge.operators.relational import lookup
from tallyforge.runtime import repartition_and_group, materialize_with_total, sql

VALUES_PER_SHARD = 8192
VALUES_PER_STRIP = 128

# Poisson(1) probabilities of 0, 1, 2... quantised to 65,536 steps. A table lookup is much faster than direct sampling.
_UNIT_POISSON_STEPS = np.diff(
    np.round(np.cumsum([0] + [65536 / math.e / math.factorial(k) for k in range(12)]))
)


def mean_intervals(
    df: DataFrame,
    value_col: str,
    by: Sequence[str],
    n_resamples: int = 1000,
    confidence: float = 0.95,
    seed: int = 0,
) -> DataFrame:
    """Return each group's count `n`, exact `total`, and bootstrap percentile interval (`low`, `high`) of the mean."""
    value_counts, n_distinct = materialize_with_total(
        sql(
            f"""
            SELECT struct({names(*by)}) AS grp, double({value_col}) AS x, count(*) AS copies
            FROM df WHERE {is_finite(value_col)} GROUP BY ALL
            """,
            df=df,
        )
    )
    shard_counts = sql(
        f"SELECT grp, ceil(count(*) / {VALUES_PER_SHARD}) AS shards FROM c GROUP BY grp",
        c=value_counts,
    )
    sharded = lookup(value_counts, shard_counts, ["grp"], spread_by=["x"]).selectExpr(
        "grp",
        f"xxhash64({seed}, grp, pmod(xxhash64(x), shards)) AS stream",
        "x",
        "copies",
    )

    def resample_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("x")
        x = to_numpy(shard["x"])
        counts = to_numpy(shard["copies"])
        rng = np.random.default_rng(shard["stream"][0].as_py() % (1 << 64))
        chunks = np.array_split(np.arange(len(x)), len(x) // VALUES_PER_STRIP + 1)
        stats = np.array([x, np.ones(len(x))])
        sums, sizes = sum(
            stats[:, chunk] @ _draw_poisson_counts(rng, counts[chunk], n_resamples)
            for chunk in chunks
        )
        totals = {"grp": shard["grp"][:1], "n": [counts.sum()], "total": [counts @ x]}
        return pa.table(totals | {"sums": [sums], "sizes": [sizes]})

    group_type = value_counts.schema["grp"].dataType.simpleString()
    partial_sums = repartition_and_group(
        sharded, ["grp", "stream"], n_distinct // VALUES_PER_SHARD
    ).applyInArrow(
        resample_shard,
        f"grp {group_type}, n bigint, total double, sums array<double>, sizes array<double>",
    )
    tail_prob = (1 - confidence) / 2
    return sql(
        f"""
        WITH resampled AS (
            SELECT {column_list_prefix(by)} sum(n) AS n, sum(total) AS total, try_divide(sum(part), sum(sizes[i])) AS mean
            FROM (SELECT grp.*, * FROM partial_sums) LATERAL VIEW posexplode(sums) AS i, part
            GROUP BY {column_list_prefix(by)} i
        )
        SELECT {column_list_prefix(by)} max(n) AS n, max(total) AS total,
               percentile(mean, {literal(tail_prob)}) AS low, percentile(mean, {literal(1 - tail_prob)}) AS high
        FROM resampled GROUP BY ALL
        """,
        partial_sums=partial_sums,
    )


def rate_intervals(
    counts: DataFrame,
    keys: Sequence[str],
    n_resamples: int = 1000,
    confidence: float = 0.95,
    seed: int = 0,
) -> DataFrame:
    """Add a bootstrap percentile interval (`low`, `high`) for each group's success `rate` over its `n` rows.

    The number of successes in a resample of a 0/1 column is binomial, so the counts alone give the exact bootstrap.
    """
    tail_prob = (1 - confidence) / 2

    def compute_intervals(*columns: pa.Array) -> np.ndarray:
        groups = zip(*(column.to_pylist() for column in columns))
        rates = [
            np.random.default_rng(key_hash % (1 << 64)).binomial(n, p, n_resamples) / n
            for key_hash, n, p in groups
        ]
        return np.quantile(rates, [tail_prob, 1 - tail_prob], axis=1)

    inputs = [f"xxhash64({seed}, {names(*keys)})", "n", "rate"]
    return with_batch_columns(
        counts,
        compute_intervals,
        inputs,
        "low double, high double",
        batch_rows=VALUES_PER_STRIP,
    )


def poisson_bootstrap_weights(lots: np.ndarray, seed: Sequence[int]) -> np.ndarray:
    """Return each row's Poisson(1) weight, determined only by `seed` and the row's 64-bit key hash in `lots`."""
    multiplier = np.random.default_rng(seed).integers(1 << 64, dtype=np.uint64) | 1
    return np.searchsorted(
        _UNIT_POISSON_STEPS.cumsum(), lots.view(np.uint64) * multiplier >> 48, "right"
    ).astype(float)


def _draw_poisson_counts(
    rng: np.random.Generator, counts: np.ndarray, n_resamples: int
) -> np.ndarray:
    """Sample the number of times each value appears in each resample."""
    unit_quantiles = np.arange(len(_UNIT_POISSON_STEPS), dtype=np.uint8).repeat(
        _UNIT_POISSON_STEPS.astype(int)
    )
    draws = unit_quantiles.take(
        rng.integers(65536, size=(len(counts), n_resamples))
    ).astype(float)
    draws[counts > 1] = rng.poisson(
        counts[counts > 1, None], ((counts > 1).sum(), n_resamples)
    )
    return draws
