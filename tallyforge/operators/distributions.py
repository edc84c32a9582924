"""Distribution analysis: box plot statistics, outliers, histograms, density estimation and normality testing."""

import math
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame

from tallyforge.functions.literals import column_list_prefix, literal, names, quote
from tallyforge.functions.numeric import is_below, is_finite
from tallyforge.operators.profiling import aggregate_per_column, unpivot_numbers
from tallyforge.operators.quantiles import quantiles
from tallyforge.operators.relational import lookup
from tallyforge.runtime import create_local_df, sql

EPSILON = 1e-12
# Beyond this many bandwidths the normal density underflows to exactly zero.
KERNEL_CUTOFF = 39
OUTSIDE_FENCES = (
    f"({is_below('value', 'low_fence')} OR {is_below('high_fence', 'value')})"
)


def tukey_fences(
    df: DataFrame, value: str, by: Sequence[str], iqr_multiplier: float = 1.5
) -> DataFrame:
    """Compute each group's exact quartiles and Tukey's fences, `iqr_multiplier` IQRs below Q1 and above Q3."""
    margin = f"{literal(iqr_multiplier)} * (q3 - q1)"
    return quantiles(df, value, by, {"q1": 0.25, "q2": 0.5, "q3": 0.75}).selectExpr(
        "*", f"q1 - {margin} AS low_fence", f"q3 + {margin} AS high_fence"
    )


def box_statistics(df: DataFrame, column: str, by: Sequence[str]) -> DataFrame:
    """Compute each group's quartiles, whiskers (the most extreme values within Tukey's fences) and outlier count."""
    values_df = df.where(is_finite(quote(column))).selectExpr(
        *map(quote, by), f"{quote(column)} AS value"
    )
    value_counts = values_df.groupBy(*by, "value").count()
    return sql(
        f"""
        SELECT {names(*by)}, n, q1, q2, q3,
               min(value) FILTER (WHERE NOT {OUTSIDE_FENCES}) AS whisker_low,
               max(value) FILTER (WHERE NOT {OUTSIDE_FENCES}) AS whisker_high,
               sum(if({OUTSIDE_FENCES}, count, 0)) AS n_outside
        FROM fenced GROUP BY ALL
        """,
        fenced=lookup(
            value_counts,
            tukey_fences(values_df, "value", by),
            by,
            spread_by=["value"],
            how="inner",
        ),
    )


def find_outliers(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Return one row per column and key whose `value` is outside that column's Tukey fences."""
    cells = unpivot_numbers(df, columns, [key])
    with_fences = lookup(
        cells,
        tukey_fences(cells, "value", ["column_name"]),
        ["column_name"],
        [key],
        how="inner",
    )
    return with_fences.where(OUTSIDE_FENCES).select(
        "column_name", key, "value", "low_fence", "high_fence"
    )


def histograms(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str],
    skew_limit: float = 2.0,
    bins_per_decade: int = 10,
) -> DataFrame:
    """Count the non-negative values of each column by group and bin.

    Bins have unit width, or are evenly spaced in log10(x + 1) when a column's adjusted sample skewness is
    beyond `skew_limit` in either direction.
    """
    cells = unpivot_numbers(df, columns, by).where("value >= 0")
    scales = sql(
        f"""
        SELECT column_name, if(n > 2 AND varies, moment_skew * sqrt(n * (n - 1)) / (n - 2), NULL) AS skew,
               coalesce(skew > {literal(skew_limit)} OR skew <= {literal(-skew_limit)}, false) AS log_scale
        FROM (
            SELECT column_name, double(count(*)) AS n, min(value) < max(value) AS varies,
                   skewness(value) AS moment_skew
            FROM cells GROUP BY ALL
        )
        """,
        cells=cells,
    )
    return sql(
        f"""
        SELECT column_name, {column_list_prefix(by)}
               floor(if(log_scale, {bins_per_decade} * log10(value + 1) + 1e-9, value)) AS bin_no,
               count(*) AS n, skew, log_scale
        FROM scaled GROUP BY ALL
        """,
        scaled=lookup(cells, scales, ["column_name"], spread_by=["value"]),
    )


def freedman_diaconis_edges(
    df: DataFrame, column: str, max_bins: int = 50
) -> list[float]:
    """Compute equal-width bin edges over the range of finite values using the Freedman-Diaconis rule (1981).

    Falls back to the square-root rule when the IQR is zero. Returns no edges for fewer than two distinct values.
    """
    pooled = df.selectExpr("0 AS pool", quote(column))
    stats = quantiles(
        pooled,
        quote(column),
        ["pool"],
        {"least": 0.0, "q1": 0.25, "q3": 0.75, "most": 1.0},
    ).first()
    if stats is None or stats.least == stats.most:
        return []
    width = 2 * (stats.q3 - stats.q1) * stats.n ** (-1 / 3)
    n_bins = math.ceil(
        min(
            (stats.most - stats.least) / width if width else math.isqrt(stats.n),
            max_bins,
        )
    )
    return [
        *(stats.least + i * (stats.most - stats.least) / n_bins for i in range(n_bins)),
        stats.most,
    ]


def histogram(df: DataFrame, column: str, edges: Sequence[float]) -> DataFrame:
    """Return `bin_no`, `low`, `high`, the count `n` and `density` for each bin, including empty bins.

    `edges` must be strictly increasing. Bins are half-open, [low, high), except for the last, which includes its
    upper edge. Out-of-range values are ignored.
    """
    if any(low >= high for low, high in pairwise(edges)):
        raise ValueError(f"the edges must rise: {edges}")
    bins = [
        (bin_no, float(low), float(high))
        for bin_no, (low, high) in enumerate(pairwise(edges))
    ]
    value = quote(column)
    when_clauses = "".join(
        f"WHEN {is_below(value, literal(edge))} THEN {bin_no - 1} "
        for bin_no, edge, _ in bins
    )
    last_edge = literal(bins[-1][2] if bins else None)
    return sql(
        f"""
        WITH counted AS (
            SELECT CASE {when_clauses} WHEN NOT {is_below(last_edge, value)} THEN {len(bins) - 1} END AS bin_no, count(*) AS found
            FROM df WHERE {is_finite(value)} GROUP BY 1
        )
        SELECT bin_no, low, high, coalesce(found, 0) AS n,
               coalesce(found / (high - low) / sum(found) OVER (), 0) AS density
        FROM bins LEFT JOIN counted USING (bin_no)
        """,
        df=df,
        bins=create_local_df(
            df.sparkSession, bins, "bin_no int, low double, high double"
        ),
    )


def kernel_density(
    df: DataFrame, column: str, n_points: int = 200, margin: float = 3.0
) -> DataFrame:
    """Compute a Gaussian kernel density estimate, using Scott's rule for the bandwidth.

    The grid extends `margin` bandwidths past each end of the data. Duplicate values are pre-aggregated, and each
    distinct value contributes only to the grid points within the kernel cutoff.
    """
    values_df = df.where(is_finite(quote(column))).selectExpr(
        f"double({quote(column)}) AS x"
    )
    n, stddev, min_value, max_value = values_df.selectExpr(
        "count(*)", "stddev_samp(x)", "min(x)", "max(x)"
    ).first()
    if min_value == max_value:
        return create_local_df(
            df.sparkSession,
            [],
            "point_no int, value double, density double, bandwidth double",
        )
    bw = stddev * n**-0.2
    grid_min = min_value - margin * bw
    grid_max = max_value + margin * bw
    start = literal(grid_min)
    step = literal((grid_max - grid_min) / (n_points - 1))
    bandwidth = literal(bw)
    return sql(
        f"""
        WITH contributions AS (
            SELECT point_no, copies * exp(-pow(({start} + point_no * {step} - x) / {bandwidth}, 2) / 2) AS mass
            FROM (SELECT x, count(*) AS copies FROM observed GROUP BY x)
            LATERAL VIEW explode(sequence(
                greatest(floor((x - {KERNEL_CUTOFF} * {bandwidth} - {start}) / {step}), 0),
                least(ceil((x + {KERNEL_CUTOFF} * {bandwidth} - {start}) / {step}), {n_points - 1})
            )) AS point_no
            UNION ALL
            SELECT explode(sequence(0L, {n_points - 1})), 0D
        ), curve AS (
            SELECT point_no, sum(mass) / {literal(n * bw * math.sqrt(2 * math.pi))} AS density
            FROM contributions GROUP BY point_no
        )
        SELECT int(point_no) AS point_no, {start} + point_no * {step} AS value,
               if(density < {literal(EPSILON)}, 0D, density) AS density, {bandwidth} AS bandwidth
        FROM curve
        """,
        observed=values_df,
    )


def normality(
    df: DataFrame, columns: Sequence[str], significance: float = 0.05
) -> DataFrame:
    """Run the D'Agostino-Pearson omnibus test on each column, computing the moments in a single scan.

    The two z-scores follow D'Agostino, Belanger and D'Agostino (1990). The result is null for a column that is
    constant or has fewer than eight values.
    """
    testable = "count({x}) >= 8 AND min({x}) < max({x})"
    moments = {
        "n": "count({x})",
        "m": f"if({testable}, double(count({{x}})), NULL)",
        "skew": f"if({testable}, skewness({{x}}), NULL)",
        "kurt": f"if({testable}, kurtosis({{x}}), NULL)",
    }
    return sql(
        f"""
        WITH constants AS (
            SELECT *,
                   skew * sqrt((m + 1) * (m + 3) / (6 * (m - 2))) AS scaled_skew,
                   sqrt(6 * (m * m + 27 * m - 70) * (m + 1) * (m + 3)
                        / ((m - 2) * (m + 5) * (m + 7) * (m + 9)) - 2) - 1 AS w_squared,
                   (kurt + 6 / (m + 1))
                       / sqrt(24 * m * (m - 2) * (m - 3) / (pow(m + 1, 2) * (m + 3) * (m + 5))) AS scaled_kurt,
                   6 * (m * m - 5 * m + 2) / ((m + 7) * (m + 9))
                       * sqrt(6 * (m + 3) * (m + 5) / (m * (m - 2) * (m - 3))) AS kurt_skew,
                   6 + 8 / kurt_skew * (2 / kurt_skew + sqrt(1 + 4 / pow(kurt_skew, 2))) AS shape
            FROM moments
        ), tested AS (
            SELECT *,
                   asinh(scaled_skew * sqrt((w_squared - 1) / 2)) / sqrt(ln(w_squared) / 2) AS skew_z,
                   (1 - 2 / (9 * shape) - cbrt(try_divide(1 - 2 / shape, 1 + scaled_kurt * sqrt(2 / (shape - 4)))))
                       / sqrt(2 / (9 * shape)) AS kurt_z,
                   skew_z * skew_z + kurt_z * kurt_z AS k2
            FROM constants
        )
        SELECT column_name, n, skew, kurt, k2,
               if(exp(-k2 / 2) < {literal(EPSILON)}, 0D, exp(-k2 / 2)) AS p_value,
               p_value >= {literal(significance)} AS is_normal
        FROM tested
        """,
        moments=aggregate_per_column(df, columns, moments),
    )
