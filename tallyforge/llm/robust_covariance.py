"""Minimum covariance determinant (MCD) estimation for many cohorts at once, in pure Spark SQL.

The estimate is the mean and covariance of the fixed-size subset of a cohort with the smallest covariance determinant.
The search uses concentration steps (Rousseeuw and Van Driessen, 1999), each of which refits on the points nearest to
the previous fit, from two deterministic initializations: all points, and the points nearest to the median.

Each step is a single aggregation over all points. Moments are summed in narrow distance buckets, so a cohort is never
sorted or collected into one task, and the bucket at the support cutoff gets partial weight. Every covariance is
regularized by adding the identity matrix (Boudt et al., 2020), so features should be scaled to make a difference of 1
insignificant. This keeps the estimate defined for tiny cohorts and for features that are mostly constant in a cohort.
"""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallyforge.operators.relational import LookupTable, concat, top_per_group
from tallyforge.runtime import materialize, sql

# Distance buckets per unit of log(1 + squared distance).
SHELLS = 64

# A fit converges once a step lowers its log-determinant by less than this. All fits do, as it cannot fall below zero.
TOLERANCE = 0.002


@dataclass(frozen=True)
class RobustFit:
    """Per-cohort estimates: the mean `m<i>`, the covariance's Cholesky factor `l<i>_<j>`, and its `log_determinant`."""

    estimates: DataFrame
    dimensions: int

    def with_distance(self, points: DataFrame) -> DataFrame:
        """Add the squared Mahalanobis `distance` to points with the `fit` input schema. Unknown cohorts get null."""
        joined = LookupTable(self.estimates, ["cohort"]).attach_to(points, ["lot"])
        return _with_mahalanobis_distance(joined, self.dimensions).select(
            *points.columns, "distance"
        )

    def shrunk(self, weights: DataFrame) -> "RobustFit":
        """Shrink each `cohort`'s mean and covariance toward its `parent`'s. `weight` is the cohort's own weight."""
        axes = range(self.dimensions)
        cells = _lower_triangle_indices(self.dimensions)
        sources = weights.selectExpr(
            "cohort AS own",
            "stack(2, cohort, weight, parent, 1 - weight) AS (cohort, weight)",
        )
        covariances = {
            f"c{i}_{j}": " + ".join(f"l{i}_{k} * l{j}_{k}" for k in range(j + 1))
            for i, j in cells
        }
        terms = {f"m{i}": f"m{i}" for i in axes} | covariances
        shrunk_estimates = sql(
            f"""
            SELECT own AS cohort, {_cholesky_columns(self.dimensions, "c{i}_{j}")}
            FROM (
                SELECT own, {", ".join(f"sum(weight * ({term})) AS {name}" for name, term in terms.items())}
                FROM parts GROUP BY own
            )
            """,
            parts=LookupTable(self.estimates, ["cohort"]).attach_to(
                sources, ["own"], "inner"
            ),
        )
        return RobustFit(shrunk_estimates, self.dimensions)


def fit(points: DataFrame, dimensions: int, support: float = 0.75) -> RobustFit:
    """Fit materialized points with a `cohort`, features `x0`, `x1`, ..., and a salt `lot` that varies within a cohort.

    Points are weighted by their positive `mass`, or equally if that column is absent.
    """
    if not 0.5 <= support < 1:
        raise ValueError(f"the support must lie in [0.5, 1), not at {support}")
    points = (
        points if "mass" in points.columns else points.selectExpr("*", "1D AS mass")
    )
    # Rounding bounds the number of counters the median needs, regardless of cohort size.
    medians = ", ".join(f"median(round(x{i}, 1)) AS m{i}" for i in range(dimensions))
    identity = ", ".join(
        f"{int(i == j)}D AS l{i}_{j}" for i, j in _lower_triangle_indices(dimensions)
    )
    initial_fits = sql(
        f"""
        SELECT *, explode(array('median', 'all')) AS start
        FROM (SELECT cohort, {medians}, {identity}, double(NULL) AS log_determinant FROM points GROUP BY cohort)
        """,
        points=points,
    )
    active = LookupTable(initial_fits, ["cohort"])
    converged = []
    while active.bytes or not converged:
        fits = materialize(
            _concentration_step(
                active.attach_to(points, ["lot"], "inner"), dimensions, support
            )
        )
        converged.append(fits.where("has_settled"))
        active = LookupTable(fits.where("NOT has_settled"), ["cohort"])
    best_fits = top_per_group(
        concat(*converged), ["cohort"], "round(log_determinant, 9), start", 1
    )
    return RobustFit(best_fits.drop("start", "has_settled", "place"), dimensions)


def chi_square_quantile(probability: float, dof: int) -> float:
    """Return the chi-square quantile: the squared distance covering this fraction of normally distributed points."""
    low, high = 0.0, 10.0 * dof + 100
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if _chi_square_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high


def _chi_square_cdf(distance: float, dof: int) -> float:
    shapes = (dof / 2 + term for term in range(200 + 10 * dof))
    return sum(
        math.exp(shape * math.log(distance / 2) - distance / 2 - math.lgamma(shape + 1))
        for shape in shapes
    )


def _lower_triangle_indices(dimensions: int) -> list[tuple[int, int]]:
    return [(i, j) for i in range(dimensions) for j in range(i + 1)]


def _cholesky_columns(dimensions: int, covariance_template: str) -> str:
    """Build the SELECT list for an estimate from a SQL template for covariance entry `{i}`, `{j}`."""

    def cholesky(i: int, j: int) -> str:
        residual = covariance_template.format(i=i, j=j) + "".join(
            f" - l{i}_{k} * l{j}_{k}" for k in range(j)
        )
        return f"sqrt({residual})" if i == j else f"({residual}) / l{j}_{j}"

    axes = range(dimensions)
    factor = (
        f"{cholesky(i, j)} AS l{i}_{j}" for i, j in _lower_triangle_indices(dimensions)
    )
    log_determinant = (
        f"2 * ln({' * '.join(f'l{i}_{i}' for i in axes)}) AS log_determinant"
    )
    return ", ".join([*(f"m{i}" for i in axes), *factor, log_determinant])


def _with_mahalanobis_distance(joined: DataFrame, dimensions: int) -> DataFrame:
    """Whiten each point by forward substitution with its fit's Cholesky factor, and add the squared norm."""
    whitened = [
        f"(x{i} - m{i}{''.join(f' - l{i}_{j} * z{j}' for j in range(i))}) / l{i}_{i} AS z{i}"
        for i in range(dimensions)
    ]
    return joined.selectExpr(
        "*",
        *whitened,
        " + ".join(f"z{i} * z{i}" for i in range(dimensions)) + " AS distance",
    )


def _concentration_step(
    joined: DataFrame, dimensions: int, support: float
) -> DataFrame:
    """Compute the next fit for each cohort and initialization from points joined to the current fit."""
    axes = range(dimensions)
    cells = _lower_triangle_indices(dimensions)
    terms = {f"m{i}": f"x{i}" for i in axes} | {
        f"p{i}_{j}": f"x{i} * x{j}" for i, j in cells
    }
    # Trimming underestimates the covariance of a normal distribution; the consistency factor corrects this bias.
    consistency_factor = support / _chi_square_cdf(
        chi_square_quantile(support, dimensions), dimensions + 2
    )
    covariance_template = (
        f"{consistency_factor}D * " + "(p{i}_{j} - m{i} * m{j}) + int({i} = {j})"
    )
    return sql(
        f"""
        WITH shells AS (
            SELECT cohort, start, log_determinant AS previous, floor({SHELLS} * log1p(distance)) AS shell,
                   count(*) AS n_points, sum(mass) AS n,
                   {", ".join(f"sum(mass * {term}) / sum(mass) AS {name}" for name, term in terms.items())}
            FROM measured GROUP BY ALL
        ), weighted AS (
            SELECT *, ceil(if(start = 'all' AND previous IS NULL, 1, {support}) * sum(n_points) OVER whole)
                          * (sum(n) OVER whole / sum(n_points) OVER whole) AS wanted,
                   sum(n) OVER (PARTITION BY cohort, start ORDER BY shell) - n AS nearer
            FROM shells WINDOW whole AS (PARTITION BY cohort, start)
        ), moments AS (
            SELECT cohort, start, previous,
                   {", ".join(f"sum({name} * least(n, wanted - nearer) / wanted) AS {name}" for name in terms)}
            FROM weighted WHERE nearer < wanted GROUP BY ALL
        )
        SELECT cohort, start, {_cholesky_columns(dimensions, covariance_template)},
               coalesce(previous - log_determinant < {TOLERANCE}, false) AS has_settled
        FROM moments
        """,
        measured=_with_mahalanobis_distance(joined, dimensions),
    )
