"""Missing value handling: per-column treatment reports and imputation from similar rows."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame

from tallyforge.functions.literals import (
    column_list_prefix,
    literal,
    names,
    quote,
    recode,
)
from tallyforge.functions.numeric import finite
from tallyforge.operators.ordering import running_totals
from tallyforge.operators.profiling import frequent_values, aggregate_per_column
from tallyforge.operators.quantiles import quantiles
from tallyforge.operators.relational import LookupTable, concat, lookup
from tallyforge.runtime import materialize, sql

# Each median search step splits the donor cells into this many buckets, until few enough cells remain to join.
FAN_OUT = 32
JOINED_CELLS = 256


def missing_report(
    df: DataFrame,
    treatments: Mapping[str, str],
    train: str,
    test: str,
    drop_at: float = 0.25,
) -> DataFrame:
    """Report each column's missing values in the `train` and `test` rows, and the resulting `treatment`.

    A column is marked 'drop' if its missing fraction in the training rows is at least `drop_at`, and 'keep' if it has
    no missing values. Otherwise its entry in `treatments` applies.
    """
    aggregates = {}
    for subset, condition in (("train", train), ("test", test)):
        missing_count = f"count_if(({condition}) AND {{x}} IS NULL)"
        aggregates[f"{subset}_missing"] = missing_count
        aggregates[f"{subset}_share"] = (
            f"try_divide({missing_count}, count_if({condition}))"
        )
    return aggregate_per_column(df, list(treatments), aggregates).selectExpr(
        "*",
        f"""CASE WHEN train_share >= {literal(drop_at)} THEN 'drop'
                 WHEN train_missing + test_missing = 0 THEN 'keep'
                 ELSE {recode("column_name", treatments)} END AS treatment""",
    )


@dataclass(frozen=True)
class Peers:
    """Criteria for selecting the donor rows (peers) used to impute a row's missing value.

    A peer satisfies the `among` condition, matches the row on the `same` columns (nulls never match), and has a
    `near` value whose offset from the row's is between `lower` and `upper`. The range check is skipped if the row
    has no finite `near` value. A bound of None leaves that side unbounded.
    """

    among: str
    same: tuple[str, ...]
    near: str
    lower: float | None = -10.0
    upper: float | None = 10.0


@dataclass(frozen=True)
class PeerFills:
    """Fill values for one column, computed once per probe (a distinct combination of `same` and `near` values)."""

    column: str
    peers: Peers
    by_probe: LookupTable

    def fill(self, df: DataFrame, key: str) -> DataFrame:
        """Impute the column's nulls and add the peer count as `n_peers` (null for rows that already had a value)."""
        column = quote(self.column)
        keyed = df.selectExpr(
            "*",
            f"struct({column_list_prefix(self.peers.same)} {_near_value_expr(self.peers)} AS near) AS probe",
        )
        joined = self.by_probe.attach_to(keyed, spread_by=[key])
        output_exprs = {name: quote(name) for name in df.columns} | {
            self.column: f"coalesce({column}, fill)",
            "n_peers": f"if({column} IS NULL, coalesce(peer_count, 0), NULL)",
        }
        return joined.selectExpr(
            *(f"{expr} AS {quote(name)}" for name, expr in output_exprs.items())
        )


def count_donors(df: DataFrame, column: str, peers: Peers) -> DataFrame:
    """Count donor rows per cell (a distinct combination of `same`, `near` and `column` values).

    Donors without a finite `near` value get NaN in `at`, which sorts above infinity.
    """
    not_null_filter = " AND ".join(
        f"{quote(name)} IS NOT NULL" for name in (*peers.same, column)
    )
    return sql(
        f"""
        SELECT {column_list_prefix(peers.same)} coalesce({_near_value_expr(peers)}, double('nan')) AS at, {quote(column)} AS value,
               count(*) AS copies
        FROM df WHERE ({peers.among}) AND {not_null_filter} GROUP BY ALL
        """,
        df=df,
    )


def peer_modes(
    df: DataFrame, column: str, peers: Peers, donors: DataFrame | None = None
) -> PeerFills:
    """Compute the mode among the peers of each row with a missing value, breaking ties by the smallest value.

    Peers come from `df` unless `donors` provides the output of `count_donors` for another table.
    """
    cells = (
        count_donors(df, column, peers) if donors is None else donors
    ).withColumnRenamed("value", "unit")
    levels = cells.select(*peers.same, "unit").distinct()
    candidates = lookup(
        _probes(df, column, peers), levels, peers.same, spread_by=["near"], how="inner"
    )
    modes = sql(
        f"""
        SELECT struct({column_list_prefix(peers.same)} near) AS probe, sum(in_band) AS peer_count,
               min_by(unit, struct(-in_band, unit)) AS fill
        FROM counts GROUP BY {column_list_prefix(peers.same)} near
        """,
        counts=_count_in_bands(cells, candidates, peers),
    )
    return PeerFills(column, peers, LookupTable(modes, ["probe"]))


def peer_medians(
    df: DataFrame, column: str, peers: Peers, donors: DataFrame | None = None
) -> PeerFills:
    """Compute the exact median among the peers of each row with a missing value. See `peer_modes` for `donors`.

    Each group's donor cells are ranked by value and split into a fixed number of buckets (`unit`). Counting a probe's
    peers per bucket locates the bucket containing its median, which is then split again. Finally, the probe is joined
    to the few cells in the last bucket. Each step produces a fixed number of rows per probe, and the number of steps
    is logarithmic in the number of cells.
    """
    key_prefix = column_list_prefix(peers.same)
    cells = (count_donors(df, column, peers) if donors is None else donors).selectExpr(
        "*", "1 AS cell"
    )
    cells = materialize(running_totals(cells, peers.same, ["value", "at"], ["cell"]))
    max_cells = cells.selectExpr("coalesce(max(cell_total), 1)").first()[0]
    depth = next(
        depth for depth in count(1) if max_cells <= JOINED_CELLS * FAN_OUT**depth
    )
    candidates = _probes(df, column, peers).selectExpr(
        "*", "0L AS unit", "0L AS earlier", "bigint(NULL) AS n"
    )
    for level in reversed(range(depth)):
        buckets = cells.selectExpr(
            "*",
            f"cell_before DIV {math.ceil(max_cells / FAN_OUT**depth) * FAN_OUT**level} AS unit",
        )
        split_expr = f"explode(sequence(unit * {FAN_OUT}, unit * {FAN_OUT} + {FAN_OUT - 1})) AS unit"
        candidates = sql(
            f"""
            WITH placed AS (
                SELECT {key_prefix} near, low, high, unit, in_band, coalesce(n, sum(in_band) OVER parent) AS n,
                       earlier - in_band + sum(in_band) OVER so_far AS earlier
                FROM counts
                WINDOW parent AS (PARTITION BY {key_prefix} near, unit DIV {FAN_OUT}),
                       so_far AS (PARTITION BY {key_prefix} near, unit DIV {FAN_OUT} ORDER BY unit)
            )
            SELECT * EXCEPT (in_band) FROM placed WHERE earlier <= n DIV 2 AND earlier + in_band > (n - 1) DIV 2
            """,
            counts=_count_in_bands(
                buckets, candidates.selectExpr("* EXCEPT (unit)", split_expr), peers
            ),
        )
    medians = sql(
        f"""
        WITH ranked AS (
            SELECT {key_prefix} near, n, value, copies,
                   earlier + sum(copies) OVER (PARTITION BY {key_prefix} near, unit ORDER BY value, at) AS through
            FROM paired WHERE at >= low AND at <= high
        )
        SELECT struct({key_prefix} near) AS probe, n AS peer_count,
               (min(value) FILTER (WHERE through > (n - 1) DIV 2)
                + max(value) FILTER (WHERE through - copies <= n DIV 2)) / 2 AS fill
        FROM ranked GROUP BY {key_prefix} near, n
        """,
        paired=lookup(
            candidates, buckets, [*peers.same, "unit"], spread_by=["near"], how="inner"
        ),
    )
    return PeerFills(column, peers, LookupTable(medians, ["probe"]))


@dataclass(frozen=True)
class Cohorts:
    """Defines cohorts by the `same` columns (nulls never match), plus `detail` when its value is frequent.

    A `detail` value is frequent if it occurs in more than `frequent_above` rows satisfying the `counted` condition.
    Rows with an infrequent or null `detail` fall back to the cohort of all rows sharing their `same` values.
    """

    same: Sequence[str]
    detail: str
    frequent_above: int
    counted: str = "true"


def cohort_medians(
    train: DataFrame, column: str, cohorts: Cohorts
) -> tuple[DataFrame, DataFrame]:
    """Return the frequent `detail` values and the exact median of the column's finite values per cohort."""
    frequent = frequent_values(
        train.where(cohorts.counted), cohorts.detail, cohorts.frequent_above
    )
    details = LookupTable(
        frequent.toDF("_detail").selectExpr("*", "_detail AS frequent_detail"),
        ["_detail"],
    )
    group_keys = list(map(quote, cohorts.same))
    valid_rows = train.where(
        " AND ".join(f"{expr} IS NOT NULL" for expr in (*group_keys, quote(column)))
    ).selectExpr(
        f"{_struct_expr(group_keys)} AS same",
        f"{quote(cohorts.detail)} AS _detail",
        f"{quote(column)} AS value",
    )
    donors = sql(
        """
        SELECT struct(same, detail) AS _cohort, value
        FROM detailed LATERAL VIEW explode(array_distinct(array(frequent_detail, NULL))) AS detail
        """,
        detailed=details.attach_to(valid_rows, ["same", "value"]),
    )
    return details.rows, quantiles(donors, "value", ["_cohort"], {"fill": 0.5}).drop(
        "n"
    )


def with_cohort_median(
    df: DataFrame,
    same: Sequence[str],
    detail: str,
    details: DataFrame,
    medians: DataFrame,
    spread_by: Sequence[str],
) -> DataFrame:
    """Add `frequent_detail` and `fill` from `cohort_medians`, joining on the `same` and `detail` expressions."""
    with_detail = lookup(
        df.selectExpr("*", f"{detail} AS _detail"), details, ["_detail"], spread_by
    )
    keyed = with_detail.selectExpr(
        "*",
        f"struct({_struct_expr(same)} AS same, frequent_detail AS detail) AS _cohort",
    )
    return lookup(keyed, medians, ["_cohort"], spread_by).drop("_cohort", "_detail")


def _struct_expr(values: Sequence[str]) -> str:
    return f"struct({', '.join(f'{value} AS _{i}' for i, value in enumerate(values or ['0']))})"


def _near_value_expr(peers: Peers) -> str:
    return f"double({finite(quote(peers.near))})"


def _probes(df: DataFrame, column: str, peers: Peers) -> DataFrame:
    """Return the distinct probes, each with the `low` and `high` bounds of its peer range."""
    lower = literal(-math.inf if peers.lower is None else float(peers.lower))
    upper = literal(math.inf if peers.upper is None else float(peers.upper))
    return sql(
        f"""
        SELECT *, coalesce(near + {lower}, double('-inf')) AS low, coalesce(near + {upper}, double('nan')) AS high
        FROM (SELECT DISTINCT {column_list_prefix(peers.same)} {_near_value_expr(peers)} AS near FROM df WHERE {quote(column)} IS NULL)
        """,
        df=df,
    )


def _count_in_bands(cells: DataFrame, candidates: DataFrame, peers: Peers) -> DataFrame:
    """Count the in-range donors of each (probe, `unit`) row in `candidates` as `in_band`, dropping rows with none.

    A range join would pair every probe with every peer. Instead, the range endpoints are sorted together with the
    donors, and each count is the difference between the running totals at its two endpoints.
    """
    endpoints = candidates.selectExpr("*", "explode(array(-1, 1)) AS side")
    events = concat(
        cells.selectExpr(*map(quote, peers.same), "unit", "at", "0 AS side", "copies"),
        endpoints.selectExpr("*", "if(side < 0, low, high) AS at", "0L AS copies"),
    )
    return sql(
        f"""
        SELECT {names(*candidates.columns)}, sum(side * copies_before) AS in_band
        FROM totals WHERE side != 0 GROUP BY ALL HAVING in_band > 0
        """,
        totals=running_totals(
            events, [*peers.same, "unit"], ["at", "side"], ["copies"]
        ),
    )
