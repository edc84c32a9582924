"""A missing value policy as a `pyspark.ml` stage, fitted once on training data and applied to any DataFrame.

The donor data can be as large as the training set, so a fitted policy holds DataFrames and saves them as Parquet.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from typing import get_args

from pyspark.ml import Estimator
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter
from pyspark.sql import DataFrame

from tallyforge.functions.literals import array, literal, quote
from tallyforge.functions.numeric import finite
from tallyforge.operators import imputation
from tallyforge.operators.encoding import FittedStage, with_expressions
from tallyforge.operators.profiling import aggregate_per_column
from tallyforge.operators.relational import columns_of_type
from tallyforge.runtime import concurrently, materialize

# Adds a `fill` column to a DataFrame that has each input record in a `row` struct and a join salt in `lot`.
Filler = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class PeerMode:
    """Impute with the mode of the training rows matching `imputation.Peers`. Ties go to the smallest value."""

    same: Sequence[str] = ()
    near: str | None = None
    lower: float | None = -10.0
    upper: float | None = 10.0

    statistic = staticmethod(imputation.peer_modes)

    def learn(self, train: DataFrame, column: str) -> list[DataFrame]:
        """Compute the donor counts used for imputation."""
        return [imputation.count_donors(self._view(train, column), "own", self._peers)]

    def filler(self, df: DataFrame, column: str, tables: Sequence[DataFrame]) -> Filler:
        """Compute the fill values needed for `df` and return a function that joins them to its rows."""
        fills = self.statistic(
            self._view(df, column), "own", self._peers, *tables
        ).by_probe
        probe = f"struct({', '.join(self._matched('row.'))}) AS probe"
        return lambda rows: fills.attach_to(rows.selectExpr("*", probe), ["lot"])

    @property
    def _peers(self) -> imputation.Peers:
        group_keys = tuple(f"same_{i}" for i in range(len(self.same) or 1))
        return imputation.Peers("true", group_keys, "near", self.lower, self.upper)

    def _matched(self, prefix: str) -> list[str]:
        key_exprs = [prefix + quote(name) for name in self.same] or ["0"]
        near_expr = finite(
            f"double({prefix + quote(self.near) if self.near else 'NULL'})"
        )
        return [
            *(f"{expr} AS {name}" for expr, name in zip(key_exprs, self._peers.same)),
            f"{near_expr} AS near",
        ]

    def _view(self, df: DataFrame, column: str) -> DataFrame:
        return df.selectExpr(*self._matched(""), f"{quote(column)} AS own")


@dataclass(frozen=True)
class PeerMedian(PeerMode):
    """Impute with the exact median of the peers, selected as in `PeerMode`. The column is cast to double."""

    statistic = staticmethod(imputation.peer_medians)


@dataclass(frozen=True)
class CohortMedian(imputation.Cohorts):
    """Impute with the exact median of the row's cohort in the training data. The column is cast to double."""

    def learn(self, train: DataFrame, column: str) -> list[DataFrame]:
        """Compute the frequent `detail` values and cohort medians used for imputation."""
        return list(imputation.cohort_medians(train, column, self))

    def filler(self, df: DataFrame, column: str, tables: Sequence[DataFrame]) -> Filler:
        """Return a function that looks up the fitted medians, which do not depend on `df`."""
        *key_exprs, detail = (
            f"row.{quote(name)}" for name in (*self.same, self.detail)
        )
        return lambda rows: imputation.with_cohort_median(
            rows, key_exprs, detail, *tables, spread_by=["lot"]
        )


Rule = PeerMode | PeerMedian | CohortMedian


class MissingPolicy(Estimator):
    """Estimator that decides whether to drop or impute each column in `rules` and fits the imputation tables.

    Null, NaN and infinite values count as missing. A column is dropped if its missing fraction in the training data
    is at least `drop_at`. Other columns are imputed by their rule, even if they were complete during training, or
    left unchanged if the rule is None. `key` is used to salt joins and can be any column that varies across rows.
    """

    def __init__(
        self, rules: Mapping[str, Rule | None], key: str, drop_at: float = 0.25
    ):
        super().__init__()
        self.rules = rules
        self.key = key
        self.drop_at = drop_at

    def _fit(self, dataset: DataFrame) -> "MissingPolicyModel":
        null_rates = dict(
            aggregate_per_column(
                dataset, list(self.rules), {"share": "avg(int({x} IS NULL))"}
            ).collect()
        )
        dropped = [
            name
            for name in self.rules
            if null_rates[name] is not None and null_rates[name] >= self.drop_at
        ]
        rules = {
            name: rule
            for name, rule in self.rules.items()
            if rule and name not in dropped
        }
        train = _normalize_missing(dataset, rules)

        def fit_column(column: str) -> list[DataFrame]:
            return list(map(materialize, rules[column].learn(train, column)))

        tables = concurrently(
            dataset.sparkSession, *(partial(fit_column, column) for column in rules)
        )
        fills = [
            {
                "column": column,
                "rule": type(rule).__name__,
                "settings": asdict(rule),
                "n_tables": len(rule_tables),
            }
            for (column, rule), rule_tables in zip(rules.items(), tables)
        ]
        return MissingPolicyModel(
            {"key": self.key, "shares": null_rates, "dropped": dropped, "fills": fills},
            tables,
        )


class MissingPolicyModel(FittedStage):
    """Fitted policy that drops and imputes columns, listing each row's imputed columns in `filled`.

    Rows are matched to training rows on their original values, including those in dropped columns. They are never
    matched on imputed values or to other input rows. A value stays null if no training row qualifies.
    """

    def __init__(
        self, state: object = None, tables: Sequence[Sequence[DataFrame]] = ()
    ):
        super().__init__(state)
        self.tables = tables

    @property
    def dropped(self) -> list[str]:
        """Names of the columns that the policy drops."""
        return self.learned["dropped"] if self.learned else []

    def write(self) -> DefaultParamsWriter:
        """Return a writer that saves the imputation tables alongside the params."""
        return _PolicyWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        """Return a reader that loads saved policies."""
        return _PolicyReader(cls)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        rule_types = {rule_type.__name__: rule_type for rule_type in get_args(Rule)}
        rules = {
            fill["column"]: rule_types[fill["rule"]](**fill["settings"])
            for fill in self.learned["fills"]
        }
        df = _normalize_missing(dataset, rules)
        tables = dict(zip(rules, self.tables))
        n_rows, *counts = df.selectExpr(
            "count(*)", *(f"count({quote(name)})" for name in rules)
        ).first()
        impute_cols = [
            name for name, n_non_null in zip(rules, counts) if n_non_null < n_rows
        ]
        fillers = concurrently(
            df.sparkSession,
            *(partial(rules[c].filler, df, c, tables[c]) for c in impute_cols),
        )

        rows = df.selectExpr(
            "struct(*) AS row", f"xxhash64({quote(self.learned['key'])}) AS lot"
        )
        exprs = {
            name: f"row.{quote(name)}"
            for name in df.columns
            if name not in self.dropped
        }
        fill_markers = []
        for i, (name, add_fill) in enumerate(zip(impute_cols, fillers)):
            rows = add_fill(rows).selectExpr(*rows.columns, f"fill AS fill_{i}")
            fill_markers.append(
                f"if({exprs[name]} IS NULL AND fill_{i} IS NOT NULL, {literal(name)}, NULL)"
            )
            exprs[name] = f"coalesce({exprs[name]}, fill_{i})"
        exprs["filled"] = f"array_compact(cast({array(fill_markers)} AS array<string>))"
        return rows.selectExpr(
            *(f"{expr} AS {quote(name)}" for name, expr in exprs.items())
        )


class _PolicyWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        for i, rule_tables in enumerate(self.instance.tables):
            for j, table in enumerate(rule_tables):
                table.write.parquet(f"{path}/fills/{i}_{j}")
        super().saveImpl(path)


class _PolicyReader(DefaultParamsReader):
    def load(self, path: str) -> MissingPolicyModel:
        policy = super().load(path)
        policy.tables = [
            [
                self.sparkSession.read.parquet(f"{path}/fills/{i}_{j}")
                for j in range(fill["n_tables"])
            ]
            for i, fill in enumerate(policy.learned["fills"])
        ]
        return policy


def _normalize_missing(df: DataFrame, rules: Mapping[str, Rule]) -> DataFrame:
    """Replace NaN and infinity with null in the columns in `rules`, and cast median-imputed columns to double."""
    exprs = {
        name: quote(name)
        for name in columns_of_type(df, "double", "float")
        if name in rules
    }
    exprs |= {
        name: f"double({quote(name)})"
        for name, rule in rules.items()
        if type(rule) is not PeerMode
    }
    return with_expressions(df, {name: finite(expr) for name, expr in exprs.items()})
