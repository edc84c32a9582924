"""Feature encoding and scaling estimators for use in a `pyspark.ml` Pipeline."""

from collections.abc import Mapping, Sequence

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame

from tallyforge.functions.literals import literal, quote, recode
from tallyforge.functions.numeric import indicator
from tallyforge.operators.profiling import aggregate_per_column, unpivot
from tallyforge.runtime import collect_at_most

# Each level becomes a column, so inputs with more levels than this are rejected.
MAX_LEVELS = 10_000


class FittedStage(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Base model with JSON-serializable fitted state, so `save` and `load` do not require pickling."""

    state = Param(
        Params._dummy(), "state", "what the stage learned from its training rows"
    )

    def __init__(self, state: object = None):
        super().__init__()
        self._set(state=state)

    @property
    def learned(self):
        """The fitted state."""
        return self.getOrDefault(self.state)


def distinct_levels(df: DataFrame, expression: str) -> list:
    """Return the sorted distinct non-null values of an expression."""
    levels = (
        df.selectExpr(f"{expression} AS level").where("level IS NOT NULL").distinct()
    )
    return sorted(
        level
        for (level,) in collect_at_most(levels, MAX_LEVELS, f"levels of {expression}")
    )


class CategoryEncoder(Estimator):
    """Learns the levels of categorical columns as strings in code point order, unless provided in `declared`.

    Columns with one or two levels are encoded in place as 0 and 1. Columns with more are one-hot encoded into
    `<column>_<level>` indicators. With `drop_first`, every column is one-hot encoded with its first level omitted.
    """

    def __init__(
        self,
        columns: Sequence[str],
        declared: Mapping[str, Sequence] | None = None,
        drop_first: bool = False,
    ):
        super().__init__()
        self.columns = columns
        self.declared = declared or {}
        self.drop_first = drop_first

    def _fit(self, dataset: DataFrame) -> "CategoryEncoderModel":
        levels = {
            column: [str(level) for level in self.declared.get(column, ())]
            for column in self.columns
        }
        undeclared = {
            column: f"string({quote(column)})"
            for column in self.columns
            if column not in self.declared
        }
        if undeclared:
            observed_levels = (
                unpivot(dataset, undeclared).where("value IS NOT NULL").distinct()
            )
            for column, level in sorted(
                collect_at_most(observed_levels, MAX_LEVELS, "category levels")
            ):
                levels[column].append(level)
        return CategoryEncoderModel({"levels": levels, "drop_first": self.drop_first})


class CategoryEncoderModel(FittedStage):
    """Encodes categorical columns using the fitted levels, so every dataset gets the same features."""

    def features(self) -> dict[str, str]:
        """Return an ordered mapping of feature names to SQL expressions."""
        features = {}
        drop_first = self.learned["drop_first"]
        for column, levels in self.learned["levels"].items():
            value = f"string({quote(column)})"
            if drop_first or len(levels) > 2:
                features |= {
                    f"{column}_{level}": indicator(value, level)
                    for level in levels[int(drop_first) :]
                }
            elif levels:
                features[column] = recode(
                    value, {level: code for code, level in enumerate(levels)}
                )
        return features

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return with_expressions(dataset, self.features())


class Standardizer(Estimator):
    """Learns each column's mean and population standard deviation. Constant columns use a standard deviation of 1."""

    def __init__(self, columns: Sequence[str]):
        super().__init__()
        self.columns = columns

    def _fit(self, dataset: DataFrame) -> "StandardizerModel":
        aggregates = {
            "mean": "avg({x})",
            "deviation": "if(min({x}) < max({x}), stddev_pop({x}), 1D)",
        }
        stats = aggregate_per_column(dataset, self.columns, aggregates).collect()
        return StandardizerModel(
            {column: [mean or 0.0, stddev] for column, mean, stddev in stats}
        )


class StandardizerModel(FittedStage):
    """Centres and scales columns in place."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        scaled = {
            column: f"({quote(column)} - {literal(mean)}) / {literal(stddev)}"
            for column, (mean, stddev) in self.learned.items()
        }
        return with_expressions(dataset, scaled)


def with_expressions(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add or replace columns from a mapping of column names to SQL expressions."""
    columns = {column: quote(column) for column in df.columns} | dict(expressions)
    return df.selectExpr(
        *(f"{expression} AS {quote(name)}" for name, expression in columns.items())
    )


def with_squares(features: Mapping[str, str]) -> dict[str, str]:
    """Return the feature expressions followed by their squares, named with the suffix `_sqr`."""
    return {
        **features,
        **{
            f"{name}_sqr": f"pow({expression}, 2)"
            for name, expression in features.items()
        },
    }
