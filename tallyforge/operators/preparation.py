"""Feature preprocessing for `pyspark.ml` classifiers, with all parameters fitted on the training data."""

from collections.abc import Sequence

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallyforge.functions.arrays import vector
from tallyforge.functions.literals import literal, quote
from tallyforge.functions.numeric import finite, indicator
from tallyforge.operators.encoding import (
    CategoryEncoder,
    FittedStage,
    Standardizer,
    with_expressions,
)
from tallyforge.operators.profiling import unpivot_numbers
from tallyforge.operators.quantiles import quantiles


class FeaturePreparation(Estimator):
    """Learns the levels of categorical columns and the exact median, mean and standard deviation of numeric columns.

    The mean and standard deviation are computed after imputing missing values with the median, or with 0 if the
    column has no finite values.
    """

    def __init__(
        self, categorical_columns: Sequence[str], numeric_columns: Sequence[str]
    ):
        super().__init__()
        self.categories = categorical_columns
        self.numbers = numeric_columns

    def _fit(self, dataset: DataFrame) -> "FeaturePreparationModel":
        levels = CategoryEncoder(self.categories).fit(dataset).learned["levels"]
        scaling_params = []
        if self.numbers:
            medians_df = quantiles(
                unpivot_numbers(dataset, self.numbers),
                "value",
                ["column_name"],
                {"median": 0.5},
            )
            medians = dict.fromkeys(self.numbers, 0.0) | dict(
                medians_df.drop("n").collect()
            )
            imputed_df = with_expressions(
                dataset,
                {
                    name: _impute_median_expr(name, median)
                    for name, median in medians.items()
                },
            )
            moments = Standardizer(self.numbers).fit(imputed_df).learned
            scaling_params = [
                [name, median, *moments[name]] for name, median in medians.items()
            ]
        return FeaturePreparationModel(
            {"levels": list(levels.items()), "scales": scaling_params}
        )


class FeaturePreparationModel(FittedStage):
    """Adds `scaled_<column>` per numeric column and a `features` vector: one-hot categories, then scaled values.

    Null and unseen categories are encoded as all zeros. The input columns are left unchanged.
    """

    def _transform(self, dataset: DataFrame) -> DataFrame:
        scaled_exprs = {
            f"scaled_{name}": f"({_impute_median_expr(name, median)} - {literal(mean)}) / {literal(stddev)}"
            for name, median, mean, stddev in self.learned["scales"]
        }
        one_hot_exprs = (
            indicator(f"string({quote(name)})", level)
            for name, levels in self.learned["levels"]
            for level in levels
        )
        features = array_to_vector(
            expr(vector([*one_hot_exprs, *map(quote, scaled_exprs)]))
        )
        return with_expressions(dataset, scaled_exprs).withColumn("features", features)


def _impute_median_expr(column: str, median: float) -> str:
    return f"coalesce({finite(f'double({quote(column)})')}, {literal(median)})"
