"""Jobs for weekly produce price reports: market summaries, distributions and price models."""

from collections.abc import Sequence
from fractions import Fraction
from itertools import islice

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from tallyforge.functions.arrays import vector
from tallyforge.functions.dates import month_label, parse_date
from tallyforge.functions.literals import is_in, literal, quote, recode
from tallyforge.functions.numeric import all_finite, finite, indicator
from tallyforge.models.least_squares import gradient_descent
from tallyforge.models.moments import grouped_moments
from tallyforge.models.networks import NetworkLearner, train_networks
from tallyforge.models.stages import ModelStage
from tallyforge.models.training import FitSpec, TrainingSet
from tallyforge.operators import bootstrap, distributions, profiling, quantiles
from tallyforge.operators.correlation import correlation_matrix
from tallyforge.operators.encoding import CategoryEncoder, Standardizer
from tallyforge.operators.metrics import regression_errors
from tallyforge.operators.ordering import head_and_tail
from tallyforge.operators.relational import columns_of_type, concat
from tallyforge.operators.sampling import holdout_split
from tallyforge.runtime import concurrently, create_local_df, materialize, spread, sql
from tallyforge.sources.outputs import Outputs
from tallyforge.sources.tables import read_table

# Markets that represent entire regions rather than individual cities.
REGIONS = (
    "California",
    "GreatLakes",
    "Midsouth",
    "Northeast",
    "Plains",
    "Southeast",
    "SouthCentral",
    "West",
)
PRODUCE_TYPES = ("conventional", "organic")
BAG_SIZE_COLUMNS = ("small_bags", "large_bags", "xlarge_bags")
VOLUME_COLUMNS = ("total_volume", "plu_4046", "plu_4225", "plu_4770", *BAG_SIZE_COLUMNS)
HOLDOUT_FRACTIONS = {"test": Fraction(3, 10), "val": Fraction(1, 5)}
MONTH_NUMBER_EXPR = f"month({parse_date('week_date')})"
PRICE_BIN_EDGES = (0.75, 1.0, 1.25, 1.5, 2.0, 3.0)

SAVED_ENCODER = "price_encoder"
SAVED_NETWORK = "price_network"
PRICE_NETWORK = NetworkLearner(
    (32, 16),
    "squared",
    epochs=150,
    rate=0.01,
    biased=False,
    standardize=False,
    start_range=1.0,
)
OPTIMIZER_CONFIGS = {
    "plain": {"rate": 0.1},
    "momentum": {"rate": 0.01, "momentum": 0.9},
    "nesterov": {"rate": 0.01, "momentum": 0.9, "look_ahead": True},
}


def _read_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "produce_prices")


def market_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate sales volume and min, max, mean and median price by year and produce type."""
    group_keys = ["sale_year", "kind"]
    reports_df = _read_reports(spark, data_dir).where(
        "sale_year IS NOT NULL AND kind IS NOT NULL"
    )
    price_expr = finite("average_price")
    summary_df = sql(
        f"""
        SELECT sale_year, kind, count(*) AS n_rows, coalesce(sum({finite("total_volume")}), 0) AS volume,
               min({price_expr}) AS min_price, max({price_expr}) AS max_price, avg({price_expr}) AS mean_price
        FROM reports GROUP BY ALL
        """,
        reports=reports_df,
    )
    medians_df = quantiles.quantiles(
        reports_df, "average_price", group_keys, {"median_price": 0.5}
    ).drop("n")
    with Outputs(spark, output) as out:
        return out.store(
            "market_report", summary_df.join(medians_df, group_keys, "left")
        )


def describe_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts, mean, standard deviation, range and quartiles for each numeric column."""
    reports_df = _read_reports(spark, data_dir)
    summary_df = profiling.describe(
        reports_df, columns_of_type(reports_df, "int", "double")
    )
    data_type_expr = recode("column_name", dict(reports_df.dtypes))
    return summary_df.selectExpr(
        "column_name", f"{data_type_expr} AS data_type", "* EXCEPT (column_name)"
    )


def head_tail(spark: SparkSession, data_dir: str, rows: int = 5) -> DataFrame:
    """Return the first and last `rows` reports, sorted by year, market and descending price."""
    reports_df = _read_reports(spark, data_dir).selectExpr(
        "obs_id", "sale_year", "market", f"{finite('average_price')} AS average_price"
    )
    ascending = {
        "sale_year": True,
        "market": True,
        "average_price": False,
        "obs_id": True,
    }
    return head_and_tail(reports_df, ascending, rows)


def bag_mismatches(
    spark: SparkSession, data_dir: str, tolerance: float = 1.0
) -> DataFrame:
    """Find reports where the sum of the per-size bag counts differs from `total_bags` by more than `tolerance`."""
    mismatches_df = profiling.find_total_mismatches(
        _read_reports(spark, data_dir), BAG_SIZE_COLUMNS, "total_bags", tolerance
    )
    return mismatches_df.selectExpr(
        "obs_id", "market", "total_bags", "parts_sum AS bag_sum", "gap"
    )


def monthly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate mean price and total volume by calendar month. Missing or invalid dates map to month 0."""
    return sql(
        f"""
        WITH by_week AS (
            SELECT week_date, count(*) AS n_rows, count({finite("average_price")}) AS n_prices,
                   sum({finite("average_price")}) AS price_sum, sum({finite("total_volume")}) AS volume
            FROM reports GROUP BY week_date
        )
        SELECT month_no, {month_label("month_no")} AS month_label, sum(n_rows) AS n_rows,
               try_divide(sum(price_sum), sum(n_prices)) AS mean_price, coalesce(sum(volume), 0) AS volume
        FROM (SELECT *, coalesce({MONTH_NUMBER_EXPR}, 0) AS month_no FROM by_week) GROUP BY month_no
        """,
        reports=_read_reports(spark, data_dir),
    )


def monthly_intervals(
    spark: SparkSession, data_dir: str, resamples: int = 1000, seed: int = 0
) -> DataFrame:
    """Compute 95% bootstrap confidence intervals for each month's mean price and total volume."""
    valid_dates_df = (
        _read_reports(spark, data_dir)
        .selectExpr("*", f"{MONTH_NUMBER_EXPR} AS month_no")
        .where("month_no IS NOT NULL")
    )
    unpivoted_df = profiling.unpivot(
        valid_dates_df,
        {"mean_price": "average_price", "volume": "total_volume"},
        ["month_no"],
    )
    intervals_df = bootstrap.mean_intervals(
        unpivoted_df, "value", ["month_no", "column_name"], resamples, seed=seed
    )
    is_sum = "column_name = 'volume'"
    return intervals_df.selectExpr(
        "month_no",
        "column_name AS measure",
        "n",
        f"if({is_sum}, total, total / n) AS estimate",
        f"if({is_sum}, low * n, low) AS low",
        f"if({is_sum}, high * n, high) AS high",
    )


def price_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a kernel density estimate of price on a 200-point grid."""
    density_df = distributions.kernel_density(
        _read_reports(spark, data_dir), "average_price"
    )
    return density_df.withColumnRenamed("value", "price")


def price_histogram(
    spark: SparkSession, data_dir: str, edges: Sequence[float] = PRICE_BIN_EDGES
) -> DataFrame:
    """Compute two price histograms: one with Freedman-Diaconis bin edges and one with the given `edges`."""
    reports_df = _read_reports(spark, data_dir)
    edges_by_method = {
        "auto": distributions.freedman_diaconis_edges(reports_df, "average_price")
    }
    edges_by_method["given"] = edges if edges_by_method["auto"] else []
    histogram_dfs = (
        distributions.histogram(reports_df, "average_price", bin_edges).selectExpr(
            f"'{method}' AS binning", "*"
        )
        for method, bin_edges in edges_by_method.items()
    )
    return concat(*histogram_dfs).withColumnRenamed("n", "n_prices")


def price_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of price for each produce type."""
    reports_df = _read_reports(spark, data_dir).where("kind IS NOT NULL")
    return distributions.box_statistics(reports_df, "average_price", ["kind"])


def price_letter_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute letter values (successive tail quantiles) of price for each year."""
    reports_df = _read_reports(spark, data_dir).where("sale_year IS NOT NULL")
    return quantiles.letter_values(reports_df, "average_price", ["sale_year"])


def approximate_volume_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each market's volume percentiles with sketches, for when exact percentiles are too expensive."""
    reports_df = _read_reports(spark, data_dir).where("market IS NOT NULL")
    percentiles_df = quantiles.approximate_percentiles(
        reports_df, "total_volume", ["market"], [5, 25, 50, 75, 90]
    )
    return percentiles_df.withColumnRenamed("value", "volume")


def split_reports(
    spark: SparkSession, data_dir: str, output: str | None = None, seed: int = 0
) -> DataFrame:
    """Randomly split all reports into train, validation and test sets of exact sizes, and write them."""
    split_df = holdout_split(
        _read_reports(spark, data_dir), "obs_id", HOLDOUT_FRACTIONS, seed=seed
    )
    with Outputs(spark, output) as out:
        return out.store("price_reports", split_df, ["subset"]).select(
            "obs_id", "subset"
        )


def amount_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Pearson and Spearman correlations for all price and volume columns."""
    reports_df = _read_reports(spark, data_dir)
    columns = columns_of_type(reports_df, "double")
    return correlation_matrix(
        spread(reports_df.select("obs_id", *columns)), "obs_id", columns
    )


def filter_usable_reports(reports: DataFrame) -> DataFrame:
    """Filter to complete reports from the eight regions and select the columns used by the price model."""
    return (
        reports.where(
            f"{is_in('market', REGIONS)} AND {is_in('kind', PRODUCE_TYPES)} AND sale_year IS NOT NULL"
        )
        .where(
            f"{all_finite(['average_price', *VOLUME_COLUMNS])} AND {MONTH_NUMBER_EXPR} IS NOT NULL"
        )
        .selectExpr(
            "obs_id",
            "average_price",
            *VOLUME_COLUMNS,
            "kind",
            "sale_year",
            "market",
            f"{MONTH_NUMBER_EXPR} AS month_no",
        )
        .selectExpr("* EXCEPT (month_no)", f"{month_label('month_no')} AS month")
    )


def with_price_features(reports: DataFrame, encoder: PipelineModel) -> DataFrame:
    """Add the `features` array to valid reports, for training or scoring, using a fitted or reloaded encoder."""
    indicator_columns = map(quote, encoder.stages[-1].features())
    features_expr = vector(
        [*VOLUME_COLUMNS, indicator("kind", "organic"), *indicator_columns]
    )
    return encoder.transform(reports).selectExpr("*", f"{features_expr} AS features")


def price_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split, standardize and one-hot encode the regional reports into a feature matrix for price regression."""
    split_df = holdout_split(
        materialize(filter_usable_reports(_read_reports(spark, data_dir))),
        "obs_id",
        HOLDOUT_FRACTIONS,
    )
    stages = concurrently(
        spark,
        lambda: Standardizer(VOLUME_COLUMNS).fit(split_df.where("subset = 'train'")),
        lambda: CategoryEncoder(["sale_year", "market", "month"], drop_first=True).fit(
            split_df
        ),
    )
    encoder = PipelineModel(stages)
    features_df = with_price_features(split_df, encoder).select(
        "obs_id", "subset", "features", "average_price"
    )
    with Outputs(spark, output) as out:
        out.save(SAVED_ENCODER, encoder)
        return out.store("price_features", features_df, ["subset"])


def price_network(
    spark: SparkSession, data_dir: str, output: str | None = None, seed: int = 0
) -> DataFrame:
    """Train a small neural network to predict price, and score the train, validation and test sets."""
    with Outputs(spark, output) as out:
        features_df = price_features(spark, data_dir, out.folder)
        (num_features,) = features_df.selectExpr("size(features)").first() or (
            len(VOLUME_COLUMNS) + 1,
        )
        labelled_df = features_df.selectExpr(
            "obs_id AS id", "features", "average_price AS label", "subset"
        )
        training_set = TrainingSet(
            labelled_df.where("subset = 'train'"), num_features, seed=seed
        )
        (history,) = train_networks(
            training_set,
            [FitSpec(PRICE_NETWORK)],
            watched=labelled_df.where("subset = 'val'"),
        )
        out.write(
            "price_losses",
            create_local_df(
                spark, history.losses, "epoch int, train_loss double, val_loss double"
            ),
        )
        model = out.save_and_reload(
            SAVED_NETWORK, ModelStage.of(history[-1], "predicted double")
        )
        predictions_df = materialize(model.transform(features_df).drop("features"))
        out.report(
            "price_errors",
            regression_errors(predictions_df, "average_price", "predicted", ["subset"]),
        )
        return predictions_df


def estimate_prices(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model_dir: str | None = None,
    seed: int = 0,
) -> DataFrame:
    """Predict prices for raw reports, labelled or not. For rejected rows, `status` names the first failed rule.

    `model_dir` is the output folder of an earlier `price_network` run. If omitted, the network is trained first.
    """
    with Outputs(spark, output) as out:
        if model_dir is None:
            price_network(spark, data_dir, model_dir := out.folder, seed)
        encoder = PipelineModel.load(f"{model_dir}/{SAVED_ENCODER}")
        model = ModelStage.load(f"{model_dir}/{SAVED_NETWORK}")

        def is_known_category(column: str) -> str:
            levels = encoder.stages[-1].learned["levels"][column]
            return f"array_contains(cast({literal(levels)} AS array<string>), string({column}))"

        validation_rules = {
            "market": is_known_category("market"),
            "kind": is_in("kind", PRODUCE_TYPES),
            "date": is_known_category("month"),
            "year": is_known_category("sale_year"),
            "amount": all_finite(VOLUME_COLUMNS),
        }
        rejection_cases = " ".join(
            f"WHEN ({rule}) IS NOT TRUE THEN '{reason}'"
            for reason, rule in validation_rules.items()
        )
        reports_df = read_table(
            spark, data_dir, "produce_prices", optional=["average_price", "total_bags"]
        ).selectExpr(
            "*",
            f"{month_label(MONTH_NUMBER_EXPR)} AS month",
            f"CASE {rejection_cases} ELSE 'scored' END AS status",
        )
        valid_df = with_price_features(
            reports_df.where("status = 'scored'"), encoder
        ).select("obs_id", "status", "features")
        rejected_df = reports_df.where("status != 'scored'").select("obs_id", "status")
        return out.store(
            "price_estimates", concat(model.transform(valid_df), rejected_df)
        )


def descent_variants(
    spark: SparkSession, data_dir: str, epochs: int = 1000, every: int = 100
) -> DataFrame:
    """Fit price as a quadratic in bag share by plain, momentum and Nesterov gradient descent; return the history."""
    train_df = (
        _read_reports(spark, data_dir)
        .where(
            f"{all_finite(['average_price', 'total_bags', 'total_volume'])} AND total_volume > 0"
        )
        .selectExpr("try_divide(total_bags, total_volume) AS share", "average_price")
        .where("share >= 0 AND share <= 1")
    )
    history = []
    if moments := grouped_moments(
        train_df, vector(["1", "share", "share * share", "average_price"])
    ).get(()):
        for method, config in OPTIMIZER_CONFIGS.items():
            steps = islice(
                enumerate(gradient_descent(moments, (2, 2, 0), **config)),
                0,
                epochs + 1,
                every,
            )
            history += [
                (method, epoch, *weights, loss) for epoch, (weights, loss) in steps
            ]
    return create_local_df(
        spark,
        history,
        "method string, epoch int, t0 double, t1 double, t2 double, loss double",
    )


JOBS = (
    market_report,
    describe_reports,
    head_tail,
    bag_mismatches,
    monthly_profile,
    monthly_intervals,
    price_density,
    price_histogram,
    price_boxes,
    price_letter_values,
    approximate_volume_quantiles,
    split_reports,
    amount_correlations,
    price_features,
    price_network,
    estimate_prices,
    descent_variants,
)
