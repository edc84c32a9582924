"""Passenger data jobs: profiling, group features, imputation, and the feature table for survival models."""

from collections.abc import Sequence
from fractions import Fraction
from typing import NamedTuple, Self

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_if
from pyspark.sql.types import StructType

from tallyforge.functions.literals import literal, names, recode
from tallyforge.functions.numeric import bin_index, finite, indicator
from tallyforge.functions.text import name_title
from tallyforge.operators import bootstrap, distributions, imputation, profiling
from tallyforge.operators.band_join import band_join
from tallyforge.operators.correlation import correlation_matrix
from tallyforge.operators.encoding import CategoryEncoder, with_expressions
from tallyforge.operators.missing_policy import (
    CohortMedian,
    MissingPolicy,
    PeerMedian,
    PeerMode,
    Rule,
)
from tallyforge.operators.relational import conform, with_group_size
from tallyforge.operators.sampling import holdout_label, stratified_folds
from tallyforge.runtime import concurrently, materialize, sql
from tallyforge.sources.outputs import Outputs
from tallyforge.sources.tables import read_passenger_lists, read_table

KEY = "passenger_id"
TRAIN = "subset = 'train'"
LABELLED = f"{TRAIN} AND survived IN (0, 1)"
VALIDATION = {"val": Fraction(1, 4)}
SEED = 17
FEATURE_TABLE = "passenger_features"
FILL_STATISTICS = "fill_statistics"
MISSING_POLICY = "missing_policy"
TREATED_SCHEMA = """
    passenger_id bigint, pclass double, full_name string, sex string, age double, sibsp double, parch double,
    ticket string, fare double, cabin string, embarked string, dropped array<string>, filled array<string>"""

CLASSES = (3, 2, 1)
PORTS = ("C", "Q", "S")
SEXES = ("female", "male")
# Family size buckets by number of relatives aboard: 0, 1, 2-3 and 4+.
FAMILY_GROUPS = ("Single", "OneFM", "SmallF", "MedF")
FAMILY_EDGES = (0, 1, 3)
FREQUENT_TITLE_THRESHOLD = 30

SIMILAR_PASSENGERS = imputation.Peers(among=TRAIN, same=("sex", "pclass"), near="age")
AGE_COHORTS = CohortMedian(
    ("sex", "pclass"), "title", FREQUENT_TITLE_THRESHOLD, counted="survived IS NOT NULL"
)
PEER_IMPUTED_COLUMNS = ("price", "embarked", "family_no")

# Imputation strategy per column, used when it has missing values but stays below the drop threshold.
TREATMENTS = {
    "pclass": "median",
    "full_name": "keep",
    "sex": "mode",
    "age": "median",
    "sibsp": "median",
    "parch": "median",
    "ticket": "keep",
    "fare": "median",
    "cabin": "keep",
    "embarked": "mode",
}

# Ordered feature expressions for the survival models, shared by stored passengers and new scoring requests.
MODEL_FEATURES = {
    "sex": recode("sex", {sex: code for code, sex in enumerate(SEXES)}),
    "age": "age",
    "shared_ticket": "shared_ticket",
    "price": "price",
    **{f"pclass_{level}": indicator("pclass", level) for level in CLASSES},
    **{f"embarked_{port.lower()}": indicator("embarked", port) for port in PORTS},
    **{
        f"family_{group.lower()}": indicator("family_no", index)
        for index, group in enumerate(FAMILY_GROUPS)
    },
}


class ImputationStatistics(NamedTuple):
    """Training set statistics used to impute missing values, held as DataFrames that can be saved."""

    titles: DataFrame
    median_ages: DataFrame
    prices: DataFrame
    ports: DataFrame
    families: DataFrame

    @classmethod
    def learn(cls, passengers_df: DataFrame) -> Self:
        """Compute the statistics from the training rows in the output of `prepare_passengers`."""
        donor_counts = (
            imputation.count_donors(passengers_df, column, SIMILAR_PASSENGERS)
            for column in PEER_IMPUTED_COLUMNS
        )
        return cls(*_compute_age_statistics(passengers_df), *donor_counts)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load the statistics that `save` wrote to an output folder."""
        return cls(
            *(
                spark.read.parquet(f"{folder}/{FILL_STATISTICS}/{name}")
                for name in cls._fields
            )
        )

    def save(self, out: Outputs) -> None:
        """Write the statistics tables asynchronously."""
        for name, df in self._asdict().items():
            out.write(f"{FILL_STATISTICS}/{name}", df)


def _read_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _nullify_non_finite(read_table(spark, data_dir, "passengers"))


def _nullify_non_finite(passengers_df: DataFrame) -> DataFrame:
    return with_expressions(
        passengers_df, {"age": finite("age"), "fare": finite("fare")}
    )


def with_group_features(passengers_df: DataFrame) -> DataFrame:
    """Add the shared-ticket flag, per-person price and family size features. Requires a `shared_with` column."""
    family_size_expr = "try_add(sibsp, parch)"
    family_bucket_expr = f"if({family_size_expr} >= 0, {bin_index(family_size_expr, FAMILY_EDGES)}, NULL)"
    return passengers_df.selectExpr(
        "*",
        "int(shared_with > 1) AS shared_ticket",
        "fare / shared_with AS price",
        f"{family_size_expr} AS family_size",
        f"{family_bucket_expr} AS family_no",
        f"get({literal(FAMILY_GROUPS)}, {family_bucket_expr}) AS family_group",
    )


def _read_passengers_with_group_features(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    passengers_df = with_group_size(
        _read_passengers(spark, data_dir), ["subset", "ticket"], [KEY], "shared_with"
    )
    return with_group_features(passengers_df)


def ingest_lists(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    multi_line: bool = True,
) -> DataFrame:
    """Ingest passenger files, such as `passengers/train.csv` and `passengers/test.csv`, into a single table.

    Disable `multi_line` if no field contains a line break, so that large files can be read in parallel splits.
    """
    raw_df = read_passenger_lists(spark, f"{data_dir}/passengers", multi_line)
    passengers_df = with_expressions(
        raw_df, {"survived": f"if({TRAIN}, survived, NULL)"}
    )
    with Outputs(spark, output) as out:
        return out.store("passengers.parquet", passengers_df, ["subset"])


def explore(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Profile the training set and return correlations: Pearson among normal columns, Spearman among the rest."""
    columns = ["age", "fare", "parch", "pclass", "shared_with", "sibsp"]
    train_df = with_group_size(
        _read_passengers(spark, data_dir).where(TRAIN), ["ticket"], [KEY], "shared_with"
    )
    with Outputs(spark, output) as out:
        out.report(
            "outcomes",
            profiling.class_balance(
                train_df.dropna(subset="survived"), "survived", ["subset"]
            ),
        )
        out.report(
            "tickets",
            train_df.selectExpr(
                "count(DISTINCT ticket) AS n_distinct", "count(ticket) AS n"
            ),
        )
        normality_df, correlations_df = concurrently(
            spark,
            lambda: materialize(distributions.normality(train_df, columns)),
            lambda: correlation_matrix(train_df, KEY, [*columns, "survived"]),
        )
        out.report("normality", normality_df)
        methods = {
            row.column_name: "pearson" if row.is_normal else "spearman"
            for row in normality_df.collect()
        }
    method_a, method_b = (
        recode(column, methods | {"survived": "spearman"})
        for column in ("col_a", "col_b")
    )
    same_method_df = correlations_df.selectExpr("*", f"{method_a} AS method").where(
        f"method = {method_b}"
    )
    return same_method_df.selectExpr(
        "col_a",
        "col_b",
        "method",
        "n",
        "if(method = 'pearson', pearson, spearman) AS correlation",
    )


def missing_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report missing values in the train and test sets, and whether to keep, impute or drop each column."""
    with Outputs(spark, output) as out:
        return _build_missing_report(read_table(spark, data_dir, "passengers"), out)


def _build_missing_report(passengers_df: DataFrame, out: Outputs) -> DataFrame:
    out.report(
        "missing_labels",
        passengers_df.selectExpr(
            f"count_if({TRAIN} AND survived IS NULL) AS n_unlabelled"
        ),
    )
    return imputation.missing_report(
        passengers_df, TREATMENTS, TRAIN, "subset = 'test'"
    )


def group_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute ticket sharing, per-person price and family size features for each passenger."""
    passengers_df = _read_passengers_with_group_features(spark, data_dir)
    with Outputs(spark, output) as out:
        out.report(
            "prices_by_class",
            profiling.describe(
                passengers_df.where(TRAIN), ["price", "fare"], ["pclass"]
            ),
        )
    return passengers_df.select(
        KEY, "shared_with", "shared_ticket", "price", "family_size", "family_group"
    )


def impute_ports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing ports with the mode among training passengers of the same sex and class and similar age."""
    passengers_df = _read_passengers(spark, data_dir)
    port_modes = imputation.peer_modes(passengers_df, "embarked", SIMILAR_PASSENGERS)
    return port_modes.fill(passengers_df, KEY).select(KEY, "embarked", "n_peers")


def impute_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing prices with the median among training passengers of the same sex and class and similar age."""
    passengers_df = _read_passengers_with_group_features(spark, data_dir)
    price_medians = imputation.peer_medians(passengers_df, "price", SIMILAR_PASSENGERS)
    return price_medians.fill(passengers_df, KEY).select(KEY, "price", "n_peers")


def impute_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing ages with the training median by sex, class and, where it is frequent, title."""
    passengers_df = _read_passengers(spark, data_dir).selectExpr(
        "*", f"{name_title('full_name')} AS title"
    )
    return _with_imputed_ages(
        passengers_df, *_compute_age_statistics(passengers_df)
    ).selectExpr(KEY, "title", "filled_age AS age", "basis")


def _compute_age_statistics(passengers_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the frequent titles and the median age per cohort (sex and class, with or without a frequent title)."""
    return imputation.cohort_medians(passengers_df.where(TRAIN), "age", AGE_COHORTS)


def _with_imputed_ages(
    passengers_df: DataFrame, titles_df: DataFrame, medians_df: DataFrame
) -> DataFrame:
    return imputation.with_cohort_median(
        passengers_df, AGE_COHORTS.same, "title", titles_df, medians_df, [KEY]
    ).selectExpr(
        *passengers_df.columns,
        "CASE WHEN age IS NOT NULL THEN 'given' WHEN frequent_detail IS NULL THEN 'class' ELSE 'title' END AS basis",
        "coalesce(age, fill) AS filled_age",
    )


def _get_imputation_rule(column: str) -> Rule | None:
    if column == "age":
        return AGE_COHORTS
    rule_cls = {"mode": PeerMode, "median": PeerMedian}.get(TREATMENTS[column])
    criteria = SIMILAR_PASSENGERS
    return rule_cls and rule_cls(
        [name for name in criteria.same if name != column],
        criteria.near,
        criteria.lower,
        criteria.upper,
    )


def treat_missing(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model_dir: str | None = None,
    columns: Sequence[str] = tuple(TREATMENTS),
    drop_at: float = 0.25,
) -> DataFrame:
    """Fit a policy for dropping or imputing `columns` on the training set, and apply it to every subset.

    Set `model_dir` to the output folder of an earlier run to reuse its saved policy. Dropped columns are omitted
    from the written table but returned as null. The result also lists each row's `dropped` and `filled` columns.
    """
    passengers_df = read_table(
        spark, data_dir, "passengers", optional=["survived"] if model_dir else []
    )
    with Outputs(spark, output) as out:
        if model_dir is None:
            title_extractor = SQLTransformer(
                statement=f"SELECT *, {name_title('full_name')} AS title FROM __THIS__"
            )
            rules = {
                name: _get_imputation_rule(name)
                for name in sorted(columns, key=list(TREATMENTS).index)
            }
            pipeline = Pipeline(
                stages=[title_extractor, MissingPolicy(rules, KEY, drop_at)]
            )
            policy_model = out.save_and_reload(
                MISSING_POLICY, pipeline.fit(passengers_df.where(TRAIN))
            )
        else:
            policy_model = PipelineModel.load(f"{model_dir}/{MISSING_POLICY}")
        cleaned_df = out.store(
            "cleaned_passengers",
            policy_model.transform(passengers_df).drop("title"),
            ["subset"],
        )
        imputed_flags_df = profiling.unpivot(
            cleaned_df,
            {name: f"array_contains(filled, '{name}')" for name in columns},
            ["subset"],
        )
        out.report(
            "filled_values",
            imputed_flags_df.groupBy("subset", "column_name").agg(
                count_if("value").alias("n_filled")
            ),
        )
    dropped_expr = (
        f"cast({literal(policy_model.stages[-1].dropped)} AS array<string>) AS dropped"
    )
    return conform(
        cleaned_df.selectExpr("*", dropped_expr), StructType.fromDDL(TREATED_SCHEMA)
    )


def fill_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the training passengers used as imputation donors for each missing port or fare.

    Passengers with the same missing column, sex, class and age share donors and are grouped under their lowest ID.
    """
    criteria = SIMILAR_PASSENGERS
    null_checks = {name: f"{name} IS NULL" for name in ("embarked", "fare")}
    null_flags_df = profiling.unpivot(
        _read_passengers(spark, data_dir),
        null_checks,
        [KEY, "subset", *criteria.same, criteria.near],
    )
    join_keys = ["column_name", *criteria.same]
    missing_groups_df = sql(
        f"""
        SELECT {names(*join_keys, criteria.near)}, min({KEY}) AS {KEY}, count(*) AS n_passengers
        FROM cells WHERE value GROUP BY ALL
        """,
        cells=null_flags_df,
    )
    donors_df = null_flags_df.where(f"{criteria.among} AND NOT value").select(
        KEY, *join_keys, criteria.near
    )
    joined_df = band_join(
        missing_groups_df,
        donors_df,
        join_keys,
        (criteria.near, criteria.near),
        (KEY, KEY),
        criteria.lower,
        criteria.upper,
    )
    age_diff_expr = f"right.{criteria.near} - left.{criteria.near} AS age_gap"
    return joined_df.selectExpr(
        "left.column_name",
        f"left.{KEY}",
        f"right.{KEY} AS peer_id",
        "left.n_passengers",
        age_diff_expr,
    )


def survival_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the survival rate overall and for each level of every discrete feature."""
    features = ["pclass", "sex", "sibsp", "parch", "embarked"]
    features += ["shared_ticket", "shared_with", "family_size", "family_group"]
    level_exprs = {"all": "'all'"} | {
        feature: f"string({feature})" for feature in features
    }
    unpivoted_df = profiling.unpivot(
        _read_passengers_with_group_features(spark, data_dir).where(LABELLED),
        level_exprs,
        ["survived"],
    )
    rates_df = profiling.hit_rates(
        unpivoted_df, ["column_name", "value"], "survived = 1"
    )
    return rates_df.selectExpr(
        "column_name AS feature",
        "value AS feature_value",
        "n",
        "n_hits AS n_survived",
        "rate",
        "n / sum(n) OVER (PARTITION BY column_name) AS row_share",
    ).where("feature_value IS NOT NULL")


def survival_intervals(
    spark: SparkSession, data_dir: str, resamples: int = 1000, seed: int = SEED
) -> DataFrame:
    """Compute 95% bootstrap confidence intervals for the survival rate, overall and per discrete feature level."""
    rates_df = survival_rates(spark, data_dir).select(
        "feature", "feature_value", "n", "rate"
    )
    return bootstrap.rate_intervals(
        rates_df, ["feature", "feature_value"], resamples, seed=seed
    )


def survival_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute age and fare histograms by sex and survival, using a log scale for highly skewed features."""
    passengers_df = read_table(spark, data_dir, "passengers").where(
        f"{LABELLED} AND sex IS NOT NULL"
    )
    histograms_df = distributions.histograms(
        passengers_df, ["age", "fare"], ["sex", "survived"]
    )
    return histograms_df.withColumnRenamed("column_name", "feature")


def outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find per-column outliers in the training set using Tukey's fences."""
    train_df = read_table(spark, data_dir, "passengers").where(TRAIN)
    outliers_df = distributions.find_outliers(
        train_df, KEY, ["age", "fare", "sibsp", "parch"]
    )
    return outliers_df.withColumnRenamed("value", "observed")


def encode_categories(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Encode categorical columns with levels learned from the training set, so test rows get the same features."""
    passengers_df = _read_passengers_with_group_features(spark, data_dir)
    encoder = CategoryEncoder(
        ["sex", "embarked", "pclass", "shared_ticket"], declared={"pclass": CLASSES}
    )
    with Outputs(spark, output) as out:
        feature_exprs = out.save_and_reload(
            "category_levels", encoder.fit(passengers_df.where(TRAIN))
        ).features()
    return profiling.unpivot(passengers_df, feature_exprs, [KEY]).toDF(
        KEY, "feature", "encoded"
    )


def assign_folds(
    spark: SparkSession, data_dir: str, folds: int = 10, seed: int = SEED
) -> DataFrame:
    """Assign labelled training passengers to cross-validation folds, stratified by survival."""
    labelled_df = read_table(spark, data_dir, "passengers").where(
        f"{TRAIN} AND survived IS NOT NULL"
    )
    return stratified_folds(
        labelled_df.select(KEY, "survived"), KEY, "survived", folds, seed
    )


def prepare_passengers(raw_df: DataFrame) -> DataFrame:
    """Add titles and group features, and materialize the result because imputation reads it repeatedly."""
    with_counts_df = with_group_size(
        _nullify_non_finite(raw_df), ["subset", "ticket"], [KEY], "shared_with"
    )
    passengers_df = with_group_features(with_counts_df).selectExpr(
        "*", f"{name_title('full_name')} AS title"
    )
    return materialize(passengers_df.drop("full_name", "ticket", "cabin"))


def with_model_features(
    passengers_df: DataFrame, statistics: ImputationStatistics, keep: Sequence[str]
) -> DataFrame:
    """Return the `keep` columns and imputed model features for the output of `prepare_passengers`."""
    imputed_df, *peer_imputers = concurrently(
        passengers_df.sparkSession,
        lambda: _with_imputed_ages(
            passengers_df, statistics.titles, statistics.median_ages
        ),
        lambda: imputation.peer_medians(
            passengers_df, "price", SIMILAR_PASSENGERS, statistics.prices
        ),
        lambda: imputation.peer_modes(
            passengers_df, "embarked", SIMILAR_PASSENGERS, statistics.ports
        ),
        lambda: imputation.peer_modes(
            passengers_df, "family_no", SIMILAR_PASSENGERS, statistics.families
        ),
    )
    for imputer in peer_imputers:
        imputed_df = imputer.fill(imputed_df, KEY)
    feature_exprs = MODEL_FEATURES | {"age": "filled_age"}
    return imputed_df.selectExpr(
        *keep,
        *(f"{expression} AS {name}" for name, expression in feature_exprs.items()),
    )


def feature_table(
    spark: SparkSession, data_dir: str, seed: int = SEED, out: Outputs | None = None
) -> DataFrame:
    """Build each passenger's `stage`, `label` and model features, imputing from training rows only.

    If `out` is provided, the imputation statistics are saved there for reuse on new data.
    """
    passengers_df = prepare_passengers(read_table(spark, data_dir, "passengers"))
    statistics, split_expr = concurrently(
        spark,
        lambda: ImputationStatistics.learn(passengers_df),
        lambda: holdout_label(
            passengers_df.where(LABELLED), KEY, VALIDATION, "fit", seed
        ),
    )
    if out:
        statistics.save(out)
    stage_expr = f"CASE WHEN {LABELLED} THEN {split_expr} WHEN {TRAIN} THEN 'unlabelled' ELSE 'test' END AS stage"
    return with_model_features(
        passengers_df,
        statistics,
        [KEY, stage_expr, f"if({LABELLED}, survived, NULL) AS label"],
    )


def preprocess(
    spark: SparkSession, data_dir: str, output: str | None = None, seed: int = SEED
) -> DataFrame:
    """Impute, encode and split the raw passenger data, and write the 14 model features partitioned by stage."""
    with Outputs(spark, output) as out:
        out.report(
            "missing_values",
            _build_missing_report(read_table(spark, data_dir, "passengers"), out),
        )
        return out.store(
            FEATURE_TABLE, feature_table(spark, data_dir, seed, out), ["stage"]
        )


JOBS = (
    ingest_lists,
    explore,
    missing_report,
    group_features,
    impute_ports,
    impute_prices,
    impute_ages,
    treat_missing,
    fill_peers,
    survival_rates,
    survival_intervals,
    survival_histograms,
    outliers,
    encode_categories,
    assign_folds,
    preprocess,
)
