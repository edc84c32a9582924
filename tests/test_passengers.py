import math
from collections import Counter
from itertools import combinations
from statistics import NormalDist

import numpy as np
import pytest

from tallyforge.plans import passengers, passengers_sql
from tests.by_hand.statistics import normality_test
from tests.support import (
    assert_matches_sql,
    assert_rows,
    correlation,
    is_finite,
    collect_dicts,
    report,
    read_output_rows,
)

REFERENCE_SQL = {
    passengers.missing_report: passengers_sql.MISSING_REPORT_SQL,
    passengers.group_features: passengers_sql.GROUP_FEATURES_SQL,
    passengers.impute_ports: passengers_sql.PORT_IMPUTATION_SQL,
    passengers.impute_prices: passengers_sql.PRICE_IMPUTATION_SQL,
    passengers.impute_ages: passengers_sql.AGE_IMPUTATION_SQL,
    passengers.fill_peers: passengers_sql.IMPUTATION_PEERS_SQL,
    passengers.survival_rates: passengers_sql.SURVIVAL_RATES_SQL,
    passengers.survival_histograms: passengers_sql.SURVIVAL_HISTOGRAMS_SQL,
    passengers.outliers: passengers_sql.OUTLIERS_SQL,
}


@pytest.mark.parametrize("job", REFERENCE_SQL)
def test_job_matches_reference_sql(spark, tables, job):
    assert_matches_sql(job(spark, tables.dir), tables, REFERENCE_SQL[job])


def test_feature_table_is_imputed_encoded_split_and_stored(spark, tables, tmp_path):
    features_df = passengers.preprocess(spark, tables.dir, str(tmp_path))
    assert_matches_sql(
        features_df.drop("stage"), tables, passengers_sql.MODEL_FEATURES_SQL
    )
    passenger_rows = tables.rows("passengers")
    train_rows = [row for row in passenger_rows if row["subset"] == "train"]
    n_labelled = sum(row["survived"] in (0, 1) for row in train_rows)
    assert Counter(
        row["stage"] for row in read_output_rows(tmp_path, "passenger_features")
    ) == {
        "val": math.ceil(n_labelled / 4),
        "fit": n_labelled - math.ceil(n_labelled / 4),
        "unlabelled": len(train_rows) - n_labelled,
        "test": len(passenger_rows) - len(train_rows),
    }
    assert report(tmp_path, "missing_labels") == [
        {"n_unlabelled": sum(row["survived"] is None for row in train_rows)}
    ]
    assert len(report(tmp_path, "missing_values")) == 10


@pytest.mark.usefixtures("cluster_like")
def test_feature_table_matches_reference_sql_when_distributed(spark, awkward):
    features_df = passengers.feature_table(spark, awkward.dir)
    assert_matches_sql(
        features_df.drop("stage"), awkward, passengers_sql.MODEL_FEATURES_SQL
    )


def test_training_features_are_independent_of_test_rows_and_row_order(
    spark, tiny, tmp_path
):
    train_only = tiny.changed(
        tmp_path,
        "passengers",
        lambda rows: [r for r in rows[::-1] if r["subset"] == "train"],
    )
    expected = collect_dicts(
        passengers.feature_table(spark, tiny.dir).where("stage != 'test'")
    )
    assert_rows(passengers.feature_table(spark, train_only.dir), expected)


def expected_exploration_rows(passenger_rows: list[dict]) -> list[tuple]:
    train = [row for row in passenger_rows if row["subset"] == "train"]
    ticket_counts = Counter(row["ticket"] for row in train)
    train = [
        row
        | {"shared_with": 1 if row["ticket"] is None else ticket_counts[row["ticket"]]}
        for row in train
    ]
    columns = ["age", "fare", "parch", "pclass", "shared_with", "sibsp"]
    normal_columns = {
        c
        for c in columns
        if normality_test([row[c] for row in train if is_finite(row[c])])[-1]
    }
    expected = []
    for a, b in combinations([*columns, "survived"], 2):
        if (a in normal_columns) == (b in normal_columns):
            x, y = zip(
                *((row[a], row[b]) for row in train if is_finite(row[a], row[b]))
            )
            method = "pearson" if a in normal_columns else "spearman"
            expected.append(
                (
                    a,
                    b,
                    method,
                    len(x),
                    correlation(x, y, ranked=a not in normal_columns),
                )
            )
    return expected


def test_exploration(spark, tables, tmp_path):
    assert_rows(
        passengers.explore(spark, tables.dir, str(tmp_path)),
        expected_exploration_rows(tables.rows("passengers")),
    )
    assert sum(row["share"] for row in report(tmp_path, "outcomes")) == pytest.approx(1)
    assert len(report(tmp_path, "normality")) == 6


def test_exploration_uses_pearson_among_normal_columns(spark, tiny, tmp_path):
    def with_normal_columns(rows):
        quantiles = [
            NormalDist(40, 5).inv_cdf((i + 0.5) / len(rows)) for i in range(len(rows))
        ]
        fares = np.random.default_rng(0).permutation(quantiles)
        return [
            row | {"subset": "train", "age": age, "fare": fare}
            for row, age, fare in zip(rows, quantiles, fares)
        ]

    normal_tables = tiny.changed(tmp_path, "passengers", with_normal_columns)
    expected = expected_exploration_rows(normal_tables.rows("passengers"))
    assert expected[0][:3] == ("age", "fare", "pearson")
    assert_rows(passengers.explore(spark, normal_tables.dir), expected)


def test_categories_are_encoded_with_training_levels(spark, tables):
    groups = tables.query(passengers_sql.GROUP_FEATURES_SQL).to_pylist()
    shared_by_id = {row["passenger_id"]: row["shared_ticket"] for row in groups}
    passenger_rows = [
        row | {"shared_ticket": shared_by_id[row["passenger_id"]]}
        for row in tables.rows("passengers")
    ]
    expected = []
    for column in ("sex", "embarked", "pclass", "shared_ticket"):
        train_levels = sorted(
            {row[column] for row in passenger_rows if row["subset"] == "train"} - {None}
        )
        levels = [3, 2, 1] if column == "pclass" else train_levels
        for row in passenger_rows:
            passenger_id, value = row["passenger_id"], row[column]
            if len(levels) > 2:
                expected += [
                    (passenger_id, f"{column}_{level}", int(value == level))
                    for level in levels
                ]
            else:
                expected.append(
                    (
                        passenger_id,
                        column,
                        levels.index(value) if value in levels else None,
                    )
                )
    assert_rows(passengers.encode_categories(spark, tables.dir), expected)


@pytest.mark.usefixtures("cluster_like")
def test_folds_are_stratified_and_independent_of_row_order(spark, tables, tmp_path):
    rows = collect_dicts(passengers.assign_folds(spark, tables.dir))
    labelled = [
        row
        for row in tables.rows("passengers")
        if row["subset"] == "train" and row["survived"] is not None
    ]
    assert len(rows) == len(labelled)
    for classes in [{0}, {1}, {2}, {0, 1, 2}]:
        fold_sizes = np.bincount(
            [row["fold"] for row in rows if row["survived"] in classes] + [0],
            minlength=10,
        )
        fold_sizes[0] -= 1
        assert len(fold_sizes) == 10 and np.ptp(fold_sizes) <= 1
    assert_rows(
        passengers.assign_folds(
            spark, tables.changed(tmp_path, "passengers", reversed).dir
        ),
        rows,
    )


def test_survival_intervals_match_binomial_quantiles(spark, tables):
    intervals_df = passengers.survival_intervals(spark, tables.dir)
    rates_sql = f"SELECT feature, feature_value, n, rate FROM ({passengers_sql.SURVIVAL_RATES_SQL})"
    assert_matches_sql(intervals_df.drop("low", "high"), tables, rates_sql)
    for *_, n, rate, low, high in intervals_df.collect():
        if rate in (0, 1):
            assert low == high == rate
            continue
        log_pmf = [
            math.log(math.comb(n, k)) + k * math.log(rate) + (n - k) * math.log1p(-rate)
            for k in range(n + 1)
        ]
        low_min, low_max, high_min, high_max = np.searchsorted(
            np.exp(log_pmf).cumsum(), [0.004, 0.065, 0.935, 0.996]
        )
        assert (
            low_min - 1 <= n * low <= low_max + 1
            and high_min - 1 <= n * high <= high_max + 1
            and 0 <= low < high <= 1
        )


def test_prices_are_reported_by_class(spark, tiny, tmp_path):
    passengers.group_features(spark, tiny.dir, str(tmp_path))
    fares = [
        row["fare"]
        for row in tiny.rows("passengers")
        if (row["subset"], row["pclass"]) == ("train", 1)
    ]
    summary_stats = {
        (row["pclass"], row["column_name"]): row
        for row in report(tmp_path, "prices_by_class")
    }
    assert (
        pytest.approx(np.mean(list(filter(is_finite, fares))))
        in summary_stats[1, "fare"].values()
    )
