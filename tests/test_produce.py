import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from tallyforge.models.stages import ModelStage
from tallyforge.plans import produce, produce_sql
from tallyforge.sources.tables import read_table
from tests.support import (
    assert_matches_sql,
    assert_rows,
    is_finite,
    collect_dicts,
    report,
    read_output_rows,
)

VALID_DATES = set(np.arange("1990", "2040", dtype="datetime64[D]").astype(str))
REFERENCE_SQL = {
    produce.market_report: produce_sql.MARKET_REPORT_SQL,
    produce.describe_reports: produce_sql.DESCRIBE_SQL,
    produce.head_tail: produce_sql.HEAD_TAIL_SQL,
    produce.bag_mismatches: produce_sql.BAG_MISMATCHES_SQL,
    produce.monthly_profile: produce_sql.MONTHLY_PROFILE_SQL,
    produce.price_density: produce_sql.PRICE_DENSITY_SQL,
    produce.price_boxes: produce_sql.PRICE_BOXES_SQL,
    produce.price_letter_values: produce_sql.PRICE_LETTER_VALUES_SQL,
    produce.amount_correlations: produce_sql.AMOUNT_CORRELATIONS_SQL,
    produce.price_features: produce_sql.PRICE_FEATURES_SQL,
}


@pytest.mark.parametrize("job", REFERENCE_SQL)
def test_job_matches_reference_sql(spark, tables, job):
    assert_matches_sql(job(spark, tables.dir), tables, REFERENCE_SQL[job])


@pytest.mark.usefixtures("cluster_like")
@pytest.mark.parametrize(
    "job", [produce.describe_reports, produce.price_boxes, produce.amount_correlations]
)
def test_job_matches_reference_sql_when_distributed(spark, awkward, job):
    assert_matches_sql(job(spark, awkward.dir), awkward, REFERENCE_SQL[job])


def test_market_report_reads_csv_and_overwrites_output_on_rerun(spark, tiny, tmp_path):
    tiny.arrow("produce_prices").to_pandas(integer_object_nulls=True).to_csv(
        tmp_path / "produce_prices.csv"
    )
    for _ in range(2):
        produce.market_report(spark, str(tmp_path), str(tmp_path / "out"))
    assert_rows(
        read_output_rows(tmp_path / "out", "market_report"),
        tiny.query(produce_sql.MARKET_REPORT_SQL).to_pylist(),
    )


def test_bootstrap_intervals_match_normal_approximation(spark, sample, tmp_path):
    expected = sample.query("""
        SELECT month(try_cast(week_date AS date)) AS month_no, measure, count(*) AS n, avg(x) AS mean,
               stddev_pop(x) / sqrt(count(*)) AS error
        FROM produce_prices UNPIVOT (x FOR measure IN (average_price AS mean_price, total_volume AS volume))
        WHERE isfinite(x) AND week_date LIKE '____-__-__' AND month_no IS NOT NULL GROUP BY ALL
        """).to_pylist()
    intervals = collect_dicts(produce.monthly_intervals(spark, sample.dir))
    actual = {(row["month_no"], row["measure"]): row for row in intervals}
    assert len(actual) == len(expected) == 24
    for group in expected:
        row, scale = actual[group["month_no"], group["measure"]], (
            group["n"] if group["measure"] == "volume" else 1
        )
        estimate = group["mean"] * scale
        std_error = group["error"] * scale
        assert (row["n"], row["estimate"]) == (group["n"], pytest.approx(estimate))
        assert row["low"] == pytest.approx(
            estimate - 1.96 * std_error, abs=0.6 * std_error
        )
        assert row["high"] == pytest.approx(
            estimate + 1.96 * std_error, abs=0.6 * std_error
        )
    reversed_tables = sample.changed(tmp_path, "produce_prices", reversed)
    assert_rows(produce.monthly_intervals(spark, reversed_tables.dir), intervals)


def test_approximate_quantiles_are_within_rank_error_bound(spark, tables):
    volumes_by_market = defaultdict(list)
    for row in tables.rows("produce_prices"):
        if row["market"] is not None and is_finite(row["total_volume"]):
            volumes_by_market[row["market"]].append(row["total_volume"])
    actual = collect_dicts(produce.approximate_volume_quantiles(spark, tables.dir))
    assert len(actual) == 5 * len(volumes_by_market)
    for row in actual:
        values = np.array(volumes_by_market[row["market"]])
        q = row["pct"] / 100
        assert row["n"] == len(values) and row["volume"] in values
        assert (values < row["volume"]).sum() <= (q + 0.001) * len(values) + 1
        assert (values <= row["volume"]).sum() >= (q - 0.001) * len(values) - 1


def test_split_has_exact_sizes_and_is_independent_of_id_order(spark, sample, tmp_path):
    split = sorted(
        tuple(row.values())
        for row in collect_dicts(
            produce.split_reports(spark, sample.dir, str(tmp_path))
        )
    )
    n = len(sample.rows("produce_prices"))
    n_test = math.ceil(3 * n / 10)
    n_val = math.ceil((n - n_test) / 5)
    assert Counter(subset for _, subset in split) == {
        "test": n_test,
        "val": n_val,
        "train": n - n_test - n_val,
    }
    for decile in np.array_split([subset == "test" for _, subset in split], 10):
        assert 0.23 <= decile.mean() <= 0.37
    assert len(read_output_rows(tmp_path, "price_reports/subset=val")) == n_val


def test_saved_encoder_reproduces_features(spark, tiny, tmp_path):
    features_df = produce.price_features(spark, tiny.dir, str(tmp_path))
    encoder = PipelineModel.load(str(tmp_path / "price_encoder"))
    reencoded_df = produce.with_price_features(
        produce.filter_usable_reports(read_table(spark, tiny.dir, "produce_prices")),
        encoder,
    )
    assert_rows(
        reencoded_df.select("obs_id", "features"),
        collect_dicts(features_df.select("obs_id", "features")),
        tolerance=0,
    )


def test_price_network_learns_and_saved_model_reproduces_predictions(
    spark, sample, tmp_path
):
    scored = {
        row["obs_id"]: row
        for row in collect_dicts(
            produce.price_network(spark, sample.dir, str(tmp_path))
        )
    }
    mse = {row["subset"]: row["mse"] for row in report(tmp_path, "price_errors")}
    assert mse["train"] < 1 and mse["test"] < 2
    losses = read_output_rows(tmp_path, "price_losses")
    assert [row["epoch"] for row in losses] == list(range(151))
    assert (losses[-1]["train_loss"], losses[-1]["val_loss"]) == pytest.approx(
        (mse["train"], mse["val"])
    )
    feature_rows = read_output_rows(tmp_path, "price_features")
    network = ModelStage.load(str(tmp_path / "price_network")).model
    assert network.predict(np.zeros((1, network.sizes[0]))) == 0
    predicted = network.predict(np.array([row["features"] for row in feature_rows]))
    assert predicted == pytest.approx(
        [scored[row["obs_id"]]["predicted"] for row in feature_rows]
    )

    reports = [row | {"average_price": None} for row in sample.rows("produce_prices")]
    unpriced_dir = sample.changed(
        tmp_path / "in", "produce_prices", lambda _: reports
    ).dir
    estimates = {
        row["obs_id"]: row
        for row in collect_dicts(
            produce.estimate_prices(spark, unpriced_dir, None, str(tmp_path))
        )
    }
    expected = [
        (row["obs_id"], "scored", row["features"], scored[row["obs_id"]]["predicted"])
        for row in feature_rows
    ]
    assert_rows([estimates[row["obs_id"]] for row in feature_rows], expected)
    known_years = {row["sale_year"] for row in reports if row["obs_id"] in scored}
    for row in reports:
        actual = estimates[row["obs_id"]]
        assert actual["status"] == expected_scoring_status(row, known_years)
        assert (
            (actual["features"] is None)
            == (actual["predicted"] is None)
            == (actual["status"] != "scored")
        )


def expected_scoring_status(row: dict, known_years: set[int]) -> str:
    checks = {
        "market": row["market"] in produce.REGIONS,
        "kind": row["kind"] in produce.PRODUCE_TYPES,
        "date": row["week_date"] in VALID_DATES,
        "year": row["sale_year"] in known_years,
        "amount": is_finite(*(row[column] for column in produce.VOLUME_COLUMNS)),
    }
    return next(
        (check_name for check_name, passed in checks.items() if not passed), "scored"
    )


def test_price_histogram_matches_numpy(spark, tables):
    prices = [
        row["average_price"]
        for row in tables.rows("produce_prices")
        if is_finite(row["average_price"])
    ]
    auto_edges = np.histogram_bin_edges(
        prices, min(len(np.histogram_bin_edges(prices, "fd")) - 1, 50)
    )
    expected = []
    for binning, edges in (
        ("auto", auto_edges),
        ("given", np.array([0.75, 1, 1.25, 1.5, 2, 3])),
    ):
        counts, densities = (
            np.histogram(prices, edges.round(13), density=density)[0]
            for density in (False, True)
        )
        expected += [
            (binning, i, *bin_stats)
            for i, bin_stats in enumerate(zip(edges, edges[1:], counts, densities))
        ]
    assert_rows(produce.price_histogram(spark, tables.dir), expected)


def test_price_histogram_is_empty_for_constant_price(spark, tiny, tmp_path):
    constant = tiny.changed(
        tmp_path,
        "produce_prices",
        lambda rows: [row | {"average_price": 1.0} for row in rows],
    )
    assert produce.price_histogram(spark, constant.dir).isEmpty()


def test_gradient_descent_variants_match_numpy(spark, tables):
    bag_share, price = np.transpose(
        [
            (row["total_bags"] / row["total_volume"], row["average_price"])
            for row in tables.rows("produce_prices")
            if is_finite(row["average_price"], row["total_bags"], row["total_volume"])
            and row["total_volume"] > 0
            and 0 <= row["total_bags"] / row["total_volume"] <= 1
        ]
    )
    x = np.vander(bag_share, 3, increasing=True)
    expected = []
    for method, learning_rate, momentum in (
        ("plain", 0.1, 0),
        ("momentum", 0.01, 0.9),
        ("nesterov", 0.01, 0.9),
    ):
        theta = np.array([2.0, 2.0, 0.0])
        velocity = np.zeros(3)
        for epoch in range(1001):
            if epoch % 100 == 0:
                expected.append(
                    (method, epoch, *theta, ((x @ theta - price) ** 2).mean() / 2)
                )
            eval_point = theta + momentum * velocity if method == "nesterov" else theta
            velocity = momentum * velocity - learning_rate * (
                x @ eval_point - price
            ) @ x / len(x)
            theta = theta + velocity
    assert_rows(produce.descent_variants(spark, tables.dir), expected)
