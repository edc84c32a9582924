"""Tests for the quality rules and their underlying minimum covariance determinant (MCD) estimates."""

import re
from collections import defaultdict

import numpy as np
import pytest

from tallyforge.llm import jobs, robust_covariance
from tallyforge.llm.quality import COUNT_COLUMNS, evaluate_quality
from tallyforge.runtime import create_local_df, materialize
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    make_documents_df,
    generate_text,
    compute_quality_counts,
    words,
)
from tests.support import assert_rows, collect_dicts


def fit_reference_mcd(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Run concentration steps from random starts and return the mean and covariance of the lowest-determinant fit."""
    fits = []
    for subset in np.random.default_rng(0).choice(points, (30, 3)):
        for _ in range(40):
            # 1.859 is the consistency factor for a two-dimensional normal distribution with 25% trimming.
            mean = subset.mean(axis=0)
            covariance = 1.859 * np.cov(subset.T, bias=True) + np.eye(2)
            distances = (
                (points - mean) @ np.linalg.inv(covariance) * (points - mean)
            ).sum(axis=1)
            subset = points[distances.argsort()[: len(points) * 3 // 4]]
        fits.append((mean, covariance))
    return min(fits, key=lambda fit: np.linalg.det(fit[1]))


@pytest.mark.parametrize(
    "degrees, share, tabulated",
    [(1, 0.95, 3.841), (4, 0.975, 11.143), (4, 0.9999, 23.513)],
)
def test_chi_square_quantiles(degrees, share, tabulated):
    assert robust_covariance.chi_square_quantile(share, degrees) == pytest.approx(
        tabulated, abs=1e-3
    )


def test_estimates_are_robust_to_20_percent_outliers(spark):
    rng = np.random.default_rng(0)
    correlated_points = rng.multivariate_normal([0, 0], [[100, 95], [95, 100]], 1_600)
    cohorts = {
        "tilted": np.vstack([correlated_points, rng.normal([14, -14], 1, (400, 2))]),
        "round": np.vstack(
            [rng.normal([500, 9], 4, (1_600, 2)), rng.normal(0, 900, (400, 2))]
        ),
    }
    rows = [
        (name, i, *point)
        for name, points in cohorts.items()
        for i, point in enumerate(points.tolist())
    ]
    df = materialize(
        create_local_df(
            spark, rows, "cohort string, lot int, x0 double, x1 double"
        ).repartition(3)
    )
    fit = robust_covariance.fit(df, 2)
    for estimate in collect_dicts(fit.estimates):
        mean, covariance = fit_reference_mcd(cohorts[estimate["cohort"]])
        assert [estimate["m0"], estimate["m1"]] == pytest.approx(mean, abs=0.5)
        assert estimate["log_determinant"] == pytest.approx(
            np.log(np.linalg.det(covariance)), abs=0.01
        )
    outlier_indices = [
        row["lot"]
        for row in collect_dicts(fit.with_distance(df))
        if row["distance"] > 20
    ]
    assert (
        sum(i >= 1_600 for i in outlier_indices) >= 798 and len(outlier_indices) <= 803
    )


def test_quality_counts_match_reference_on_edge_cases(spark, documents):
    texts = [
        "a b c a b c",
        "a a a a",
        "a b\nc d a\tb c",
        "ab c d a bc d",
        "x\n \n \nx\nx \n#*$%&|<>\nx",
        "a b a b",
    ]
    rows = [*documents, *(documents[0] | {"text": text} for text in texts)]
    scored_df = evaluate_quality(
        make_documents_df(spark, rows).selectExpr("*", "'old' AS kept")
    )
    assert scored_df.columns == [
        *documents[0],
        *CONFLICTING_COLUMNS,
        *COUNT_COLUMNS,
        "base_failed",
        "kept",
        "distance",
    ]
    actual = collect_dicts(scored_df)
    assert_rows(
        [(row["doc_id"], *(row[name] for name in COUNT_COLUMNS)) for row in actual],
        [(row["doc_id"], *compute_quality_counts(row["text"])) for row in rows],
    )
    for row in actual:
        assert row["base_failed"] == (
            row["n_words"] < 50 or 2 * row["n_repeat_words"] > row["n_words"]
        )
        assert row["kept"] is (not row["base_failed"] and row["distance"] < 23.513)


def test_outliers_are_detected_per_source(spark, cluster_like):
    def make_document(doc_id: int, source: str, is_table: bool) -> dict:
        text = generate_text(doc_id, 150).replace(" ", "| " if is_table else " ")
        return {
            "doc_id": doc_id,
            "text": text,
            "lang": None,
            "source": source,
            "n_chars": len(text),
        }

    rows = [make_document(i, "news", i < 8) for i in range(50)] + [
        make_document(i, "tables", i >= 58) for i in range(50, 100)
    ]
    rows += [make_document(i, f"blog {i}", i == 100) for i in range(100, 130)]
    rejected_df = evaluate_quality(
        make_documents_df(spark, rows), keep=["doc_id"]
    ).where("NOT kept")
    assert sorted(row.doc_id for row in rejected_df.collect()) == [
        *range(8),
        *range(50, 58),
        100,
    ]


def test_source_estimate_weight_increases_with_sample_size(spark):
    def make_document(doc_id: int, lang: str, source: str) -> dict:
        text = generate_text(doc_id, 150).replace(
            " ", "| " if source == "tables" else " "
        )
        return {
            "doc_id": doc_id,
            "text": text,
            "lang": lang,
            "source": source,
            "n_chars": len(text),
        }

    sizes = [1, 5, 10, 15, 29, 30]
    rows = [
        make_document(i, str(size), "tables") for size in sizes for i in range(size)
    ]
    rows += [
        make_document(100 + i, str(size), f"blog {i % 10}")
        for size in sizes
        for i in range(200)
    ]
    scored_rows = collect_dicts(
        evaluate_quality(make_documents_df(spark, rows), keep=["doc_id", "lang"]).where(
            "doc_id < 100"
        )
    )
    by_size = [
        [row for row in scored_rows if row["lang"] == str(size)] for size in sizes
    ]
    distances = [np.mean([row["distance"] for row in group]) for group in by_size]
    assert (
        distances[:-1] == sorted(distances[:-1], reverse=True)
        and abs(distances[-2] - distances[-1]) < 0.5
    )
    assert [
        sum(row["kept"] for row in group) for group in (by_size[0], *by_size[-2:])
    ] == [0, 29, 30]


def test_job_matches_reference_mcd(spark, sample):
    def fit_mcd(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        n_support, fits = -(-3 * len(points) // 4), []
        for subset in (
            points,
            points[
                ((points - np.median(points, axis=0)) ** 2)
                .sum(axis=1)
                .argsort()[:n_support]
            ],
        ):
            for _ in range(30):
                # 1.446 is the consistency factor for a four-dimensional normal distribution with 25% trimming.
                mean = subset.mean(axis=0)
                covariance = 1.446 * np.cov(subset.T, bias=True) + np.eye(4)
                subset = points[
                    squared_mahalanobis(points, mean, covariance).argsort()[:n_support]
                ]
            fits.append((mean, covariance))
        return min(fits, key=lambda fit: np.linalg.det(fit[1]))

    def squared_mahalanobis(
        points: np.ndarray, mean: np.ndarray, covariance: np.ndarray
    ) -> np.ndarray:
        return ((points - mean) @ np.linalg.inv(covariance) * (points - mean)).sum(
            axis=1
        )

    cohorts = defaultdict(dict)
    for row in sample.rows("documents"):
        n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words = (
            compute_quality_counts(row["text"])
        )
        if n_words >= max(50, 2 * n_repeat_words):
            n_lines = sum(bool(words(line)) for line in row["text"].split("\n"))
            angles = np.arcsin(
                np.sqrt(
                    [
                        n_symbols / word_chars,
                        n_dup_lines / n_lines,
                        n_repeat_words / n_words,
                    ]
                )
            )
            point = np.array([np.log(word_chars / n_words), *angles]) / [
                0.03,
                0.03,
                0.18,
                0.18,
            ]
            cohorts[row["lang"], row["source"]][row["doc_id"]] = cohorts[
                row["lang"], None
            ][row["doc_id"]] = point
    points = {
        cohort: np.array(list(members.values())) for cohort, members in cohorts.items()
    }
    fits, expected = {
        cohort: fit_mcd(cohort_points) for cohort, cohort_points in points.items()
    }, {}
    for lang, source in (cohort for cohort in cohorts if cohort[1]):
        weight = 1 / (1 + (10 / len(points[lang, source])) ** 2)
        blended_fit = (
            weight * per_source + (1 - weight) * pooled
            for per_source, pooled in zip(fits[lang, source], fits[lang, None])
        )
        expected |= zip(
            cohorts[lang, source],
            squared_mahalanobis(points[lang, source], *blended_fit),
        )
    actual = {
        row["doc_id"]: row
        for row in collect_dicts(jobs.judge_documents(spark, sample.dir))
    }
    assert {key for key, row in actual.items() if row["kept"]} == {
        key for key in expected if expected[key] <= 23.513
    }
    assert [actual[key]["distance"] for key in expected] == pytest.approx(
        list(expected.values()), rel=0.15, abs=0.3
    )


def test_empty_input(spark):
    assert evaluate_quality(make_documents_df(spark, [])).isEmpty()


def test_job_filters_low_quality_documents_without_python_udfs(spark, sample, steps):
    scored_df = jobs.judge_documents(spark, sample.dir)
    labels = {row["doc_id"]: row["quality"] for row in sample.rows("labels")}
    eligible_rows = [row for row in collect_dicts(scored_df) if not row["base_failed"]]
    assert (
        np.mean(
            [row["kept"] for row in eligible_rows if labels.get(row["doc_id"]) == 1]
        )
        > 0.99
    )
    assert (
        np.mean(
            [row["kept"] for row in eligible_rows if labels.get(row["doc_id"]) == 0]
        )
        < 0.1
    )
    assert not re.search("Python|Arrow|Pandas", steps(scored_df))
