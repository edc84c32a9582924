"""Tests for joins that use a Bloom filter to avoid shuffling unmatched rows."""

import pytest

from tallyforge.llm import screened_join
from tallyforge.llm.screened_join import split_by_likely_match, prefiltered_lookup
from tests.support import assert_rows


def make_skewed_key(row_id: int) -> int | None:
    return 0 if row_id % 3 == 0 else None if row_id % 50 == 1 else row_id


@pytest.mark.parametrize("how", ["left", "inner"])
@pytest.mark.parametrize(
    "max_words", [1000, 4, 1], ids=["roomy", "crowded", "saturated"]
)
def test_lookup_matches_plain_join_at_any_filter_saturation(
    spark, cluster_like, monkeypatch, how, max_words
):
    monkeypatch.setattr(screened_join, "MAX_WORDS", max_words)
    rows = [(make_skewed_key(row_id), row_id) for row_id in [*range(600), 5, 7]]
    values = {key: -key for key in range(0, 600, 5)}
    lookup_df = spark.createDataFrame(list(values.items()), "k bigint, value bigint")
    joined_df = prefiltered_lookup(
        spark.createDataFrame(rows, "k bigint, id bigint"), lookup_df, "k", ["id"], how
    )
    assert_rows(
        joined_df,
        [
            (key, row_id, values.get(key))
            for key, row_id in rows
            if how == "left" or key in values
        ],
    )


def test_prefilter_has_low_false_positive_rate_and_no_shuffle(spark, capsys):
    candidate_df, unmatched_df = split_by_likely_match(
        spark.range(50_000),
        spark.range(4_000),
        "id",
        4_000 // screened_join.KEYS_PER_WORD,
    )
    true_positives, false_positives = candidate_df.selectExpr(
        "count_if(id < 4000)", "count_if(id >= 4000)"
    ).first()
    assert true_positives == 4_000 and false_positives < 0.02 * 46_000
    assert unmatched_df.count() == 46_000 - false_positives
    unmatched_df.explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out


def test_lookup_handles_empty_inputs(spark, cluster_like):
    df = spark.range(3)
    lookup_df = spark.range(3).selectExpr("id", "'found' AS value")
    assert_rows(
        prefiltered_lookup(df, lookup_df.limit(0), "id", ["id"]),
        [(0, None), (1, None), (2, None)],
    )
    assert prefiltered_lookup(df.limit(0), lookup_df, "id", ["id"]).isEmpty()
