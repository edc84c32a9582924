"""Tests for line deduplication using a sharded minimal perfect hash."""

import re

import numpy as np
import pytest

from tallyforge.llm import jobs, jobs_sql, line_dedup
from tallyforge.llm.line_dedup import drop_common_lines, index_lines
from tallyforge.llm.perfect_hash import MAX_COUNT, CountTable
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    make_documents_df,
    make_texts_df,
    expected_line_dedup,
)
from tests.support import assert_matches_sql, assert_rows


@pytest.mark.parametrize("n", [1, 2, 63, 50_000])
def test_hash_is_minimal_and_perfect(n):
    rng = np.random.default_rng(n)
    high, low, unseen_low = rng.integers(1 << 64, size=(3, n), dtype=np.uint64)
    high[: n // 2] = high[0]
    counts = rng.integers(1, 2 * MAX_COUNT, n)
    table = CountTable.from_row(CountTable.build(high, low, counts).to_row())
    assert sorted(table.slots(high, low)) == list(range(n))
    assert np.array_equal(table.get(high, low), np.minimum(counts, MAX_COUNT))
    assert not table.get(high, unseen_low).any()
    assert 8 * table.bits.nbytes < 3.5 * n + 512


@pytest.mark.parametrize("max_broadcast_bytes", [line_dedup.MAX_BROADCAST_BYTES, -1])
def test_single_and_multi_pass_dedup_on_edge_cases(
    spark, documents, cluster_like, steps, max_broadcast_bytes
):
    df = make_documents_df(spark, documents).selectExpr("*", "'old' AS n_lines")
    index = index_lines(df, lines_per_shard=20)
    assert index.n_shards > 3
    for min_documents in (2, 10):
        deduped_df = drop_common_lines(
            df, "text", min_documents, index, max_broadcast_bytes=max_broadcast_bytes
        )
        assert sorted(deduped_df.columns) == sorted(
            [*documents[0], *CONFLICTING_COLUMNS, "n_lines", "n_dropped"]
        )
        expected = expected_line_dedup(
            [row["text"] for row in documents], min_documents
        )
        actual_df = deduped_df.select("doc_id", "text", "n_lines", "n_dropped")
        assert_rows(
            actual_df,
            [(row["doc_id"], *result) for row, result in zip(documents, expected)],
        )
        assert "Join" not in steps(actual_df)
    assert drop_common_lines(
        make_documents_df(spark, []), max_broadcast_bytes=max_broadcast_bytes
    ).isEmpty()


def test_threshold_uses_document_frequency(spark):
    texts = ["often\n" * 20, *["nine\n\nÉ\n Ten\t"] * 9, "é\nTEN\r\n\xa0nine\nten"]
    expected = [
        (0, texts[0]),
        *((i, "nine\n\nÉ") for i in range(1, 10)),
        (10, "é\n\xa0nine"),
    ]
    assert_rows(
        drop_common_lines(make_texts_df(spark, texts)).select("doc_id", "text"),
        expected,
    )


def test_index_excludes_lines_below_min_documents(spark):
    df = make_texts_df(spark, [f"menu\nline {i // 9}" for i in range(900)])
    index = index_lines(df, min_documents=10)
    assert index.n_bytes < 50 < 1000 < index_lines(df).n_bytes
    with pytest.raises(ValueError, match="between 10"):
        drop_common_lines(df, min_documents=9, index=index)


def test_index_is_reusable_across_dataframes(spark):
    index = index_lines(make_texts_df(spark, ["menu\nééé"] * 2), min_length=4)
    deduped_df = drop_common_lines(
        make_texts_df(spark, ["ééé\nMenu\nnew"]), min_documents=2, index=index
    )
    assert deduped_df.first().text == "ééé\nnew"


def test_job_matches_reference_sql_without_join(spark, sample):
    deduped_df = jobs.dedup_lines(spark, sample.dir)
    assert_matches_sql(deduped_df, sample, jobs_sql.LINE_DEDUP_SQL)
    assert not re.search(
        "Join", deduped_df._jdf.queryExecution().executedPlan().toString()
    )
