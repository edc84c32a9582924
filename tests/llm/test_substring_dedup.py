"""Tests for substring deduplication and the underlying suffix sort and winnowing."""

import os
import random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyforge.llm import jobs, substring_dedup, suffix_sort
from tallyforge.llm.arrays import (
    flatten_binary_array,
    lengths_to_offsets,
    concat_ranges,
)
from tallyforge.llm.substring_dedup import (
    remove_repeated_substrings,
    find_repeated_lead_bounds,
)
from tallyforge.llm.winnowing import Winnower
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    make_documents_df,
    get_parts_outside_spans,
    generate_text,
    find_duplicate_spans,
    sha256,
    make_texts_df,
    utf8,
)
from tests.support import assert_rows


def assert_sorts_all_suffixes(text: bytes, buckets: np.ndarray, **options) -> None:
    starts = np.arange(len(text))
    data = np.frombuffer(text, np.uint8)
    order, lcp = suffix_sort.suffix_array(
        data, starts, len(text) - starts, buckets, **options
    )
    assert order.tolist() == sorted(starts, key=lambda pos: (buckets[pos], text[pos:]))
    expected_lcp = [
        len(os.path.commonprefix([text[a:], text[b:]]))
        for a, b in zip(order, order[1:])
    ]
    assert lcp.tolist() == [-1, *np.where(np.diff(buckets), -1, expected_lcp)]


def expected_rows(ids: list, texts: list[bytes], min_bytes: int) -> list[tuple]:
    spans = find_duplicate_spans(texts, min_bytes)
    return [
        (
            doc_id,
            len(text),
            doc_spans,
            b"".join(get_parts_outside_spans(text, doc_spans)),
        )
        for doc_id, text, doc_spans in zip(ids, texts, spans)
    ]


@given(
    st.lists(st.sampled_from(b"\0a\xff"), min_size=1, max_size=70).map(bytes),
    st.integers(1, 80),
)
@settings(deadline=None)
def test_suffix_sort_matches_naive_sort(text, bucket_size):
    assert_sorts_all_suffixes(text, np.arange(len(text)) // bucket_size)


def test_suffix_sort_retries_on_hash_collision(monkeypatch):
    attempts, merge_sort = [], suffix_sort._merge_sort
    monkeypatch.setattr(
        suffix_sort,
        "_merge_sort",
        lambda *args: attempts.append(1) or merge_sort(*args),
    )
    for seed in range(10):
        assert_sorts_all_suffixes(
            generate_text(seed, 8).encode()[:30], np.zeros(30, int), modulus=263
        )
    assert len(attempts) > 10


@given(
    st.lists(st.text("ab", max_size=60).map(str.encode), min_size=1),
    st.integers(1, 12),
    st.integers(1, 12),
)
@settings(deadline=None, max_examples=200)
def test_winnowing_and_suffix_arrays_find_all_duplicate_spans(texts, window, gram_size):
    data, offsets = flatten_binary_array(pa.array(texts))
    segments = Winnower(window, min(gram_size, window)).cut(data, offsets)
    start, stop, length, lead, anchor = segments[:, segments[4].argsort()]
    covered = set(concat_ranges(start, (stop - start) * (stop - start > length)))
    if len(start):
        min_lead, max_lead = find_repeated_lead_bounds(
            data[concat_ranges(start, length)],
            lengths_to_offsets(length),
            lead,
            anchor,
            window,
        )
        covered |= set(
            concat_ranges(
                start + lead - max_lead,
                (max_lead - min_lead + window) * (max_lead >= 0),
            )
        )
    spans = find_duplicate_spans(texts, window)
    assert covered == {
        offset + pos
        for offset, doc_spans in zip(offsets, spans)
        for span in doc_spans
        for pos in range(*span)
    }


def test_periodic_text_produces_few_segments():
    data, offsets = flatten_binary_array(pa.array([b"a" * 200_000, b"abc" * 70_000]))
    assert Winnower(200, 67).cut(data, offsets).shape[1] < 50


def test_deduplicates_edge_case_documents(spark, documents):
    deduped_df = remove_repeated_substrings(
        make_documents_df(spark, documents).selectExpr("*", "'old' AS spans")
    )
    assert deduped_df.columns == [
        *documents[0],
        *CONFLICTING_COLUMNS,
        "n_bytes",
        "spans",
        "kept",
    ]
    expected = expected_rows(
        [row["doc_id"] for row in documents],
        [utf8(row["text"]) for row in documents],
        200,
    )
    assert_rows(deduped_df.select("doc_id", "n_bytes", "spans", "kept"), expected)


def test_skewed_anchors_are_split_to_fit_task_size(spark, cluster_like, monkeypatch):
    monkeypatch.setattr(substring_dedup, "BROADCAST_ANCHORS", 3)
    rng = random.Random(0)
    passage = generate_text(0, 9)
    texts = [
        generate_text(i, 3)
        + passage[rng.randrange(15) : rng.randrange(25, 50)]
        + generate_text(-i, 2)
        for i in range(1_500)
    ]
    texts += ["".join(rng.choices("ab", [30, 1], k=90)) for _ in range(60)] + [
        "xy" * 40
    ] * 30
    deduped_df = remove_repeated_substrings(
        make_texts_df(spark, texts), min_bytes=24, keep=["doc_id"], sort_bytes=24 * 40
    )
    assert_rows(
        deduped_df, expected_rows(list(range(len(texts))), list(map(utf8, texts)), 24)
    )


def test_singleton_anchors_are_excluded_from_join(spark, monkeypatch):
    anchor_counts = []
    original_sql = substring_dedup.sql

    def sql_spy(query, **frames):
        anchor_counts.extend(
            df.count() for name, df in frames.items() if name == "anchors"
        )
        return original_sql(query, **frames)

    monkeypatch.setattr(substring_dedup, "sql", sql_spy)
    texts = [random.Random(seed).randbytes(1000).hex() for seed in [*range(100), 7]]
    deduped_df = remove_repeated_substrings(
        make_texts_df(spark, texts), keep=["doc_id"]
    )
    assert_rows(
        deduped_df, expected_rows(list(range(len(texts))), list(map(utf8, texts)), 200)
    )
    n_counted, n_joined = anchor_counts
    assert n_joined < 0.1 * n_counted


def test_matches_respect_document_boundaries_and_min_length(spark):
    texts = ["..abc", "de..", "abcde", "é12345à", "©12345è", "-1234-"]
    deduped_df = remove_repeated_substrings(
        make_texts_df(spark, texts), min_bytes=5, whole_characters=True
    )
    assert_rows(
        deduped_df.selectExpr("doc_id", "string(kept)"),
        enumerate([*texts[:3], "", "", "-1234-"]),
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_substrings(make_documents_df(spark, [])).isEmpty()


def test_job_matches_brute_force(spark, tiny):
    rows = tiny.rows("documents")
    expected = expected_rows(
        [row["doc_id"] for row in rows], [utf8(row["text"]) for row in rows], 200
    )
    digests = [
        (doc_id, size, size - len(deduped_text), len(spans), sha256(deduped_text))
        for doc_id, size, spans, deduped_text in expected
    ]
    assert_rows(jobs.dedup_substrings(spark, tiny.dir), digests)
