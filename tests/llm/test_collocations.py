import re
from collections import Counter

import pyarrow as pa
import pytest

from tallyforge.llm import jobs
from tallyforge.llm.collocations import (
    CountingConfig,
    rank_collocations,
    find_frequent_phrases,
)
from tallyforge.llm.jobs_sql import COLLOCATIONS_SQL
from tallyforge.llm.ngrams import NGrams
from tallyforge.runtime import create_local_df
from tests.llm.corpus import ascii_lower, make_documents_df, make_texts_df
from tests.support import assert_matches_sql, assert_rows

PHRASE_SCHEMA = "cohort string, phrase string, n_words int, frequency bigint"


def counted(rows: list[dict], max_words: int = 5) -> Counter:
    """Count n-grams by (language, words). An empty word tuple holds the language's total word count."""
    counts = Counter()
    for row in rows:
        lang = "und" if row["lang"] is None else row["lang"]
        for segment in re.split("[.,;:!?\n-\r]", ascii_lower(row["text"] or "")):
            words = tuple(re.findall("[^ \t]+", segment))
            counts[lang, ()] += len(words)
            for size in range(1, max_words + 1):
                counts.update(
                    (lang, words[start : start + size])
                    for start in range(len(words) - size + 1)
                )
    return counts


def ranked(counts: Counter, min_count: int, percent: int) -> list[tuple]:
    candidates = {
        (lang, words): freq
        for (lang, words), freq in counts.items()
        if len(words) > 1 and freq >= min_count
    }
    subsumed = {
        (lang, words[start:stop])
        for (lang, words), freq in candidates.items()
        for stop in range(len(words) + 1)
        for start in range(stop)
        if stop - start < len(words)
        and 100 * freq >= percent * counts[lang, words[start:stop]]
    }
    scored = []
    for lang, words in candidates.keys() - subsumed:
        freq, total_words = counts[lang, words], counts[lang, ()]
        splits = [
            (k, counts[lang, words[:k]], counts[lang, words[k:]])
            for k in range(1, len(words))
        ]
        score, *split = min(
            (1000 * freq * total_words // (head * tail), k, head, tail)
            for k, head, tail in splits
        )
        scored.append((lang, " ".join(words), freq, *split, total_words, score))
    scored.sort(key=lambda row: (-row[-1], -row[2], row[1].encode()))
    by_lang = (
        [row for row in scored if row[0] == lang] for lang in {row[0] for row in scored}
    )
    return [
        (row[0], rank, *row[1:])
        for lang_rows in by_lang
        for rank, row in enumerate(lang_rows, start=1)
    ]


def test_phrase_fingerprints_are_position_independent():
    chunk = pa.table(
        {
            "cohort": [b"x", b"x", b"y"],
            "data": [b"a b a\tB  a.b\n", b"c a b\n", b"a b\n"],
        }
    )
    ngrams = NGrams(chunk, max_words=3)
    cohort_x_counts = {
        "a": 4,
        "b": 4,
        "c": 1,
        "a b": 3,
        "b a": 2,
        "c a": 1,
        "a b a": 2,
        "b a b": 1,
        "c a b": 1,
    }
    assert sorted(ngrams.counts) == sorted([*cohort_x_counts.values(), 1, 1, 1])
    other_ngrams = NGrams(
        pa.table({"cohort": [b"x"], "data": [b"z z z, b a b\n"]}), max_words=3
    )
    assert len(set(ngrams.fingerprints) & set(other_ngrams.fingerprints)) == len(
        ["a", "b", "a b", "b a", "b a b"]
    )


@pytest.mark.parametrize(
    "counting",
    [
        CountingConfig(),
        CountingConfig(chunk_bytes=20_000, bucket_bytes=50_000),
        CountingConfig(bits=12),
        CountingConfig(bits=1),
    ],
    ids=["usual", "many chunks", "many collisions", "only collisions"],
)
def test_phrase_counts_are_exact_for_any_counting_config(spark, documents, counting):
    phrases_df = find_frequent_phrases(
        make_documents_df(spark, documents), by="lang", min_count=4, counting=counting
    )
    counts = counted(documents).items()
    assert_rows(
        phrases_df,
        [
            (lang, " ".join(words), len(words), n)
            for (lang, words), n in counts
            if n >= 4 or not words
        ],
    )


@pytest.mark.parametrize("percent", [100, 60])
def test_collocations_match_reference_on_edge_cases(spark, documents, percent, request):
    if percent < 100:
        request.getfixturevalue("cluster_like")
    conflicting_df = make_documents_df(spark, documents).selectExpr(
        "*", "1 AS cohort", "2 AS phrase", "3 AS chunk"
    )
    ranked_df = rank_collocations(
        find_frequent_phrases(conflicting_df, by="lang", min_count=3), percent
    )
    assert_rows(ranked_df, ranked(counted(documents), 3, percent))


def test_counts_repeated_phrase_in_text_larger_than_chunk(spark):
    phrases_df = find_frequent_phrases(
        make_texts_df(spark, ["ha " * 2_500_000, "HA ha"]), max_words=2
    )
    assert_rows(
        phrases_df,
        [
            ("und", "", 0, 2_500_002),
            ("und", "ha", 1, 2_500_002),
            ("und", "ha ha", 2, 2_500_000),
        ],
    )


def test_scores_are_exact_beyond_64_bits_and_ties_use_byte_order(spark):
    total = 10**14 + 31
    freq = 10**12 + 39
    head = 3 * 10**12 + 1
    tail = 7 * 10**12 + 3
    suffixes = ["～", "😀", "z"]
    rows = [("en", "", 0, total), ("en", "a", 1, head)]
    rows += [
        row
        for suffix in suffixes
        for row in (("en", suffix, 1, tail), ("en", f"a {suffix}", 2, freq))
    ]
    ranked_df = rank_collocations(
        create_local_df(spark, rows, PHRASE_SCHEMA), top=2
    ).select("rank", "phrase", "score")
    assert_rows(
        ranked_df,
        [
            (1, "a z", 1000 * freq * total // (head * tail)),
            (2, "a ～", 1000 * freq * total // (head * tail)),
        ],
    )


@pytest.mark.parametrize("texts", [[], [None, "", " .,\n"], ["too rare"]])
def test_result_is_empty_without_frequent_phrases(spark, texts):
    assert (
        rank_collocations(find_frequent_phrases(make_texts_df(spark, texts))).count()
        == 0
    )


def test_job_matches_reference_sql(spark, sample):
    assert_matches_sql(jobs.mine_phrases(spark, sample.dir), sample, COLLOCATIONS_SQL)
