"""Tests for byte pair encoding with a pair occurrence index, using the `tokenizers` library as the reference."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyforge.llm import bpe, jobs
from tallyforge.llm.pretokens import find_word_boundaries
from tallyforge.runtime import create_local_df
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    make_documents_df,
    load_reference_tokenizer,
    sha256,
)
from tests.support import assert_rows

LIBRARY = load_reference_tokenizer()
VOCABULARY = bpe.Vocabulary()

CHARACTERS = "'''srtevlmdS   \n\t\x1c\x85\xa0\u3000a0²!é日😀\0"
FRAGMENTS = [*CHARACTERS, "<|endoftext|>", "<|end", "oftext|>", "aaaaa", "....."]


@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join)
        | st.text(max_size=12),
        min_size=1,
    )
)
@settings(deadline=None, max_examples=300)
def test_batch_encoding_matches_reference_on_edge_cases(texts):
    encoded = VOCABULARY.encode(pa.array([text.encode() for text in texts]))
    assert encoded.to_pylist() == [
        LIBRARY.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert VOCABULARY.decode(encoded) == texts


def test_pretokenization_matches_reference_across_unicode_scripts():
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x20000),
        *range(0x20000, 0x110000, 101),
    ]
    text = "".join(f"a{character}1{character}!" for character in map(chr, code_points))
    data = np.frombuffer(text.encode(), np.uint8)
    lengths = np.diff(
        np.flatnonzero(find_word_boundaries(data, np.array([0, len(data)])))
    )
    assert lengths.tolist() == [
        len(word) for word, _ in LIBRARY.pre_tokenizer.pre_tokenize_str(text)
    ]


def test_edge_case_documents_round_trip(spark, documents, monkeypatch):
    monkeypatch.setattr(bpe, "SLICE_BYTES", 100_000)
    decoded_df = bpe.decode(
        bpe.encode(
            make_documents_df(spark, documents).selectExpr("*", "1 AS token_ids"),
            VOCABULARY,
        ),
        VOCABULARY,
    )
    assert decoded_df.columns == [
        *documents[0],
        *CONFLICTING_COLUMNS,
        "token_ids",
        "decoded",
    ]
    texts = [(row["doc_id"], row["text"] or "") for row in documents]
    expected = [
        (doc_id, LIBRARY.encode(text, add_special_tokens=False).ids, text)
        for doc_id, text in texts
    ]
    assert_rows(decoded_df.select("doc_id", "token_ids", "decoded"), expected)
    assert bpe.decode(
        bpe.encode(make_documents_df(spark, []), VOCABULARY), VOCABULARY
    ).isEmpty()


def test_decoding_arbitrary_ids_matches_reference(spark):
    rng = random.Random(0)
    id_lists = [
        [
            rng.choice([rng.randrange(256), rng.randrange(50_300), 50_256])
            for _ in range(20)
        ]
        for _ in range(99)
    ]
    df = create_local_df(
        spark,
        enumerate([*id_lists, None, [None, -1, 64]]),
        "id int, token_ids array<int>",
    )
    expected = [
        *(LIBRARY.decode(ids, skip_special_tokens=False) for ids in id_lists),
        "",
        "a",
    ]
    assert_rows(bpe.decode(df, VOCABULARY, keep=["id"]), enumerate(expected))


def test_invalid_utf8_bytes_are_replaced(spark):
    # Synthetic text that deliberately contains an invalid UTF-8 byte.
    malformed_df = spark.sql("SELECT 1 AS id, string(X'61FF62') AS text")
    assert (
        bpe.encode(malformed_df, VOCABULARY, keep=["id"]).first().token_ids
        == LIBRARY.encode("a\ufffdb").ids
    )


def test_job_digests_match_reference(spark, tiny):
    expected = []
    for row in tiny.rows("documents"):
        ids = LIBRARY.encode(row["text"], add_special_tokens=False).ids
        decoded = LIBRARY.decode(ids, skip_special_tokens=False)
        expected.append(
            (
                row["doc_id"],
                len(ids),
                sha256(",".join(map(str, ids)).encode()),
                sha256(decoded.encode()),
            )
        )
    assert_rows(jobs.token_round_trip(spark, tiny.dir), expected)


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(ValueError):
        bpe.Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
