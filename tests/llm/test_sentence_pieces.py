import os
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from sentencepiece import SentencePieceProcessor

from tallyforge.llm import jobs, sentence_pieces
from tallyforge.llm.piece_model import PieceModel, disable_dummy_prefix
from tallyforge.llm.piece_pairs import PiecePairs
from tallyforge.llm.sentence_pieces import Codec, merge_by_score
from tallyforge.runtime import create_local_df
from tests.llm.corpus import make_documents_df, sha256
from tests.support import assert_rows, collect_dicts

MODEL_BYTES = Path(
    os.environ["TOKENIZER_DIR"], sentence_pieces.DEFAULT_FILE
).read_bytes()
REFERENCE_PROCESSOR = SentencePieceProcessor(model_proto=MODEL_BYTES)
CODEC = Codec(MODEL_BYTES)


def encoded(texts: list[str], codec: Codec = CODEC) -> list[list[int]]:
    return codec.encode(
        pa.array([text.encode() for text in texts], pa.binary())
    ).to_pylist()


@given(
    st.text("abc", max_size=14),
    st.dictionaries(st.text("abc", min_size=2, max_size=4), st.integers(0, 3)),
)
def test_merges_best_ranked_pair_first_with_leftmost_tiebreak(text, ranks):
    symbols = list(text)
    while pairs := [
        (ranks[a + b], pos)
        for pos, (a, b) in enumerate(zip(symbols, symbols[1:]))
        if a + b in ranks
    ]:
        _, pos = min(pairs)
        symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
    assert merge_by_score(text, ranks) == symbols


@settings(deadline=None)
@given(
    st.lists(st.text("ab é語", max_size=14)),
    st.dictionaries(
        st.text("ab é", min_size=1, max_size=3), st.integers(0, 3), min_size=10
    ),
)
def test_vectorized_merge_matches_per_text_heap_merge(texts, ranks):
    ids = {piece: piece_id for piece_id, piece in enumerate(ranks, 256)}
    expected = [
        [
            i
            for symbol in merge_by_score(text, ranks)
            for i in ([ids[symbol]] if symbol in ids else symbol.encode())
        ]
        for text in texts
    ]
    assert (
        PiecePairs(ids, ranks, {byte: byte for byte in range(256)})
        .encode(texts)
        .to_pylist()
        == expected
    )


def test_only_long_segments_fall_back_to_heap_merge(monkeypatch):
    fallback_segments, long_word = [], "therein" * 100
    monkeypatch.setattr(
        sentence_pieces,
        "merge_by_score",
        lambda *args: fallback_segments.append(args[0]) or merge_by_score(*args),
    )
    texts = ["several distinct words, naïve 語 and 🦩", f"{long_word} and so on"]
    assert encoded(texts, Codec(MODEL_BYTES)) == REFERENCE_PROCESSOR.encode(
        texts
    ) and fallback_segments == [f"▁{long_word}"]


@settings(deadline=None, max_examples=300)
@given(st.lists(st.text() | st.text(" ▁\n\tthein.=-1é語<s>"), min_size=1))
def test_encode_matches_reference(texts):
    assert encoded(texts) == REFERENCE_PROCESSOR.encode(texts)


def test_space_runs_with_tied_scores_match_reference():
    texts = [
        f"{prefix}{' ' * n}{suffix}"
        for n in range(70)
        for prefix in ("", "a")
        for suffix in ("", "the", "\n")
    ]
    assert encoded(texts) == REFERENCE_PROCESSOR.encode(texts)


def test_decode_matches_reference():
    rng = random.Random(0)
    edge_case_ids = [
        0,
        1,
        2,
        *(3 + byte for byte in "é語😀 ▁".encode()),
        *REFERENCE_PROCESSOR.encode("the  end"),
        REFERENCE_PROCESSOR.encode("1")[0],
    ]
    id_lists = [
        rng.choices(edge_case_ids + rng.sample(range(32_000), 3), k=rng.randint(1, 7))
        for _ in range(5000)
    ]
    assert CODEC.decode(
        pa.array(id_lists, pa.list_(pa.int32()))
    ) == REFERENCE_PROCESSOR.decode(id_lists)


def test_round_trip_without_dummy_prefix():
    codec = Codec(disable_dummy_prefix(MODEL_BYTES))
    texts = ["the end", " the end", ""]
    assert encoded(texts, codec) == SentencePieceProcessor(
        model_proto=disable_dummy_prefix(MODEL_BYTES)
    ).encode(texts)
    assert codec.decode(pa.array(encoded(texts, codec))) == texts


def test_segment_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(sentence_pieces, "KNOWN_STRETCHES", 2)
    for text in ("one two three four", "four five", "one six"):
        assert (
            encoded([text]) == REFERENCE_PROCESSOR.encode([text])
            and len(CODEC.known) <= 4
        )


def test_encode_raises_on_reference_mismatch():
    codec = Codec(MODEL_BYTES)
    del codec.ranks["▁the"]
    with pytest.raises(RuntimeError, match="the"):
        encoded(["fine", "not the first text"], codec)


def test_rejects_unsupported_models():
    unigram_spec = bytes([0x12, 2, 0x18, 1])
    collapse_whitespace_spec = bytes([0x1A, 2, 0x20, 1])
    with pytest.raises(ValueError, match="merge type and keep all spaces"):
        PieceModel.parse(MODEL_BYTES + unigram_spec + collapse_whitespace_spec)


def test_round_trip_handles_edge_case_documents(spark, documents):
    rows = [
        *documents,
        documents[0] | {"text": "longer than a whole batch of texts " * 200_000},
    ]
    input_df = make_documents_df(spark, rows).selectExpr(
        "*", "'old' AS token_ids", "1 AS ids"
    )
    decoded_df = sentence_pieces.decode(sentence_pieces.encode(input_df))
    assert decoded_df.columns == [
        *input_df.drop("token_ids").columns,
        "token_ids",
        "decoded",
    ]
    results = collect_dicts(decoded_df.select("text", "token_ids", "decoded"))
    assert len(results) == len(rows)
    for text, ids, decoded in map(dict.values, results):
        assert ids == REFERENCE_PROCESSOR.encode(text or "") and decoded == (text or "")


def test_handles_edge_case_token_ids_and_invalid_utf8(spark):
    token_ids_df = create_local_df(
        spark, [(None,), ([],), ([1, None, 272, 2],)], "token_ids array<bigint>"
    )
    assert_rows(
        sentence_pieces.decode(token_ids_df, check_all=True).select("decoded"),
        [("",), ("",), ("the",)],
    )
    with pytest.raises(PythonException, match="ids must lie"):
        sentence_pieces.decode(spark.sql("SELECT array(32000) AS token_ids")).collect()
    invalid_utf8_df = sentence_pieces.round_trip(
        spark.sql("SELECT 1 AS id, string(X'61FF') AS text"), keep=["id"]
    )
    assert invalid_utf8_df.first().decoded == "a�"


def test_empty_input_returns_no_rows(spark):
    assert sentence_pieces.round_trip(make_documents_df(spark, [])).count() == 0


def test_job_digests_match_reference(spark, sample):
    expected = [
        (
            row["doc_id"],
            len(ids),
            sha256(",".join(map(str, ids)).encode()),
            sha256(REFERENCE_PROCESSOR.decode(ids).encode()),
        )
        for row in sample.rows("documents")
        for ids in [REFERENCE_PROCESSOR.encode(row["text"])]
    ]
    assert_rows(jobs.piece_round_trip(spark, sample.dir, check_all=True), expected)


def test_job_validates_every_encode_and_decode_against_reference(
    spark, tmp_path, monkeypatch
):
    n_encoded, n_decoded = (spark.sparkContext.accumulator(0) for _ in range(2))

    class CountingLibrary:
        def __init__(self, library):
            self.library = library

        def encode(self, texts, **options):
            n_encoded.add(len(texts))
            return self.library.encode(texts, **options)

        def decode(self, ids):
            n_decoded.add(1)
            return self.library.decode(ids)

    def make_counting_codec():
        codec = Codec(MODEL_BYTES)
        codec.library = CountingLibrary(codec.library)
        return codec

    monkeypatch.setattr(
        sentence_pieces, "_shared_codec", lambda *_: make_counting_codec
    )
    documents_table = pa.table(
        {"doc_id": range(500), "text": [f"text number {i}" for i in range(500)]}
    )
    pq.write_table(documents_table, tmp_path / "documents.parquet")
    assert (
        len(jobs.piece_round_trip(spark, str(tmp_path)).collect())
        == n_encoded.value
        == n_decoded.value
        == 500
    )
