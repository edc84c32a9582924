"""Tests that compare each corpus pipeline stage with a brute-force reference run on the previous stage's output."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm import corpus
from tests.support import assert_rows, collect_dicts, read_output_rows

STAGE_NAMES = [name for name, _ in corpus_pipeline.STAGES]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("pipeline")


@pytest.fixture(scope="module")
def stages(spark, documents, folder) -> list[list[dict]]:
    """Return the input rows, with extra columns that conflict with operator outputs, then each stage's output rows."""
    result_columns = ("kept", "n_lines", "fingerprint", "spans", "token_ids")
    df = corpus.make_documents_df(spark, documents).selectExpr(
        "*", *(f"'old' AS {name}" for name in result_columns)
    )
    df.write.parquet(str(folder / "documents.parquet"))
    final_rows = collect_dicts(corpus_pipeline.run(spark, str(folder), str(folder)))
    return [
        *(
            read_output_rows(folder, name)
            for name in ["documents.parquet", *STAGE_NAMES[:-1]]
        ),
        final_rows,
    ]


def replace_texts(rows: list[dict], texts: list[str]) -> list[dict]:
    return [
        (
            row
            if text == (row["text"] or "")
            else row | {"text": text, "n_chars": len(text)}
        )
        for row, text in zip(rows, texts)
    ]


def passes_quality_filter(text: str | None) -> bool:
    n_words, word_chars, n_symbols, _, n_repeat_words = corpus.compute_quality_counts(
        text
    )
    return n_words >= max(50, 2 * n_repeat_words) and n_symbols <= word_chars / 20


def test_columns_pass_through(stages):
    assert all(list(rows[0]) == list(stages[0][0]) for rows in stages[:-1])
    assert all(
        row["kept"] == row["fingerprint"] == row["spans"] == "old" for row in stages[-2]
    )


def test_quality_stage_filters_low_quality_documents(stages):
    input_rows, output_rows = stages[:2]
    valid_rows = [row for row in input_rows if passes_quality_filter(row["text"])]
    assert all(row in valid_rows for row in output_rows)
    assert 0.98 * len(valid_rows) <= len(output_rows) < len(input_rows)


def test_line_dedup_stage_matches_reference(stages):
    input_rows, output_rows = stages[1:3]
    texts = [
        text
        for text, _, _ in corpus.expected_line_dedup(
            [row["text"] for row in input_rows], 10
        )
    ]
    assert_rows(output_rows, replace_texts(input_rows, texts))
    assert any("FOOTER" in row["text"] for row in input_rows) and not any(
        "FOOTER" in text for text in texts
    )


def test_near_dedup_stage_keeps_one_row_per_cluster(stages):
    input_rows, output_rows = stages[2:4]
    clusters = corpus.find_near_duplicate_clusters(
        (corpus.simhash(row["text"]) for row in input_rows), 2
    )
    assert Counter(
        clusters[corpus.simhash(row["text"])] for row in output_rows
    ) == Counter(set(clusters.values()))
    assert len(output_rows) < len(input_rows) and all(
        row in input_rows for row in output_rows
    )


def test_passage_dedup_stage_matches_reference(stages):
    input_rows, output_rows = stages[3:5]
    data = [corpus.utf8(row["text"]) for row in input_rows]
    spans = corpus.find_duplicate_spans(data, 200)
    texts = [
        "".join(
            part.decode(errors="ignore")
            for part in corpus.get_parts_outside_spans(*pair)
        )
        for pair in zip(data, spans)
    ]
    assert any(spans)
    assert_rows(output_rows, replace_texts(input_rows, texts))


@pytest.mark.parametrize("name", ["simhash_near_dedup", "suffix_array_dedup"])
def test_stage_output_is_unchanged_without_broadcast(
    spark, folder, stages, cluster_like, name
):
    stage_index = STAGE_NAMES.index(name)
    input_df = spark.read.parquet(str(folder / STAGE_NAMES[stage_index - 1]))
    assert_rows(
        dict(corpus_pipeline.STAGES)[name](spark, input_df, str(folder)),
        stages[stage_index + 1],
    )


def test_packing_stage_preserves_token_counts(stages):
    tokenizer = corpus.load_reference_tokenizer()
    remaining_tokens = Counter()
    for row in stages[4]:
        remaining_tokens[row["doc_id"]] += len(tokenizer.encode(row["text"]).ids) + 1
    for piece in stages[5]:
        remaining_tokens[piece["doc_id"]] -= piece["n_tokens"]
    assert set(remaining_tokens.values()) == {0}


def test_text_rewriting_stages_preserve_null_and_empty_texts(spark, documents):
    rows = [row for row in documents if not row["text"]]
    for stage in (
        corpus_pipeline.remove_common_lines,
        corpus_pipeline.remove_repeated_passages,
    ):
        assert_rows(
            stage(spark, corpus.make_documents_df(spark, rows), "").select(
                *documents[0]
            ),
            rows,
        )


def test_null_and_empty_texts_form_one_cluster_and_can_be_packed(spark, documents):
    df = corpus.make_documents_df(
        spark, rows := [row for row in documents if not row["text"]]
    )
    assert corpus_pipeline.keep_one_of_near_duplicates(spark, df, "").count() == 1
    pieces_df = corpus_pipeline.pack_sequences(spark, df, "").select(
        "doc_id", "n_tokens"
    )
    assert_rows(pieces_df, [(row["doc_id"], 1) for row in rows])


def test_non_numeric_length_column_is_unchanged(spark):
    df = corpus.make_texts_df(spark, ["shared line"] * 10).selectExpr(
        "*", "map('a', 1) AS n_chars"
    )
    deduped_df = corpus_pipeline.remove_common_lines(spark, df, "")
    assert_rows(deduped_df.selectExpr("text", "n_chars.a"), [("", 1)] * 10)


def test_document_larger_than_batch_is_not_truncated(spark, documents, tmp_path):
    text = corpus.generate_text(3, 1_050_000)
    corpus.make_documents_df(spark, [documents[0] | {"text": text}]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    pieces = collect_dicts(corpus_pipeline.run(spark, str(tmp_path)))
    assert (
        sum(piece["n_tokens"] for piece in pieces)
        == len(corpus.load_reference_tokenizer().encode(text).ids) + 1
    )


def test_empty_input(spark, tmp_path):
    corpus.make_documents_df(spark, []).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
