"""Corpus pipeline: filter documents by quality, run three deduplication stages, and pack training sequences.

Each stage takes a SparkSession, the previous stage's output, and the input directory. All stages except the last
preserve the input columns, modifying only `text` and its length `n_chars` (if that is an integer column). Null text is
treated as empty, other nulls are treated as ordinary values, duplicate rows count as separate documents, and empty
input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegralType

from tallyforge.functions.literals import quote
from tallyforge.llm.jobs import pack_texts
from tallyforge.llm.line_dedup import drop_common_lines
from tallyforge.llm.quality import evaluate_quality
from tallyforge.llm.rows import limit_arrow_batch_size
from tallyforge.llm.simhash import group_near_duplicates
from tallyforge.llm.substring_dedup import remove_repeated_substrings
from tallyforge.runtime import spread
from tallyforge.sources.outputs import Outputs


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that are short, repetitive, or outliers within their language and source."""
    evaluated = evaluate_quality(
        _with_document_struct(docs, "text", "lang", "source"), keep=["document"]
    )
    return evaluated.where("kept").select("document.*")


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in at least ten documents. All documents are retained, even if they become empty."""
    cleaned = drop_common_lines(
        _with_document_struct(docs, "text"), min_documents=10, keep=["document"]
    )
    return _apply_text_changes(cleaned, "text", changed="n_dropped > 0")


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster connected by a SimHash Hamming distance of at most 2."""
    grouped = group_near_duplicates(
        _with_document_struct(docs, "doc_id", "text"),
        shingle_words=3,
        max_distance=2,
        keep=["document"],
    )
    return grouped.where("is_representative").select("document.*")


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all repeated substrings of at least 200 bytes, widened to character boundaries. No rows are dropped."""
    cleaned = remove_repeated_substrings(
        _with_document_struct(docs, "text"),
        min_bytes=200,
        keep=["document"],
        whole_characters=True,
    )
    return _apply_text_changes(cleaned, "string(kept)", changed="size(spans) > 0")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack document tokens into training sequences, returning one row per document chunk."""
    return pack_texts(_with_document_struct(docs, "doc_id", "text"))


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", remove_common_lines),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("suffix_array_dedup", remove_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table and return the final result.

    Each result is written as Parquet under the stage's name and read back by the next stage. Results are written to
    `output`, which defaults to a new directory under `spark.checkpoint.dir`.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    with Outputs(spark, output) as writer:
        for name, stage in STAGES:
            docs = writer.store(name, stage(spark, docs, sf_dir))
    return docs


def _with_document_struct(docs: DataFrame, *input_cols: str) -> DataFrame:
    """Select the input columns plus the full row as a `document` struct, so operator outputs cannot overwrite it."""
    limit_arrow_batch_size(docs.sparkSession)
    return spread(docs).selectExpr("struct(*) AS document", *input_cols)


def _apply_text_changes(cleaned: DataFrame, text_expr: str, changed: str) -> DataFrame:
    """Unnest the `document` struct, updating the text and its length in rows where `changed` is true."""
    schema = cleaned.schema["document"].dataType
    replacements = {"text": text_expr}
    if "n_chars" in schema.names and isinstance(
        schema["n_chars"].dataType, IntegralType
    ):
        replacements["n_chars"] = f"length({text_expr})"

    def build_column_expr(name: str) -> str:
        original = f"document.{quote(name)}"
        return (
            f"if({changed}, {replacements[name]}, {original}) AS {name}"
            if name in replacements
            else original
        )

    return cleaned.selectExpr(*map(build_column_expr, schema.names))
