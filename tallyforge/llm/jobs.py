"""Jobs that run each operator on a full input table with production settings.

Jobs that rewrite text output a SHA-256 digest of each result so that runs can be compared cheaply.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyforge.llm import bpe, impact_search, language_id, merkle, sentence_pieces
from tallyforge.llm.collocations import rank_collocations, find_frequent_phrases
from tallyforge.llm.line_dedup import drop_common_lines
from tallyforge.llm.packing import pack
from tallyforge.llm.quality import evaluate_quality
from tallyforge.llm.rows import digest, limit_arrow_batch_size, utf8
from tallyforge.llm.sharding import assign_shards
from tallyforge.llm.simhash import group_near_duplicates
from tallyforge.llm.substring_dedup import remove_repeated_substrings
from tallyforge.llm.url_filter import classify_urls
from tallyforge.runtime import create_local_df, spread

# Default URL rules as (host, path, verdict), used when no rules table is given.
URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)


def pack_documents(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Pack all documents into training sequences of 256 to 8,192 tokens."""
    return pack_texts(_read_documents(spark, data_dir), tokenizer)


def pack_texts(documents: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Pack documents by token count plus one end-of-text token, so even an empty document takes up a position."""
    encoded = bpe.encode(documents, bpe.Vocabulary(tokenizer), keep=["doc_id"])
    return pack(
        encoded.selectExpr("doc_id", "size(token_ids) + 1 AS size"), "doc_id", "size"
    )


def shard_documents(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """Assign documents to shards balanced by size (text bytes plus 8 for the ID), co-locating identical texts."""
    with_sizes = _read_documents(spark, data_dir).selectExpr(
        "doc_id",
        f"octet_length({utf8('text')}) + 8L AS size",
        f"crc32({utf8('text')}) AS text_crc32",
        f"{digest(utf8('text'))} AS content",
    )
    assigned = assign_shards(
        with_sizes,
        shards,
        "size",
        "content",
        "doc_id",
        keep=["doc_id", "size", "text_crc32"],
    )
    return assigned.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Encode every document with a byte-level BPE vocabulary and decode it again."""
    return _token_digests(
        bpe.round_trip(
            _read_documents(spark, data_dir), bpe.Vocabulary(tokenizer), keep=["doc_id"]
        )
    )


def piece_round_trip(
    spark: SparkSession, data_dir: str, model: str | None = None, check_all: bool = True
) -> DataFrame:
    """Encode every document with a SentencePiece BPE model and decode it again.

    Both results are validated against the `sentencepiece` library for every text, or for one text per batch if
    `check_all` is false.
    """
    documents = _read_documents(spark, data_dir)
    return _token_digests(
        sentence_pieces.round_trip(
            documents, model, keep=["doc_id"], check_all=check_all
        )
    )


def filter_urls(
    spark: SparkSession, data_dir: str, rules: str | None = None
) -> DataFrame:
    """Allow or block each page by its URL. `rules` is the path to a Parquet table of host, path and verdict."""
    schema = "host string, path string, verdict string"
    rules_df = (
        spark.read.schema(schema).parquet(rules)
        if rules
        else create_local_df(spark, URL_RULES, schema)
    )
    return classify_urls(
        spark.read.parquet(f"{data_dir}/pages.parquet"), rules_df, keep=["page_id"]
    )


def identify_languages(
    spark: SparkSession, data_dir: str, sample_windows: int = 16_000
) -> DataFrame:
    """Train a language classifier on two thirds of the documents and predict the language of all of them.

    The training sample size is capped by `sample_windows`.
    """
    held_out_expr = "coalesce(crc32(string(doc_id)) % 3 = 1, false) AS held_out"
    documents = _read_documents(spark, data_dir).selectExpr(
        "doc_id", "text", "lang", held_out_expr
    )
    training_config = language_id.TrainingConfig(sample_windows=sample_windows)
    model = language_id.train(documents.where("NOT held_out"), training=training_config)
    return language_id.identify_language(documents, model, keep=["doc_id", "held_out"])


def dedup_lines(
    spark: SparkSession, data_dir: str, min_documents: int = 10
) -> DataFrame:
    """Drop boilerplate lines shared by many documents, such as menus and licence notices."""
    cleaned = drop_common_lines(
        _read_documents(spark, data_dir), min_documents=min_documents, keep=["doc_id"]
    )
    return cleaned.selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(text, 256) AS kept_sha256"
    )


def dedup_substrings(
    spark: SparkSession, data_dir: str, min_bytes: int = 200
) -> DataFrame:
    """Remove substrings of at least `min_bytes` bytes that occur more than once in the corpus."""
    return remove_repeated_substrings(
        _read_documents(spark, data_dir), min_bytes=min_bytes, keep=["doc_id"]
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - octet_length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def search_embeddings(
    spark: SparkSession, data_dir: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Run an exact top-k search over all embeddings, quantised in steps of 1/256.

    The queries are the embeddings whose ID is a multiple of `query_every`.
    """
    vector_expr = f"{impact_search.quantise('embedding', 256)} AS vector"
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet").selectExpr(
        "vec_id", vector_expr
    )
    index = impact_search.build_index(vectors, "vec_id", "vector")
    matches = impact_search.search(
        index, vectors.where(f"vec_id % {query_every} = 0"), "vec_id", "vector", k
    )
    return matches.withColumnRenamed("match_id", "vec_id")


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reject documents that are short, repetitive, or outliers within their language and source."""
    return evaluate_quality(_read_documents(spark, data_dir), keep=["doc_id"])


def near_duplicates(
    spark: SparkSession, data_dir: str, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Cluster near-duplicate documents by linking SimHash fingerprints within Hamming distance `max_distance`."""
    documents = _read_documents(spark, data_dir)
    grouped = group_near_duplicates(
        documents,
        shingle_words=shingle_words,
        max_distance=max_distance,
        keep=["doc_id"],
    )
    return grouped.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
        "is_representative",
    )


def mine_phrases(
    spark: SparkSession,
    data_dir: str,
    min_count: int = 100,
    max_words: int = 5,
    top: int = 2000,
) -> DataFrame:
    """Rank each language's frequent phrases by lift: observed frequency relative to that expected from their parts."""
    phrases = find_frequent_phrases(
        _read_documents(spark, data_dir),
        by="lang",
        min_count=min_count,
        max_words=max_words,
    )
    count_exprs = [
        "frequency AS a",
        "head_frequency AS l",
        "tail_frequency AS r",
        "cohort_words AS n",
    ]
    return rank_collocations(phrases, top=top).selectExpr(
        "cohort AS lang", "rank", "phrase", *count_exprs, "score"
    )


def audit_manifest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build a Merkle manifest of the documents and verify each document's inclusion proof against its root.

    To demonstrate tamper detection, line feeds are stripped from about half of the texts before verification. The
    manifest is saved if an `output` directory is given.
    """
    fields = ["doc_id", "source", "lang", "n_chars", "text"]
    tampered_text = "if(crc32(string(doc_id)) % 2 = 0, replace(text, '\\n', ''), text)"
    documents = _read_documents(spark, data_dir).selectExpr(
        *fields, f"{merkle.row_digest([*fields[:-1], tampered_text])} AS shown"
    )
    manifest = merkle.Manifest.build(
        documents, "doc_id", "source", fields, keep=["doc_id", "shown"]
    )
    if output:
        manifest.save(f"{output}/manifest")
    return manifest.proofs().selectExpr(
        "* EXCEPT (shown, proof)",
        "sha2(array_join(transform(proof, step -> step.before || step.after), ''), 256) AS proof_sha256",
        f"{merkle.fold('shown', 'proof')} AS folded_root",
        "folded_root = root AS verified",
    )


def _token_digests(round_trips: DataFrame) -> DataFrame:
    return round_trips.selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(concat_ws(',', cast(token_ids AS array<string>)), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    limit_arrow_batch_size(spark)
    return spread(spark.read.parquet(f"{data_dir}/documents.parquet"))


JOBS = (
    pack_documents,
    shard_documents,
    token_round_trip,
    filter_urls,
    identify_languages,
    dedup_lines,
    dedup_substrings,
    search_embeddings,
    judge_documents,
    near_duplicates,
    piece_round_trip,
    mine_phrases,
    audit_manifest,
)
