"""Edge-case documents and brute-force reference implementations of the corpus operators."""

import hashlib
import os
import random
import re
from collections import Counter
from collections.abc import Iterable, Sequence

import xxhash
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from tallyforge.llm.bpe import DEFAULT_FILE
from tallyforge.runtime import create_local_df, materialize

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Names that could collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "carried",
    "data",
    "owner",
    "lot",
    "count",
    "size",
    "position",
    "_salt",
    "document",
    "a.b`c",
)


def generate_text(seed: int, n_words: int) -> str:
    """Generate text from random words that rarely repeat."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghiklmnoprstué", k=rng.randint(2, 8)))
        for _ in range(n_words)
    )


def add_edge_case_documents(rows: list[dict]) -> list[dict]:
    """Return `rows` plus synthetic documents with nulls, blank and long texts, duplicates and repeated IDs."""
    passage = generate_text(1, 60)
    texts = [
        None,
        None,
        "",
        " \t\r\n\v\f",
        "\n\n",
        "one",
        "ONE two",
        "12 34 !?",
        "É é\u00a0x\u2028y 日本語 😀",
    ]
    texts += [
        generate_text(2, 30_000),
        "a" * 70_000,
        "spam and eggs " * 200,
        passage,
        passage,
        passage.upper(),
    ]
    texts += [
        f"{generate_text(10 + i, 70)}\n  Shared FOOTER line\r\n{passage} {generate_text(40 + i, 5)}"
        for i in range(12)
    ]
    extra_rows = [
        {
            "doc_id": 10_000 + i,
            "text": text,
            "lang": "en",
            "source": "src0",
            "n_chars": len(text or ""),
        }
        for i, text in enumerate(texts)
    ]
    null_rows = [
        rows[i] | {name: None, "text": generate_text(100 + i, 80)}
        for i, name in enumerate(rows[0])
        if name != "text"
    ]
    return [
        *rows,
        *extra_rows,
        *null_rows,
        dict.fromkeys(rows[0]),
        rows[7],
        rows[7],
        extra_rows[-1],
    ]


def make_documents_df(
    spark: SparkSession, rows: Iterable[dict], num_partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame with an extra column for each name in `CONFLICTING_COLUMNS`."""
    df = create_local_df(
        spark, [row.values() for row in rows], DOCUMENT_SCHEMA
    ).repartition(num_partitions)
    extra_columns = [
        f"map('kept', 1) AS `{name.replace('`', '``')}`" for name in CONFLICTING_COLUMNS
    ]
    return materialize(df).selectExpr("*", *extra_columns)


def make_texts_df(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    return materialize(
        create_local_df(
            spark, enumerate(texts), "doc_id bigint, text string"
        ).repartition(3)
    )


def utf8(text: str | None) -> bytes:
    return (text or "").encode()


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def words(text: str | None) -> list[str]:
    return re.findall("[^ \t-\r]+", text or "")


def ascii_lower(text: str) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text)


def load_reference_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE))


def expected_line_dedup(
    texts: Sequence[str | None], min_documents: int
) -> list[tuple[str, int, int]]:
    """Return (deduplicated text, total line count, dropped line count) for each text."""
    docs = [
        [
            (line, ascii_lower(line.strip(" \t\n\v\f\r")))
            for line in (text or "").split("\n")
        ]
        for text in texts
    ]
    doc_frequency = Counter(
        key for lines in docs for key in {key for _, key in lines if key}
    )
    deduped_docs = [
        [line for line, key in lines if doc_frequency[key] < min_documents]
        for lines in docs
    ]
    return [
        ("\n".join(deduped), len(lines), len(lines) - len(deduped))
        for deduped, lines in zip(deduped_docs, docs)
    ]


def find_duplicate_spans(
    texts: Sequence[bytes], window_size: int
) -> list[list[tuple[int, int]]]:
    window_counts = Counter(
        text[i : i + window_size]
        for text in texts
        for i in range(len(text) - window_size + 1)
    )
    spans = []
    for text in texts:
        duplicate_mask = bytearray(len(text))
        for i in range(len(text) - window_size + 1):
            if window_counts[text[i : i + window_size]] > 1:
                duplicate_mask[i : i + window_size] = b"x" * window_size
        spans.append([match.span() for match in re.finditer(b"x+", duplicate_mask)])
    return spans


def get_parts_outside_spans(
    text: bytes, spans: Sequence[tuple[int, int]]
) -> list[bytes]:
    return [
        text[stop:start]
        for (_, stop), (start, _) in zip([(0, 0), *spans], [*spans, (len(text), 0)])
    ]


def simhash(text: str | None, shingle_size: int = 3) -> int:
    tokens = words(ascii_lower(text or ""))
    shingles = (
        [
            tokens[i : i + shingle_size]
            for i in range(max(len(tokens) - shingle_size, 0) + 1)
        ]
        if tokens
        else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), seed=42)
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, frozenset]:
    """Map each node to the set of nodes in its connected component."""
    members = {node: {node} for node in nodes}
    for a, b in edges:
        if members[a] is not members[b]:
            small, large = sorted((members[a], members[b]), key=len)
            large |= small
            members |= dict.fromkeys(small, large)
    frozen = {
        id(group): frozenset(group)
        for group in {id(group): group for group in members.values()}.values()
    }
    return {node: frozen[id(group)] for node, group in members.items()}


def find_near_duplicate_clusters(
    fingerprints: Iterable[int], max_distance: int
) -> dict[int, frozenset]:
    distinct = set(fingerprints)
    edges = (
        (a, b)
        for a in distinct
        for b in distinct
        if ((a ^ b) % (1 << 64)).bit_count() <= max_distance
    )
    return find_connected_components(distinct, edges)


def compute_quality_counts(text: str | None) -> tuple[int, int, int, int, int]:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + j
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for j in range(3)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(tokens),
        sum(map(len, tokens)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )
