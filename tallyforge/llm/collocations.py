"""Collocation mining based on fingerprints of all n-grams in a corpus.

Nearly all n-grams are rare, so they are counted without materializing their text:

1. Texts are packed into chunks of bounded size. A task hashes every n-gram in a chunk (see `ngrams`) and shuffles each
   distinct fingerprint, with its count and a pointer to its occurrences, to a bucket chosen by its leading bits.
2. Each bucket sums the counts and returns the pointers of the fingerprints that reach the threshold.
3. Each chunk verifies the referenced occurrences against its text and materializes only those phrases.
4. Counts are aggregated by phrase text, first per task and then per bucket, so hash collisions add work but never
   change the result.

Records are shuffled in packets of consecutive runs. A packet stores its chunk ID and first run index, from which each
record's pointer is derived, so a record takes about four bytes. A phrase emits one record per chunk regardless of its
frequency.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData

from tallyforge.functions.literals import literal, quote
from tallyforge.llm.arrays import (
    build_binary_array,
    flatten_binary_array,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
)
from tallyforge.llm.ngrams import NGrams
from tallyforge.llm.rows import split_batches, utf8
from tallyforge.operators.ordering import running_totals
from tallyforge.operators.relational import LookupTable, lookup
from tallyforge.runtime import materialize, materialize_with_total, sql

CHUNKS_PER_TASK = 8

# Counts are stored only for the `repeated` records, since most n-grams occur once in their chunk.
FINGERPRINT_PACKET_SCHEMA = "bucket int, chunk bigint, first_run bigint, fingerprints binary, repeated binary, counts binary"
PHRASE_SCHEMA = "cohort binary, phrase binary, n_words int, frequency bigint"


@dataclass(frozen=True)
class CountingConfig:
    """Partitioning and hashing settings for n-gram counting. They never affect the results.

    Each chunk holds about `chunk_bytes` of text, and there is one bucket per `bucket_bytes` of input. Fingerprints are
    truncated to their leading `bits` bits.
    """

    chunk_bytes: int = 3 << 20
    bucket_bytes: int = 8 << 20
    bits: int = 64


def find_frequent_phrases(
    df: DataFrame,
    text_col: str = "text",
    by: str | None = None,
    min_count: int = 100,
    max_words: int = 5,
    default_cohort: str = "und",
    counting: CountingConfig = CountingConfig(),
) -> DataFrame:
    """Find the phrases of 1 to `max_words` words that occur at least `min_count` times in a cohort.

    Returns `cohort`, `phrase`, `n_words` and `frequency`. The row with an empty phrase holds the cohort's total word
    count. The cohort is the `by` column cast to a string, or `default_cohort` if it is null.

    ASCII letters are lowercased. Texts are split into segments on `. , ; : ! ?` and line breaks, and segments into
    words on spaces and tabs. Every occurrence within a segment is counted, including overlapping occurrences and those
    in duplicate rows. Null and empty texts have no words, other columns are ignored, and empty input returns no rows.
    """
    if min_count < 1 or not 1 <= max_words <= 32:
        raise ValueError(
            "min_count must be at least 1, and max_words must lie between 1 and 32"
        )
    cohort_expr = f"binary(coalesce(string({quote(by) if by else 'NULL'}), {literal(default_cohort)})) AS cohort"
    texts = df.selectExpr(cohort_expr, f"concat({utf8(text_col)}, X'0A') AS data")
    chunks, n_bytes = materialize_with_total(
        _chunk_texts(texts, counting.chunk_bytes), "n_bytes"
    )
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    n_buckets = max(math.ceil(n_bytes / counting.bucket_bytes), parallelism)
    n_tasks = max(
        math.ceil(n_bytes / counting.chunk_bytes / CHUNKS_PER_TASK), parallelism
    )

    def extract_ngrams(content: pa.BinaryScalar) -> NGrams:
        return NGrams(_deserialize_table(content), max_words, counting.bits)

    def fingerprint_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk_id, content in zip(batch["chunk"].to_pylist(), batch["content"]):
                yield _build_fingerprint_packets(
                    chunk_id, extract_ngrams(content), n_buckets
                )

    def verify_candidates(task_chunks: pa.Table, pointers: pa.Table) -> pa.Table:
        partial_counts = []
        for chunk_id, content in zip(task_chunks["chunk"], task_chunks["content"]):
            ngrams = extract_ngrams(content)
            runs = pointers["runs"].filter(pc.equal(pointers["chunk"], chunk_id))
            partial_counts = [
                _sum_frequencies(
                    [
                        *partial_counts,
                        ngrams.word_counts(),
                        ngrams.phrases(_unpack_uint32(runs)[0]),
                    ]
                )
            ]
        return _build_phrase_packets(*partial_counts, n_buckets)

    def aggregate_counts(packets: pa.Table) -> pa.Table:
        counts = _sum_frequencies(map(_deserialize_table, packets["phrases"]))
        return counts.filter(
            (pc.field("frequency") >= min_count) | (pc.field("n_words") == 0)
        )

    def group_by_bucket(packets: DataFrame) -> GroupedData:
        return packets.repartitionById(n_buckets, "bucket").groupBy("bucket")

    def group_by_task(rows: DataFrame) -> GroupedData:
        with_task = rows.selectExpr("*", f"pmod(hash(chunk), {n_tasks}) AS task")
        return with_task.repartitionById(n_tasks, "task").groupBy("task")

    buckets = group_by_bucket(
        chunks.mapInArrow(fingerprint_chunks, FINGERPRINT_PACKET_SCHEMA)
    )
    candidates = buckets.applyInArrow(
        lambda packets: _find_frequent_runs(packets, min_count),
        "chunk bigint, runs binary",
    )
    verified = (
        group_by_task(chunks)
        .cogroup(group_by_task(candidates))
        .applyInArrow(verify_candidates, "bucket int, phrases binary")
    )
    totals = group_by_bucket(verified).applyInArrow(aggregate_counts, PHRASE_SCHEMA)
    return totals.selectExpr(
        "string(cohort) AS cohort", "string(phrase) AS phrase", "n_words", "frequency"
    )


def rank_collocations(
    phrases: DataFrame, subsumption_percent: int = 100, top: int | None = None
) -> DataFrame:
    """Score and rank the multi-word phrases from `find_frequent_phrases`, keeping the best `top` per cohort.

    Each split of a phrase into a head and a tail scores floor(1000 * frequency * cohort_words / (head_frequency *
    tail_frequency)), in exact arithmetic. The phrase's `score` is the minimum, with ties broken by the earliest `cut`.
    A phrase is dropped if it is contained in a longer phrase with at least `subsumption_percent` percent of its
    frequency. `rank` starts at 1 and is ordered by descending score, then descending frequency, then phrase bytes.
    Empty input returns no rows.
    """
    counts = LookupTable(
        phrases.selectExpr("cohort", "phrase AS part", "n_words", "frequency"),
        ["cohort", "part"],
    )
    parts = sql(
        """
        SELECT cohort, phrase, length, whole, cut, side, substring_index(phrase, ' ', side) AS part
        FROM (SELECT cohort, part AS phrase, n_words AS length, frequency AS whole FROM counts WHERE n_words > 1)
        LATERAL VIEW explode(sequence(1, length - 1)) AS cut LATERAL VIEW explode(array(cut, cut - length)) AS side
        """,
        counts=counts.rows,
    )
    totals = counts.rows.where("n_words = 0").selectExpr(
        "cohort", "frequency AS cohort_words"
    )
    scored = sql(
        f"""
        WITH cuts AS (
            SELECT cohort, phrase, whole, cohort_words, cut, max(frequency) FILTER (WHERE side > 0) AS head_frequency,
                   max(frequency) FILTER (WHERE side < 0) AS tail_frequency
            FROM parts GROUP BY ALL
        ), weakest AS (
            SELECT cohort, phrase, whole AS frequency, cohort_words, min(struct(
                       cast(whole AS decimal(38)) * 1000 * cohort_words
                           DIV (cast(head_frequency AS decimal(38)) * tail_frequency) AS score,
                       cut, head_frequency, tail_frequency)) AS best
            FROM cuts GROUP BY ALL
        ), absorbed AS (
            SELECT DISTINCT cohort, part AS phrase FROM parts
            WHERE abs(side) > 1 AND abs(side) = length - 1 AND 100 * whole >= {subsumption_percent} * frequency
        )
        SELECT * EXCEPT (best), best.*, -best.score AS by_score, -frequency AS by_frequency, 1L AS place
        FROM weakest ANTI JOIN absorbed USING (cohort, phrase)
        """,
        parts=lookup(
            counts.attach_to(parts, ["phrase"], "inner"),
            totals,
            ["cohort"],
            ["phrase"],
            "inner",
        ),
    )
    ordered = running_totals(
        materialize(scored),
        ["cohort"],
        ["by_score", "by_frequency", "phrase"],
        ["place"],
    )
    detail_cols = [
        "phrase",
        "frequency",
        "cut",
        "head_frequency",
        "tail_frequency",
        "cohort_words",
        "score",
    ]
    ranked = ordered.selectExpr("cohort", "place_before + 1 AS rank", *detail_cols)
    return ranked if top is None else ranked.where(f"rank <= {top}")


def _chunk_texts(texts: DataFrame, chunk_bytes: int) -> DataFrame:
    def serialize_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "data", chunk_bytes):
            yield pa.record_batch(
                {
                    "content": [_serialize_table(batch)],
                    "n_bytes": [batch["data"].nbytes],
                }
            )

    chunks = texts.mapInArrow(serialize_chunks, "content binary, n_bytes bigint")
    return chunks.selectExpr("monotonically_increasing_id() AS chunk", "*")


def _bucket_fingerprints(
    fingerprints: np.ndarray, n_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Scale sorted fingerprints so the upper 32 bits hold the bucket ID, and return them with the bucket offsets."""
    scaled = fingerprints // np.uint64(-(-(1 << 32) // n_buckets))
    return scaled, np.searchsorted(
        scaled, np.arange(n_buckets + 1, dtype=np.uint64) << 32
    )


def _build_fingerprint_packets(
    chunk_id: int, ngrams: NGrams, n_buckets: int
) -> pa.RecordBatch:
    """Partition a chunk's fingerprints into one packet per non-empty bucket."""
    scaled, offsets = _bucket_fingerprints(ngrams.fingerprints, n_buckets)
    repeated = np.flatnonzero(ngrams.counts > 1)
    repeated_offsets = np.searchsorted(repeated, offsets)
    packets = {
        "bucket": np.arange(n_buckets, dtype=np.int32),
        "chunk": np.full(n_buckets, chunk_id),
        "first_run": offsets[:-1],
        "fingerprints": _pack_uint32(scaled, offsets),
        "repeated": _pack_uint32(
            repeated - offsets[:-1].repeat(np.diff(repeated_offsets)), repeated_offsets
        ),
        "counts": _pack_uint32(ngrams.counts[repeated], repeated_offsets),
    }
    return pa.record_batch(packets).filter(np.diff(offsets) > 0)


def _find_frequent_runs(packets: pa.Table, min_count: int) -> pa.Table:
    """Return, per chunk, the runs whose fingerprint occurs at least `min_count` times across a bucket's packets."""
    fingerprints, offsets = _unpack_uint32(packets["fingerprints"])
    repeated, repeated_offsets = _unpack_uint32(packets["repeated"])
    counts = np.ones(len(fingerprints), np.uint32)
    counts[repeated + offsets[:-1].repeat(np.diff(repeated_offsets))] = _unpack_uint32(
        packets["counts"]
    )[0]

    sort_keys = fingerprints.astype(np.uint64) << 32 | np.arange(
        len(counts), dtype=np.uint32
    )
    sort_keys.sort()
    order = sort_keys.astype(np.uint32)
    starts = run_starts(sort_keys >> 32)
    groups = np.flatnonzero(
        np.add.reduceat(counts[order], starts, dtype=np.int64) >= min_count
    )
    hits = np.sort(
        order[
            concat_ranges(
                starts[groups],
                np.append(starts, len(order))[groups + 1] - starts[groups],
            )
        ]
    )

    n_hits = np.diff(np.searchsorted(hits, offsets))
    runs = hits + (packets["first_run"].to_numpy() - offsets[:-1]).repeat(n_hits)
    return pa.table(
        {
            "chunk": packets["chunk"],
            "runs": _pack_uint32(runs, lengths_to_offsets(n_hits)),
        }
    ).filter(n_hits > 0)


def _sum_frequencies(tables: Iterable[pa.Table]) -> pa.Table:
    """Concatenate the tables and sum `frequency`, grouping by all other columns."""
    combined = pa.concat_tables(tables)
    sums = combined.group_by(combined.column_names[:-1], use_threads=False).aggregate(
        [("frequency", "sum")]
    )
    return sums.rename_columns({"frequency_sum": "frequency"})


def _build_phrase_packets(phrases: pa.Table, n_buckets: int) -> pa.Table:
    phrases = phrases.sort_by("fingerprint")
    _, offsets = _bucket_fingerprints(phrases["fingerprint"].to_numpy(), n_buckets)
    buckets = np.flatnonzero(np.diff(offsets))
    phrase_counts = phrases.drop_columns("fingerprint")
    payloads = [
        _serialize_table(phrase_counts[offsets[bucket] : offsets[bucket + 1]])
        for bucket in buckets
    ]
    return pa.table({"bucket": buckets.astype(np.int32), "phrases": payloads})


def _serialize_table(table: pa.Table | pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write(table)
    return sink.getvalue().to_pybytes()


def _deserialize_table(packed: pa.BinaryScalar) -> pa.Table:
    return pa.ipc.open_stream(
        packed.as_py(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_all()


def _pack_uint32(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the low 32 bits of `values` into a binary array, with one element per pair of consecutive offsets."""
    return build_binary_array(values.astype(np.uint32), 4 * offsets).cast(pa.binary())


def _unpack_uint32(packed: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of an array packed by `_pack_uint32`."""
    data, offsets = flatten_binary_array(packed.combine_chunks())
    return data.view(np.uint32), offsets // 4
