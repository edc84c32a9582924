"""Exact substring deduplication (Lee et al., 2022) using sparse suffix arrays.

A corpus-wide suffix array cannot be split across machines, so the search is partitioned by anchor: identical
windows have the same anchor (see `winnowing`) and are processed by the same task.

1. Prefilter on anchor counts. Text whose anchors are all unique cannot be repeated and is skipped.
2. Deduplicate the remaining pieces and shuffle their segments by anchor.
3. In each task, sort the suffixes starting at the anchors, both forwards and backwards (see `suffix_sort`). A window
   is repeated if its segment matches another segment far enough in both directions.
4. For anchors too frequent for one task, repeat from step 2 with longer n-grams to split up their segments. Once an
   n-gram spans the whole window, only identical segments share an anchor, and those are deduplicated.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyforge.llm.arrays import flatten_binary_array
from tallyforge.llm.rows import (
    left_join_lookup,
    digest,
    unnest_columns,
    nest_columns,
    lot,
    map_column,
    utf8,
    rebatch_by_key,
)
from tallyforge.llm.screened_join import filter_likely_matches, prefiltered_lookup
from tallyforge.llm.suffix_sort import suffix_array
from tallyforge.llm.winnowing import segment_texts
from tallyforge.operators.relational import LookupTable, concat, lookup
from tallyforge.runtime import materialize, sql

MAX_WINDOW = 1 << 16

# Approximate total size of the windows a task sorts at once. This is also the limit for a single anchor.
SORT_BYTES = 3 << 20
# An anchor is also considered skewed if its segment count exceeds both the per-task average and this minimum.
FEW_SEGMENTS = 200

# Broadcast at most this many of the most frequent anchors, so the remaining ones cannot skew the join.
BROADCAST_ANCHORS = 100_000
COMMON_ANCHOR_THRESHOLD = 1000


def remove_repeated_substrings(
    df: DataFrame,
    text: str = "text",
    min_bytes: int = 200,
    keep: Sequence[str] | None = None,
    whole_characters: bool = False,
    sort_bytes: int = SORT_BYTES,
) -> DataFrame:
    """Remove every substring of at least `min_bytes` bytes that occurs more than once in the corpus.

    Adds `n_bytes`, the maximal removed `spans` as [`start`, `stop`) ranges, and the `kept` bytes. All occurrences are
    removed, including overlapping ones within a text, and matches never cross text boundaries. Nothing is removed
    from null, empty or short texts, while long enough duplicate texts are emptied. With `whole_characters`, characters
    split by a span are dropped too, so that `kept` is valid UTF-8. Empty input returns an empty DataFrame.
    """
    if not 1 <= min_bytes <= MAX_WINDOW:
        raise ValueError(
            f"min_bytes must lie between 1 and {MAX_WINDOW}, not at {min_bytes}"
        )
    rows = nest_columns(df, keep, data=utf8(text))
    gram_size = -(-min_bytes // 3)
    spans_df = _find_repeated_spans(
        _find_candidate_pieces(rows, min_bytes, gram_size),
        min_bytes,
        gram_size,
        max(sort_bytes // min_bytes, 2),
    )

    def remove_spans(batch: pa.RecordBatch) -> list[list[bytes]]:
        cleaned_texts = []
        for data, spans in zip(batch["data"].to_pylist(), batch["spans"].to_pylist()):
            boundaries = [
                0,
                *(boundary for span in spans or () for boundary in span.values()),
                len(data),
            ]
            parts = [
                data[start:stop]
                for start, stop in zip(boundaries[::2], boundaries[1::2])
            ]
            cleaned_texts.append(
                b"".join(
                    part.decode(errors="ignore").encode() if whole_characters else part
                    for part in parts
                )
            )
        return [cleaned_texts]

    keyed_df = rows.selectExpr(
        "*", f"{digest('data')} AS owner", "bigint(octet_length(data)) AS n_bytes"
    )
    cleaned_df = map_column(
        left_join_lookup(keyed_df, _merge_spans(spans_df), "owner"),
        "data",
        remove_spans,
        "kept binary",
    )
    return unnest_columns(
        cleaned_df, "n_bytes", spans="coalesce(spans, array())", kept="kept"
    )


def _find_candidate_pieces(
    rows: DataFrame, window_size: int, gram_size: int
) -> DataFrame:
    """Return the pieces of text covered by windows whose anchor occurs more than once."""
    # A short hash is enough to identify the text here: a collision only adds candidates.
    texts_df = rows.where(f"octet_length(data) >= {window_size}").selectExpr(
        "xxhash64(data) AS owner", f"{lot(rows)} AS lot", "data"
    )
    anchors_df = segment_texts(texts_df, window_size, gram_size, with_bytes=False)
    repeated_anchors_df = materialize(
        sql(
            "SELECT anchor, sum(if(stop - start > length, 2, 1)) AS n FROM anchors GROUP BY anchor HAVING n > 1",
            anchors=anchors_df,
        )
    )
    window_starts_df = sql(
        f"""
        WITH commonest AS (
            SELECT anchor, true AS is_common FROM shared
            WHERE n > {COMMON_ANCHOR_THRESHOLD} ORDER BY n DESC, anchor LIMIT {BROADCAST_ANCHORS}
        ), spread AS (
            SELECT /*+ BROADCAST(commonest) */ owner, start, stop, is_common,
                   if(is_common, xxhash64(lot, owner, start), anchor) AS anchor
            FROM anchors LEFT JOIN commonest USING (anchor)
        )
        SELECT owner, start, stop - {window_size - 1} AS stop
        FROM spread LEFT JOIN shared USING (anchor) WHERE is_common OR n > 1
        """,
        anchors=filter_likely_matches(anchors_df, repeated_anchors_df, "anchor"),
        shared=repeated_anchors_df,
    )
    return sql(
        f"""
        SELECT owner, start, stop + {window_size - 1} AS stop,
               substring(data, int(start) + 1, int(stop - start) + {window_size - 1}) AS data
        FROM (SELECT {digest("data")} AS owner, data, spans FROM marked) LATERAL VIEW inline(spans) AS start, stop
        """,
        marked=prefiltered_lookup(
            texts_df, _merge_spans(window_starts_df), "owner", ["lot"], "inner"
        ),
    ).selectExpr("owner", "start", "start + octet_length(data) AS stop", "data")


def _find_repeated_spans(
    pieces: DataFrame, window_size: int, gram_size: int, max_segments: int
) -> DataFrame:
    """Return the spans covered by repeated windows in each `owner`. Pieces must not share a window position.

    A piece whose `stop` extends past its data represents several overlapping copies of itself.
    """
    pieces = pieces.where(f"octet_length(data) >= {window_size}")
    pieces = materialize(
        pieces.selectExpr("*", "stop - start > octet_length(data) AS is_periodic")
    )
    distinct_df = materialize(
        sql(
            f"SELECT {digest('data')} AS owner, data, count(*) > 1 AS is_copied FROM pieces GROUP BY data",
            pieces=pieces,
        )
    )
    duplicates_df = distinct_df.where("is_copied").selectExpr(
        "owner", "0L AS start", "bigint(octet_length(data)) AS stop"
    )
    piece_spans_df = _merge_spans(
        concat(
            duplicates_df,
            _find_repeats_among_distinct(
                distinct_df.select("owner", "data"),
                window_size,
                gram_size,
                max_segments,
            ),
        )
    )
    offsets_df = pieces.selectExpr(
        "owner", "start AS shift", f"{digest('data')} AS content"
    ).distinct()
    joined_df = lookup(
        offsets_df,
        piece_spans_df.withColumnRenamed("owner", "content"),
        ["content"],
        ["owner", "shift"],
        "inner",
    )
    return concat(
        pieces.where("is_periodic").select("owner", "start", "stop"),
        joined_df.selectExpr("owner", "shift", "inline(spans)").selectExpr(
            "owner", "shift + start AS start", "shift + stop AS stop"
        ),
    )


def _find_repeats_among_distinct(
    texts_df: DataFrame, window_size: int, gram_size: int, max_segments: int
) -> DataFrame:
    segments_df = segment_texts(texts_df, window_size, gram_size, with_bytes=True)
    anchor_counts_df = (
        segment_texts(texts_df, window_size, gram_size, with_bytes=False)
        .groupBy("anchor")
        .count()
    )
    # On average, the anchor changes after the window slides past half of its n-grams.
    (n_segments,) = texts_df.selectExpr(
        f"sum(2 * (octet_length(data) - {window_size}) / {window_size - gram_size + 2} + 1)"
    ).first()
    segments_per_task = (n_segments or 0) / int(
        texts_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    skew_threshold = min(max_segments, max(segments_per_task, FEW_SEGMENTS))
    if (
        gram_size == window_size
        or not (
            skewed_anchors := LookupTable(
                anchor_counts_df.where(f"count > {skew_threshold}"), ["anchor"]
            )
        ).bytes
    ):
        return _sort_by_anchor(segments_df, window_size, max_segments)
    counted_df = skewed_anchors.attach_to(segments_df, ["owner", "start"])
    skewed_df = counted_df.where("count IS NOT NULL").select(
        "owner", "start", "stop", "data"
    )
    return concat(
        _sort_by_anchor(counted_df.where("count IS NULL"), window_size, max_segments),
        _find_repeated_spans(
            skewed_df,
            window_size,
            window_size - (window_size - gram_size) // 6,
            max_segments,
        ),
    )


def _sort_by_anchor(cut: DataFrame, window_size: int, batch_rows: int) -> DataFrame:
    def find_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "anchor", max(batch_rows // 4, 1)):
            start, stop, lead, anchors = (
                batch[name].to_numpy() for name in ("start", "stop", "lead", "anchor")
            )
            data, offsets = flatten_binary_array(batch["data"])
            min_lead, max_lead = find_repeated_lead_bounds(
                data, offsets, lead, anchors, window_size
            )
            spans = {
                "owner": batch["owner"],
                "start": start + lead - max_lead,
                "stop": start + lead - min_lead + window_size,
            }
            yield pa.record_batch(spans).filter(max_lead >= 0)
            is_periodic = stop - start > np.diff(offsets)
            yield pa.record_batch(spans | {"start": start, "stop": stop}).filter(
                is_periodic
            )

    partitioned_df = cut.select(
        "owner", "start", "stop", "lead", "anchor", "data"
    ).repartition("anchor")
    return partitioned_df.sortWithinPartitions("anchor").mapInArrow(
        find_spans, "owner binary, start bigint, stop bigint"
    )


def find_repeated_lead_bounds(
    data: np.ndarray,
    offsets: np.ndarray,
    lead: np.ndarray,
    anchors: np.ndarray,
    window_size: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each segment's min and max byte distance from a repeated window's start to the anchor, or -1 if none.

    Every window in a segment contains the anchor, so these two windows cover all the ones between them.
    """
    n, anchor_pos = len(lead), offsets[:-1] + lead
    order, forward_lcp = suffix_array(
        data, anchor_pos, offsets[1:] - anchor_pos, anchors
    )
    backward_order, backward_lcp = suffix_array(
        data[::-1], len(data) - anchor_pos, lead, anchors
    )
    backward_rank = backward_order.argsort()[order]
    min_lead, max_lead = np.full((2, n), -1)
    for window_lead in range(backward_lcp.max() + 1):
        # Suffixes with a common prefix form one suffix array interval. Identical windows share both intervals.
        intervals = (
            np.cumsum(forward_lcp < window_size - window_lead) * n
            + np.cumsum(backward_lcp < window_lead)[backward_rank]
        )
        # The stable sort is faster here because the input is already nearly sorted.
        interval_order = intervals.argsort(kind="stable")
        duplicate_idx = np.flatnonzero(np.diff(intervals[interval_order]) == 0)
        repeated = order[interval_order[np.append(duplicate_idx, duplicate_idx + 1)]]
        min_lead[repeated[min_lead[repeated] < 0]] = max_lead[repeated] = window_lead
    return min_lead, max_lead


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans into one sorted `spans` array per `owner`."""
    return sql(
        """
        WITH gathered AS (SELECT owner, collect_set(struct(start, stop)) AS parts FROM spans GROUP BY owner),
        edges AS (SELECT owner, sort_array(parts.start) AS starts, sort_array(parts.stop) AS stops FROM gathered)
        SELECT owner, zip_with(
            filter(starts, (start, i) -> coalesce(start > get(stops, i - 1), true)),
            filter(stops, (stop, i) -> coalesce(stop < get(starts, i + 1), true)),
            (start, stop) -> named_struct('start', start, 'stop', stop)
        ) AS spans
        FROM edges
        """,
        spans=spans,
    )
