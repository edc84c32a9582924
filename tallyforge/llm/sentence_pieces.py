"""SentencePiece encoding and decoding for BPE vocabularies (Kudo and Richardson, 2018).

A text starts as single characters. Every adjacent pair that forms a piece goes into a priority queue, ordered by the
piece's score and then left to right. The best pair is merged, the two resulting pairs are enqueued, and stale entries
are skipped when popped. Out-of-vocabulary characters use byte fallback.

A merge cannot span two bytes that are never adjacent in any piece, so each Arrow batch is first split into segments at
those boundaries. Only distinct segments need merging, and each worker keeps a bounded cache of the results. Short
segments use the vectorized implementation in `piece_pairs`. No shuffle is needed.

Each batch is validated against the `sentencepiece` library: the ids of every uncached segment, and the encoding and
decoding of full texts. A mismatch fails the task, so it cannot reach a training set.
"""

import hashlib
import os
from bisect import bisect_right
from collections.abc import Callable, Mapping, Sequence
from functools import cached_property
from heapq import heapify, heappop, heappush
from itertools import filterfalse, groupby
from operator import add
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from tallyforge.functions.literals import quote
from tallyforge.llm.arrays import build_binary_array, flatten_binary_array
from tallyforge.llm.piece_model import (
    BYTE,
    CONTROL,
    NORMAL,
    UNKNOWN,
    PieceModel,
    disable_dummy_prefix,
)
from tallyforge.llm.piece_pairs import PiecePairs
from tallyforge.llm.rows import unnest_columns, nest_columns, map_column
from tallyforge.operators.batches import to_list_array
from tallyforge.operators.inference import cache_per_worker
from tallyforge.runtime import SizeLimitExceededError

DEFAULT_FILE = "piece_bpe_32k.model"
MAX_FILE_BYTES = 64 << 20
SPACE_MARK = "▁"

SLICE_BYTES = 2 << 20
SLICE_TOKENS = 1 << 19

# A worker clears its segment cache once it exceeds this many entries or bytes.
KNOWN_STRETCHES = 1 << 19
MAX_CACHE_BYTES = 8 << 20

# Segments of up to this many bytes use vectorized merging. Longer ones are merged individually with a heap.
SHORT_BYTES = 128

# Maps each of Python's surrogate escapes for invalid UTF-8 bytes to one replacement character.
INVALID_BYTE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDD00), "�")


def merge_by_score(text: str, ranks: Mapping[str, int]) -> list[str]:
    """Apply BPE merges and return the symbols. `ranks` orders pieces by descending score; ties merge leftmost first."""
    symbols, n = list(text), len(text)
    prev_pos = list(range(-1, n))
    heap = [
        (ranks[pair], pos, pos + 2)
        for pos, pair in enumerate(map(add, text, text[1:]))
        if pair in ranks
    ]
    heapify(heap)
    while heap:
        _, start, stop = heappop(heap)
        middle = start + len(symbols[start])
        if not start < middle < stop or middle + len(symbols[middle]) != stop:
            continue
        symbols[start] = merged = text[start:stop]
        symbols[middle], prev_pos[stop] = "", start
        if start and (pair := symbols[prev_pos[start]] + merged) in ranks:
            heappush(heap, (ranks[pair], prev_pos[start], stop))
        if stop < n and (pair := merged + symbols[stop]) in ranks:
            heappush(heap, (ranks[pair], start, start + len(pair)))
    return list(filter(None, symbols))


class Codec:
    """Encodes and decodes Arrow arrays with one model, validating the results against `sentencepiece`."""

    def __init__(self, serialized: bytes):
        self.model = model = PieceModel.parse(serialized)
        self.library = sentencepiece.SentencePieceProcessor(model_proto=serialized)
        self.stretch_library = sentencepiece.SentencePieceProcessor(
            model_proto=disable_dummy_prefix(serialized)
        )
        self.kinds = np.array(model.kinds)
        normal_ids, fallback_ids = (
            np.flatnonzero(self.kinds == kind).tolist() for kind in (NORMAL, BYTE)
        )
        score_ranks = np.unique(np.negative(model.scores), return_inverse=True)[
            1
        ].tolist()
        self.ids = {model.pieces[i]: i for i in normal_ids}
        self.ranks = {model.pieces[i]: score_ranks[i] for i in normal_ids}
        self.byte_ids = {int(model.pieces[i][1:-1], 16): i for i in fallback_ids}

        # Indexed by byte pair: true if both bytes belong to one character or are adjacent in some piece.
        self.is_joined = np.tile(np.arange(256) >> 6 == 2, 256)
        piece_bytes = map(str.encode, self.ids)
        self.is_joined[
            [
                first << 8 | second
                for piece in piece_bytes
                for first, second in zip(piece, piece[1:])
            ]
        ] = True

        surfaces = {
            i: piece.replace(SPACE_MARK, " ").encode() for piece, i in self.ids.items()
        }
        surfaces |= {i: bytes([byte]) for byte, i in self.byte_ids.items()}
        surfaces[model.kinds.index(UNKNOWN)] = model.unknown_surface
        self.surfaces = pa.array(
            [surfaces.get(i, b"") for i in range(len(self.kinds))], pa.large_binary()
        )
        self.has_prefix = np.array(
            [
                model.adds_prefix and piece.startswith(SPACE_MARK)
                for piece in model.pieces
            ]
        )
        self.known, self.known_bytes = {}, 0

    @cached_property
    def pairs(self) -> PiecePairs:
        """The merge lookup table, built lazily because only encoding needs it."""
        return PiecePairs(self.ids, self.ranks, self.byte_ids)

    def encode(self, texts: pa.Array, check_all: bool = False) -> pa.ListArray:
        """Encode valid UTF-8 texts as token ids. Validate the first text, or all of them if `check_all` is set."""
        prefixed = texts.cast(pa.binary())
        if self.model.adds_prefix:
            prefixed = pc.if_else(
                pc.equal(prefixed, b""),
                prefixed,
                pc.binary_replace_slice(prefixed, 0, 0, " "),
            )
        data, offsets = flatten_binary_array(
            pc.replace_substring(prefixed, " ", SPACE_MARK)
        )
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self.is_joined[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = build_binary_array(data, boundaries).dictionary_encode()
        packed, ends = flatten_binary_array(
            self._packed_ids(_to_python_bytes(segments.dictionary)).take(
                segments.indices
            )
        )
        ids = to_list_array(
            packed.view(np.int32),
            np.diff(ends[np.searchsorted(boundaries, offsets)]) // 4,
        )
        sample = slice(None if check_all else 1)
        sample_texts = texts[sample].cast(pa.string()).to_pylist()
        _require_same_ids(sample_texts, ids[sample], self.library)
        return ids

    def decode(self, ids: pa.ListArray, check_all: bool = False) -> list[str]:
        """Decode null-free lists of token ids. Validate the first list, or all of them if `check_all` is set."""
        flat_ids = ids.flatten().to_numpy()
        offsets = ids.offsets.to_numpy() - ids.offsets[0].as_py()
        if len(flat_ids) and not 0 <= flat_ids.min() <= flat_ids.max() < len(
            self.kinds
        ):
            raise ValueError(f"ids must lie from 0 to {len(self.kinds) - 1}")
        data, ends = flatten_binary_array(self.surfaces.take(flat_ids))
        texts = []
        for row_ids, raw in zip(
            np.split(flat_ids, offsets[1:-1]),
            build_binary_array(data, ends[offsets]).to_pylist(),
        ):
            is_control = self.kinds[row_ids] == CONTROL
            text = "".join(
                map(
                    _decode_utf8_lossy,
                    self._between_controls(row_ids) if is_control.any() else [raw],
                )
            )
            texts.append(
                text[1:]
                if text and self.has_prefix[row_ids[is_control.argmin()]]
                else text
            )
        sample_ids = _to_python_lists(ids[: None if check_all else 1])
        _require_same(
            sample_ids,
            texts,
            [self.library.decode(row_ids) if row_ids else "" for row_ids in sample_ids],
        )
        return texts

    def _between_controls(self, ids: np.ndarray) -> list[bytes]:
        """Return the byte runs between control tokens, which produce no output but terminate a UTF-8 sequence."""
        return [
            b"".join(run)
            for _, run in groupby(self.surfaces.take(ids).to_pylist(), bool)
        ]

    def _packed_ids(self, segments: list[bytes]) -> pa.Array:
        """Return the token ids of each distinct segment as packed int32 bytes."""
        if len(self.known) > KNOWN_STRETCHES or self.known_bytes > MAX_CACHE_BYTES:
            self.known, self.known_bytes = {}, 0
        if uncached := sorted(filterfalse(self.known.__contains__, segments), key=len):
            texts = list(map(bytes.decode, uncached))
            n_short = bisect_right(uncached, SHORT_BYTES, key=len)
            short_ids = self.pairs.encode(texts[:n_short])
            ids = pa.concat_arrays(
                [
                    short_ids,
                    pa.array(map(self._merged_ids, texts[n_short:]), short_ids.type),
                ]
            )
            _require_same_ids(texts, ids, self.stretch_library)
            packed = build_binary_array(
                ids.values.to_numpy().view(np.uint8),
                4 * ids.offsets.to_numpy().astype(np.int64),
            )
            self.known.update(zip(uncached, _to_python_bytes(packed)))
            self.known_bytes += sum(map(len, uncached))
        return pa.array(list(map(self.known.get, segments)), pa.large_binary())

    def _merged_ids(self, text: str) -> list[int]:
        ids = []
        for symbol in merge_by_score(text, self.ranks):
            ids += (
                [self.ids[symbol]]
                if symbol in self.ids
                else map(self.byte_ids.get, symbol.encode())
            )
        return ids


def encode(
    df: DataFrame,
    model: str | None = None,
    text: str = "text",
    keep: Sequence[str] | None = None,
    check_all: bool = False,
) -> DataFrame:
    """Add the `token_ids` of each full text, without BOS or EOS tokens. Null and empty texts produce an empty list.

    `model` is a local file path and defaults to the model in the `TOKENIZER_DIR` directory. Invalid UTF-8 is read as
    U+FFFD. Duplicate rows are each encoded, and empty input produces empty output. All segments and one full text per
    batch are validated against `sentencepiece`; `check_all` validates every text, which roughly doubles the work.
    """
    get_codec = _shared_codec(df, model)

    def encode_batch(batch: pa.RecordBatch) -> list[pa.Array]:
        return [get_codec().encode(batch["data"], check_all)]

    encoded = map_column(
        _prepare_texts(df, text, keep),
        "data",
        encode_batch,
        "token_ids array<int>",
        SLICE_BYTES,
    )
    return unnest_columns(encoded, "token_ids")


def decode(
    df: DataFrame,
    model: str | None = None,
    token_ids: str = "token_ids",
    keep: Sequence[str] | None = None,
    check_all: bool = False,
) -> DataFrame:
    """Add the `decoded` text of each list of token ids. Empty input produces empty output.

    A null list decodes to an empty string. Null and control ids produce no output, each invalid UTF-8 byte becomes
    U+FFFD, and an out-of-vocabulary id raises an error. U+2581 in the original text decodes to a space.
    """
    get_codec = _shared_codec(df, model)
    rows = nest_columns(
        df,
        keep,
        ids=f"coalesce(array_compact(cast({quote(token_ids)} AS array<int>)), array())",
    )

    def decode_batch(batch: pa.RecordBatch) -> list[list[str]]:
        return [get_codec().decode(batch["ids"], check_all)]

    return unnest_columns(
        map_column(rows, "ids", decode_batch, "decoded string", SLICE_TOKENS), "decoded"
    )


def round_trip(
    df: DataFrame,
    model: str | None = None,
    text: str = "text",
    keep: Sequence[str] | None = None,
    check_all: bool = False,
) -> DataFrame:
    """Apply `encode` and then `decode`, using one Python worker per task instead of two."""
    get_codec = _shared_codec(df, model)

    def round_trip_batch(batch: pa.RecordBatch) -> list:
        ids = get_codec().encode(batch["data"], check_all)
        return [ids, get_codec().decode(ids, check_all)]

    rows = _prepare_texts(df, text, keep)
    output_ddl = "token_ids array<int>, decoded string"
    return unnest_columns(
        map_column(rows, "data", round_trip_batch, output_ddl, SLICE_BYTES),
        "token_ids",
        "decoded",
    )


def _shared_codec(df: DataFrame, model: str | None) -> Callable[[], Codec]:
    model_path = (
        Path(model) if model else Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
    )
    if model_path.stat().st_size > MAX_FILE_BYTES:
        raise SizeLimitExceededError(
            f"{model_path} has more than {MAX_FILE_BYTES} bytes"
        )
    PieceModel.parse(serialized := model_path.read_bytes())
    broadcast_model = df.sparkSession.sparkContext.broadcast(serialized)
    return cache_per_worker(
        lambda: Codec(broadcast_model.value),
        f"pieces {hashlib.sha256(serialized).hexdigest()}",
    )


def _prepare_texts(df: DataFrame, text: str, keep: Sequence[str] | None) -> DataFrame:
    return nest_columns(
        df, keep, data=f"binary(make_valid_utf8(coalesce(string({quote(text)}), '')))"
    )


def _to_python_lists(ids: pa.ListArray) -> list[list[int]]:
    """Convert like `to_pylist`, without creating an Arrow scalar for each id."""
    return [row_ids.tolist() for row_ids in ids.to_numpy(zero_copy_only=False)]


def _to_python_bytes(values: pa.Array) -> list[bytes]:
    """Convert like `to_pylist`, without creating an Arrow scalar for each value."""
    return values.to_numpy(zero_copy_only=False).tolist()


def _decode_utf8_lossy(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return data.decode(errors="surrogateescape").translate(
            INVALID_BYTE_REPLACEMENTS
        )


def _require_same_ids(
    texts: list[str], ids: pa.ListArray, reference: sentencepiece.SentencePieceProcessor
) -> None:
    expected = reference.encode(texts, num_threads=1)
    if not ids.equals(pa.array(expected, ids.type)):
        _require_same(texts, _to_python_lists(ids), expected)


def _require_same(inputs: Sequence, found: Sequence, expected: Sequence) -> None:
    for input_value, actual_value, expected_value in zip(inputs, found, expected):
        if actual_value != expected_value:
            raise RuntimeError(
                f"the sentencepiece library gives another result for {input_value[:80]!r}"
            )
