"""Byte-level byte pair encoding (Sennrich et al., 2016) using an index of pair occurrences.

Each partition is encoded in batches of bounded byte size. The distinct words in a batch form a single linked list of
symbols, and an index maps each mergeable pair to its positions in that list. Merges are applied in ascending rank
order, each at all of its positions at once, and only pairs adjacent to a merge are reindexed. No shuffle is needed.
Only the vocabulary is broadcast, and its file size is limited.
"""

import heapq
import json
import os
import re
from collections.abc import Callable, Sequence
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from tallyforge.functions.literals import quote
from tallyforge.llm.arrays import (
    build_binary_array,
    flatten_binary_array,
    lengths_to_offsets,
    run_starts,
    runs,
)
from tallyforge.llm.pretokens import find_word_boundaries
from tallyforge.llm.rows import split_batches, unnest_columns, nest_columns, map_column
from tallyforge.operators.inference import cache_per_worker
from tallyforge.runtime import SizeLimitExceededError

DEFAULT_FILE = "byte_bpe_50k.json"
MAX_FILE_BYTES = 64 << 20
SLICE_BYTES = 6 << 20
SLICE_TOKENS = 1 << 19
POSITIONS_PER_STEP = 1 << 19

# Sentinel for positions beyond a word boundary and for symbols merged into their left neighbor.
NONE = -1


class Vocabulary:
    """Byte-level BPE tokens and merge rules loaded from a JSON file in the `tokenizers` library format.

    The file's truncation, padding and post-processing settings are ignored. Other settings that would change the
    token ids, such as a normalizer, are rejected.
    """

    def __init__(self, path: str | None = None):
        file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        if file.stat().st_size > MAX_FILE_BYTES:
            raise SizeLimitExceededError(f"{file} has more than {MAX_FILE_BYTES} bytes")
        spec = json.loads(file.read_bytes())
        _require_plain_byte_level(spec)
        ids = spec["model"]["vocab"]
        alphabet = _byte_alphabet()
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in spec["model"]["merges"]
        ]
        self.byte_ids = np.array([ids[character] for character in alphabet], np.int32)
        self.merges = np.array(
            [(ids[a], ids[b], ids[a + b]) for a, b in pairs], np.int64
        ).reshape(-1, 3)
        self.pairs = pd.Index(self.merges[:, 0] << 32 | self.merges[:, 1])
        self.added = {
            token["content"].encode(): token["id"] for token in spec["added_tokens"]
        }

        char_to_byte = {character: byte for byte, character in enumerate(alphabet)}
        id_to_bytes = {
            i: bytes(map(char_to_byte.get, token))
            for token, i in ids.items()
            if char_to_byte.keys() >= set(token)
        }
        id_to_bytes |= {i: content for content, i in self.added.items()}
        # The last entry is an empty placeholder for all unknown ids.
        self.spellings = pa.array(
            [id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 2)],
            pa.large_binary(),
        )

        last_merge_rank = np.full(len(self.spellings), -1)
        np.maximum.at(last_merge_rank, self.merges[:, 2], np.arange(len(pairs)))
        if (
            last_merge_rank[self.merges[:, :2]] >= np.arange(len(pairs))[:, None]
        ).any():
            raise ValueError("a merge ranks before one that makes its parts")

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode a batch of UTF-8 texts into lists of token ids."""
        data, offsets = flatten_binary_array(texts)
        added_spans = self._find_added(data, offsets)
        is_boundary = find_word_boundaries(
            data, np.append(offsets, np.array(added_spans, np.int64))
        )
        for start, end in added_spans:
            is_boundary[start + 1 : end] = False
        word_offsets = np.flatnonzero(is_boundary)
        words = build_binary_array(data, word_offsets).dictionary_encode()
        dictionary_indices = words.indices.to_numpy().copy()
        added_word_indices = np.searchsorted(
            word_offsets, [start for start, _ in added_spans]
        )
        dictionary_indices[added_word_indices] = len(words.dictionary) + np.arange(
            len(added_spans)
        )
        added_ids = pa.array(
            [[self.added[data[start:end].tobytes()]] for start, end in added_spans],
            pa.list_(pa.int32()),
        )
        tokens = pa.concat_arrays([self._merge(words.dictionary), added_ids]).take(
            dictionary_indices
        )
        return pa.ListArray.from_arrays(
            tokens.offsets.take(np.searchsorted(word_offsets, offsets)), tokens.values
        )

    def decode(self, id_lists: pa.ListArray) -> list[str]:
        """Decode each list of token ids into text."""
        unk_id = len(self.spellings) - 1
        ids = id_lists.flatten().fill_null(unk_id).to_numpy()
        data, offsets = flatten_binary_array(
            self.spellings.take(np.where((ids < 0) | (ids > unk_id), unk_id, ids))
        )
        texts = build_binary_array(
            data,
            offsets[
                lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
            ],
        )
        return [text.decode(errors="replace") for text in texts.to_pylist()]

    def _find_added(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> list[tuple[int, int]]:
        if not self.added:
            return []
        pattern = re.compile(
            b"|".join(map(re.escape, sorted(self.added, key=len, reverse=True)))
        )
        view, bounds = memoryview(data), offsets.tolist()
        return [
            match.span()
            for text_span in zip(bounds, bounds[1:])
            for match in pattern.finditer(view, *text_span)
        ]

    def _merge(self, words: pa.Array) -> pa.ListArray:
        data, offsets = flatten_binary_array(words)
        symbols = PairIndex(self, self.byte_ids[data], offsets).apply_merges()
        remaining = np.flatnonzero(symbols != NONE)
        return pa.ListArray.from_arrays(
            np.searchsorted(remaining, offsets).astype(np.int32), symbols[remaining]
        )


class PairIndex:
    """A linked list of the symbols in a batch of words, with adjacent pair positions indexed by merge rank."""

    def __init__(
        self, vocabulary: Vocabulary, symbols: np.ndarray, word_offsets: np.ndarray
    ):
        sentinel = len(symbols)
        self.vocabulary = vocabulary
        self.symbols = np.append(symbols, np.int32(NONE))
        self.following = np.arange(1, sentinel + 2)
        self.preceding = np.arange(-1, sentinel)
        self.following[word_offsets[1:] - 1] = self.preceding[word_offsets[:-1]] = (
            self.following[sentinel]
        ) = sentinel
        self.occurrences: dict[int, list[np.ndarray]] = {}
        self.active_ranks: list[int] = []
        for start in range(0, sentinel, POSITIONS_PER_STEP):
            self._file(np.arange(start, min(start + POSITIONS_PER_STEP, sentinel)))

    def apply_merges(self) -> np.ndarray:
        """Merge until no mergeable pairs remain and return the symbols, with `NONE` marking removed positions."""
        symbols = self.symbols
        following = self.following
        preceding = self.preceding
        while self.active_ranks:
            rank = heapq.heappop(self.active_ranks)
            left, right, merged = self.vocabulary.merges[rank].tolist()
            positions = np.concatenate(self.occurrences.pop(rank), dtype=np.int64)
            # Lazy deletion: skipping stale positions from earlier merges is cheaper than removing them eagerly.
            positions = positions[
                (symbols[positions] == left) & (symbols[following[positions]] == right)
            ]
            if not len(positions):
                continue
            if left == right:
                positions = self._without_overlaps(np.sort(positions))
            right_positions = following[positions]
            symbols[positions], symbols[right_positions] = merged, NONE
            following[positions] = next_positions = following[right_positions]
            preceding[next_positions] = positions
            self._file(np.concatenate([positions, preceding[positions]]))
        return symbols[:-1]

    def _file(self, pair_starts: np.ndarray) -> None:
        """Index the mergeable pairs starting at the given positions, ignoring duplicate positions."""
        pairs = (
            self.symbols[pair_starts].astype(np.int64) << 32
            | self.symbols[self.following[pair_starts]]
        )
        entries = self.vocabulary.pairs.get_indexer(pairs) << 32 | pair_starts
        entries = np.sort(entries[entries >= 0])
        entries = entries[run_starts(entries)]
        ranks = entries >> 32
        positions = entries.astype(np.uint32)
        for rank_slice in runs(ranks):
            rank = int(ranks[rank_slice.start])
            if rank not in self.occurrences:
                self.occurrences[rank] = []
                heapq.heappush(self.active_ranks, rank)
            self.occurrences[rank].append(positions[rank_slice])

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Drop overlaps by keeping every other pair in a run of identical symbols, starting from the left."""
        indices = np.arange(len(positions))
        is_run_start = np.append(True, self.following[positions[:-1]] != positions[1:])
        return positions[
            (indices - np.maximum.accumulate(indices * is_run_start)) % 2 == 0
        ]


def encode(
    df: DataFrame,
    vocabulary: Vocabulary,
    text: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Tokenize each text into a `token_ids` column without truncation. Null or empty text produces no tokens.

    Special tokens are not inserted, but any that appear literally in the text are mapped to their ids. Invalid UTF-8
    bytes are replaced with U+FFFD. Empty input produces empty output.
    """
    get_vocabulary = _share(df, vocabulary)
    rows = _prepare_texts(df, text, keep)

    def encode_batch(batch: pa.RecordBatch) -> list[pa.Array]:
        return [get_vocabulary().encode(batch["data"])]

    return unnest_columns(
        map_column(rows, "data", encode_batch, "token_ids array<int>", SLICE_BYTES),
        "token_ids",
    )


def decode(
    df: DataFrame,
    vocabulary: Vocabulary,
    token_ids: str = "token_ids",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Decode token ids, including special tokens, into a `decoded` column. Empty input produces empty output.

    A null list decodes to an empty string, null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """
    get_vocabulary = _share(df, vocabulary)
    rows = nest_columns(df, keep, ids=quote(token_ids))

    def decode_batch(batch: pa.RecordBatch) -> list[list[str]]:
        return [get_vocabulary().decode(batch["ids"])]

    return unnest_columns(
        map_column(rows, "ids", decode_batch, "decoded string", SLICE_TOKENS), "decoded"
    )


def round_trip(
    df: DataFrame,
    vocabulary: Vocabulary,
    text: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Return the result of `encode` followed by `decode`, using one Python worker per task instead of two."""
    get_vocabulary = _share(df, vocabulary)
    rows = _prepare_texts(df, text, keep)

    def round_trip_batch(batch: pa.RecordBatch) -> list:
        worker_vocabulary = get_vocabulary()
        ids = worker_vocabulary.encode(batch["data"])
        id_batches = split_batches([pa.record_batch({"ids": ids})], "ids", SLICE_TOKENS)
        return [
            ids,
            [
                text
                for id_batch in id_batches
                for text in worker_vocabulary.decode(id_batch["ids"])
            ],
        ]

    result = map_column(
        rows,
        "data",
        round_trip_batch,
        "token_ids array<int>, decoded string",
        SLICE_BYTES,
    )
    return unnest_columns(result, "token_ids", "decoded")


def _prepare_texts(df: DataFrame, text: str, keep: Sequence[str] | None) -> DataFrame:
    return nest_columns(
        df, keep, data=f"binary(make_valid_utf8(coalesce(string({quote(text)}), '')))"
    )


def _share(df: DataFrame, vocabulary: Vocabulary) -> Callable[[], Vocabulary]:
    """Broadcast the vocabulary together with its class, which executors may not be able to import."""
    broadcast_vocabulary = df.sparkSession.sparkContext.broadcast(
        cloudpickle.dumps(vocabulary)
    )
    return cache_per_worker(lambda: cloudpickle.loads(broadcast_vocabulary.value))


def _byte_alphabet() -> list[str]:
    """Map each byte to its Latin-1 character if visible, or otherwise to the next unused code point from U+0100."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    substitutes = iter(range(0x100, 0x200))
    return [
        chr(byte if byte in visible else next(substitutes)) for byte in range(0x100)
    ]


def _require_plain_byte_level(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or not pre_tokenizer.get("use_regex", True)
    ):
        raise ValueError("the file does not describe a byte-level BPE tokenizer")
    settings = [
        (spec, ["normalizer"]),
        (pre_tokenizer, ["add_prefix_space"]),
        (
            model,
            [
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ],
        ),
        *(
            (token, ["single_word", "lstrip", "rstrip"])
            for token in spec["added_tokens"]
        ),
    ]
    if unsupported := sorted(
        {name for section, options in settings for name in options if section.get(name)}
    ):
        raise ValueError(
            f"the tokenizer uses unsupported settings: {', '.join(unsupported)}"
        )
