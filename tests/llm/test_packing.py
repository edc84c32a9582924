"""Tests for variable-capacity best-fit sequence packing."""

import random
from collections import Counter, defaultdict
from itertools import accumulate, pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyforge.llm import jobs
from tallyforge.llm.packing import SequenceLengths, pack_best_fit, pack, pack_token_ids
from tallyforge.runtime import create_local_df
from tests.llm.corpus import make_documents_df, load_reference_tokenizer
from tests.support import assert_rows, collect_dicts

SMALL = SequenceLengths((8, 16, 32, 64), overhead=8, attention_parity=128)


def assert_well_packed(pieces: list[dict], lengths: SequenceLengths) -> float:
    """Assert that pieces are contiguous and use the shortest permitted sequence length. Return the fill ratio."""
    sequences = defaultdict(list)
    for piece in pieces:
        assert (piece["sequence_id"] is None) == (piece["n_tokens"] == 0)
        if piece["n_tokens"]:
            sequences[piece["sequence_id"]].append(piece)
    for sequence in sequences.values():
        sequence.sort(key=lambda piece: piece["sequence_offset"])
        *offsets, used = accumulate(
            (piece["n_tokens"] for piece in sequence), initial=0
        )
        assert [piece["sequence_offset"] for piece in sequence] == offsets
        assert {piece["sequence_length"] for piece in sequence} == {
            min(n for n in lengths.permitted if n >= used)
        }
    return sum(piece["n_tokens"] for piece in pieces) / sum(
        seq[0]["sequence_length"] for seq in sequences.values()
    )


@given(st.lists(st.integers(1, 64), max_size=60))
@settings(deadline=None)
def test_best_fit_matches_linear_search(sizes):
    sizes.sort(reverse=True)
    sequence_ids, _, offsets = pack_best_fit(sizes, SMALL)
    remaining, capacities = [], []
    for i, size in enumerate(sizes):
        if candidates := [free for free in remaining if free >= size]:
            assert remaining[sequence_ids[i]] == min(candidates)
        else:
            assert sequence_ids[i] == len(remaining)
            costs = {
                n: (8 + n + n * n / 128) / min(n, sum(sizes[i:]))
                for n in SMALL.permitted
                if n >= size
            }
            capacities.append(min(costs, key=costs.get))
            remaining.append(capacities[-1])
        assert offsets[i] == capacities[sequence_ids[i]] - remaining[sequence_ids[i]]
        remaining[sequence_ids[i]] -= size


def test_selects_lowest_cost_length_then_shrinks_to_fit():
    sequence_ids, lengths, _ = pack_best_fit([40, 24, 20, 12, 9, 3], SMALL)
    assert sequence_ids.tolist() == [0, 0, 1, 1, 2, 2]
    assert lengths.tolist() == [64, 64, 32, 32, 16, 16]
    assert pack_best_fit([20, 15, 12, 1], SMALL)[1].tolist() == [32, 16, 32, 16]


def test_packs_each_token_once_regardless_of_partitioning(spark, documents):
    rows = [
        *documents,
        documents[0] | {"n_chars": -4},
        *[documents[1] | {"n_chars": 90}] * 300,
    ]
    pieces = collect_dicts(
        pack(make_documents_df(spark, rows), "doc_id", "n_chars", pieces_per_pool=150)
    )
    assert_well_packed(pieces, SequenceLengths())
    expected = Counter()
    for row in rows:
        size = max(row["n_chars"] or 0, 0)
        expected.update(
            (row["doc_id"], start, min(size - start, 8192))
            for start in range(0, max(size, 1), 8192)
        )
    assert (
        Counter(
            (piece["doc_id"], piece["token_start"], piece["n_tokens"])
            for piece in pieces
        )
        == expected
    )
    assert (
        max(
            Counter(
                piece["sequence_id"] >> 32 for piece in pieces if piece["n_tokens"]
            ).values()
        )
        < 200
    )
    assert_rows(
        pack(
            make_documents_df(spark, reversed(rows), 7),
            "doc_id",
            "n_chars",
            pieces_per_pool=150,
        ),
        pieces,
    )


def test_job_packs_all_tokens_with_high_fill_ratio(spark, sample):
    pieces = collect_dicts(jobs.pack_documents(spark, sample.dir))
    assert assert_well_packed(pieces, SequenceLengths()) > 0.99
    tokenizer = load_reference_tokenizer()
    token_counts = Counter()
    for piece in pieces:
        token_counts[piece["doc_id"]] += piece["n_tokens"]
    assert token_counts == {
        row["doc_id"]: len(tokenizer.encode(row["text"]).ids) + 1
        for row in sample.rows("documents")
    }


def test_job_sequence_lengths_match_reference_best_fit(spark, tiny):
    tokenizer = load_reference_tokenizer()
    lengths = SequenceLengths()
    bins = []
    totals = (
        len(tokenizer.encode(row["text"]).ids) + 1 for row in tiny.rows("documents")
    )
    sizes = sorted(
        (
            min(total - start, 8192)
            for total in totals
            for start in range(0, total, 8192)
        ),
        reverse=True,
    )
    for i, size in enumerate(sizes):
        if not any(free >= size for free, _ in bins):
            costs = {
                n: lengths.cost(n) / min(n, sum(sizes[i:]))
                for n in lengths.permitted
                if n >= size
            }
            bins.append([min(costs, key=costs.get), 0])
        best_bin = min(
            (candidate for candidate in bins if candidate[0] >= size),
            key=lambda candidate: candidate[0],
        )
        best_bin[:] = best_bin[0] - size, best_bin[1] + size
    sequences_df = (
        jobs.pack_documents(spark, tiny.dir)
        .select("sequence_id", "sequence_length")
        .distinct()
    )
    assert_rows(
        sequences_df.drop("sequence_id"),
        [[min(n for n in lengths.permitted if n >= used)] for _, used in bins],
    )


def test_packed_sequences_preserve_token_ids(spark):
    rng = random.Random(0)
    id_lists = (
        [[rng.randint(1, 99) for _ in range(rng.randint(1, 150))] for _ in range(40)]
        + [[5, 6]] * 9
        + [[], None]
    )
    df = create_local_df(spark, [[ids] for ids in id_lists], "token_ids array<int>")
    pieces = []
    for sequence in collect_dicts(pack_token_ids(df, pad_id=0, lengths=SMALL)):
        ids, offsets = sequence["token_ids"], list(
            accumulate(sequence["piece_lengths"], initial=0)
        )
        assert len(ids) in SMALL.permitted and not any(ids[offsets[-1] :])
        pieces += [ids[start:stop] for start, stop in pairwise(offsets)]
    assert sorted(pieces) == sorted(
        ids[i : i + 64] for ids in id_lists if ids for i in range(0, len(ids), 64)
    )


def test_empty_input_and_invalid_arguments(spark):
    assert pack(make_documents_df(spark, []), "doc_id", "n_chars").isEmpty()
    with pytest.raises(ValueError):
        SequenceLengths(())
    with pytest.raises(ValueError, match="name of a result"):
        pack(spark.range(3).selectExpr("id AS sequence_id", "id"), "sequence_id", "id")
