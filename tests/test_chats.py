import base64
import os
from collections import defaultdict
from itertools import batched
from pathlib import Path

import pytest
import tiktoken

from tallyforge.operators.chat import pad_batches
from tallyforge.plans import chats, instructions
from tests.support import assert_rows, collect_dicts, report

END = 50256
# Regex that splits text into words before byte-level BPE.
PRETOKENIZER_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


@pytest.fixture(scope="module")
def encoding() -> tiktoken.Encoding:
    lines = (
        Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
        .read_bytes()
        .splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "test", pat_str=PRETOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def expected_masks(tables, encoding) -> list[tuple]:
    conversations, expected = defaultdict(list), []
    for row in tables.rows("conversations"):
        if None not in row.values():
            conversations[row["conv_id"]].append(
                (row["turn"], row["role"], row["text"])
            )
    for conv_id, turns in sorted(conversations.items()):
        ids, assistant_starts = [], []
        for _, role, text in sorted(turns):
            ids += encoding.encode_ordinary(f"{role}\n")
            assistant_starts += [len(ids)] * (role == "assistant")
            ids += [*encoding.encode_ordinary(text), END]
        mask_end = assistant_starts[-2:][0] if assistant_starts else len(ids)
        labels = ([-100] * mask_end + ids[mask_end:])[:512]
        expected.append(
            (
                conv_id,
                len(ids),
                ids[:512],
                labels,
                sum(label != -100 for label in labels),
            )
        )
    return expected


def test_token_masks(spark, tables, encoding):
    assert_rows(chats.token_masks(spark, tables.dir), expected_masks(tables, encoding))


@pytest.mark.usefixtures("cluster_like")
def test_padded_batches(spark, tables, encoding):
    expected = []
    for batch_no, batch in enumerate(batched(expected_masks(tables, encoding), 4)):
        width = max(len(chat[2]) for chat in batch)
        for conv_id, _, ids, labels, _ in batch:
            pad_length = width - len(ids)
            padded = (
                [END] * pad_length + ids,
                [0] * pad_length + [1] * len(ids),
                [-100] * pad_length + labels,
            )
            expected.append((conv_id, batch_no, width, *padded))
    assert_rows(chats.padded_batches(spark, tables.dir), expected)


@pytest.mark.parametrize("width", [{"min_width": 6}, {"multiple_of": 3}])
def test_pads_to_min_width_or_multiple(spark, width):
    example_df = spark.createDataFrame(
        [(1, [5, 0, 7, 8], [-100, -100, 7, 8])],
        "conv_id bigint, input_ids array<int>, labels array<int>",
    )
    expected = (
        1,
        0,
        6,
        [0, 0, 5, 0, 7, 8],
        [0, 0, 1, 1, 1, 1],
        [-100, -100, -100, -100, 7, 8],
    )
    assert_rows(pad_batches(example_df, 4, pad_id=0, **width), [expected])


def test_corpus_labels_only_untruncated_attribute_and_answer_turns(
    spark, tiny, encoding, tmp_path
):
    def add_catalog_entities(rows):
        return [
            *rows,
            *(rows[0] | {"entity_name": f"Made-up entity {i}"} for i in range(200)),
        ]

    tables = tiny.changed(tmp_path / "in", "field_catalog", add_catalog_entities)
    train_df = instructions.corpus(spark, tables.dir).where("subset = 'train'")
    corpus = {row["question_id"]: row for row in collect_dicts(train_df)}
    examples = collect_dicts(chats.corpus_token_masks(spark, tables.dir))
    assert len(examples) == len(corpus)
    for example in examples:
        attributes, _, answer, _ = corpus[example["conv_id"]]["prompt"].split(
            "<|im_end|>\n"
        )[11:]
        assistant_tokens = (
            encoding.encode_ordinary(turn.removeprefix("<|im_start|>assistant\n"))
            for turn in (attributes, answer)
        )
        token_label_pairs = zip(example["input_ids"], example["labels"], strict=True)
        unmasked_tokens = [
            token for token, label in token_label_pairs if label == token
        ]
        assert unmasked_tokens == [
            token for tokens in assistant_tokens for token in (*tokens, END)
        ]
        assert (
            example["n_trained"]
            == len(unmasked_tokens)
            == example["n_tokens"] - example["labels"].count(-100)
        )
        assert example["n_tokens"] > 512

    max_tokens = sorted(example["n_tokens"] for example in examples)[len(examples) // 2]
    filtered_df = chats.corpus_token_masks(
        spark, tables.dir, str(tmp_path), max_tokens=max_tokens
    )
    assert_rows(
        filtered_df,
        [example for example in examples if example["n_tokens"] <= max_tokens],
    )
    assert report(tmp_path, "overlong_chats") == [
        {"n": len(examples) - filtered_df.count()}
    ]
