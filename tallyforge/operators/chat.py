"""Chat training data preparation: prompt rendering, tokenisation, loss masking and batch padding."""

import os
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame

from tallyforge.functions.arrays import collect_ordered_list, pad_left
from tallyforge.functions.literals import literal
from tallyforge.functions.text import LINE_FEED
from tallyforge.operators.inference import apply_model
from tallyforge.operators.ordering import with_batches
from tallyforge.operators.relational import top_per_group
from tallyforge.runtime import materialize, sql

# The ChatML markers around each turn.
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
# The label that training frameworks exclude from the loss.
IGNORE_INDEX = -100
# The EOS token ID of the default vocabulary.
END_OF_TEXT = 50256


def turn(role: str, content: str) -> str:
    """Build a Spark SQL expression for one turn from a literal role and a content expression."""
    return f"struct({literal(role)} AS role, {content} AS content)"


def render_prompt(turns: str) -> str:
    """Build a Spark SQL expression that renders an array of turns as a ChatML prompt."""
    rendered = f"concat({literal(TURN_START)}, t.role, {LINE_FEED}, t.content, {literal(TURN_END)})"
    return f"array_join(transform({turns}, t -> {rendered}), '')"


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer serialised in the `tokenizers` JSON format, and the EOS token ID that ends turns and pads batches."""

    definition: str
    end_id: int

    @classmethod
    def load(cls, path: str | None = None, end_id: int = END_OF_TEXT) -> "Vocabulary":
        """Load a tokenizer from a local file, defaulting to the byte-level BPE tokenizer in `TOKENIZER_DIR`."""
        if path is None:
            if "TOKENIZER_DIR" not in os.environ:
                raise ValueError("name a tokenizer file, or set TOKENIZER_DIR")
            path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
        return cls(Path(path).read_text(encoding="utf-8"), end_id)


def _with_token_ids(turns: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Drop rows with a null turn, role or text, and add token IDs for the role line (`head`) and the text (`body`)."""
    tokenizer_broadcast = turns.sparkSession.sparkContext.broadcast(
        vocabulary.definition
    )

    def load_encoder() -> Callable[..., list]:
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(tokenizer_broadcast.value)
        tokenizer.encode_special_tokens = True

        def encode(texts: pa.Array) -> pa.Array:
            distinct = texts.dictionary_encode()
            ids = [
                tokenizer.encode(text, add_special_tokens=False).ids
                for text in distinct.dictionary.to_pylist()
            ]
            return pa.array(ids, pa.list_(pa.int32())).take(distinct.indices)

        return lambda *columns: list(map(encode, columns))

    valid_turns = turns.where(
        "turn IS NOT NULL AND role IS NOT NULL AND text IS NOT NULL"
    )
    inputs = [f"concat(role, {LINE_FEED})", "text"]
    return apply_model(
        valid_turns,
        load_encoder,
        inputs,
        "head array<int>, body array<int>",
        batch_rows=2048,
    )


def tokenise_whole_chats(
    turns: DataFrame, vocabulary: Vocabulary, train_condition: str
) -> DataFrame:
    """Like `tokenise_chats`, but without truncation. Chats must have a bounded number of turns.

    Only the text and EOS token of turns matching `train_condition` contribute to the loss.
    """
    body_with_eos = f"array_append(body, {vocabulary.end_id})"
    labels = f"if({train_condition}, {body_with_eos}, array())"
    return sql(
        f"""
        SELECT conv_id, int(sum(size(ids))) AS n_tokens, flatten({collect_ordered_list("ids", "turn")}) AS input_ids,
               flatten({collect_ordered_list(pad_left("trained", "size(ids)", IGNORE_INDEX), "turn")}) AS labels,
               int(sum(size(trained))) AS n_trained
        FROM (SELECT conv_id, turn, concat(head, {body_with_eos}) AS ids, {labels} AS trained FROM encoded) GROUP BY conv_id
        """,
        encoded=_with_token_ids(turns, vocabulary),
    )


def tokenise_chats(
    turns: DataFrame, vocabulary: Vocabulary, max_tokens: int = 512
) -> DataFrame:
    """Convert (conv_id, turn, role, text) rows into one training example per conversation.

    `input_ids` is truncated to `max_tokens`; `n_tokens` is the full length. `labels` masks everything before the text
    of the second-last (or only) assistant turn, so only the final exchange contributes to the loss. The mask boundary
    is derived from the turn structure, so it cannot be shifted by matching words in the text.
    """
    encoded = materialize(
        _with_token_ids(turns, vocabulary).selectExpr(
            "* EXCEPT (head, body)",
            "size(head) AS role_tokens",
            "size(head) + size(body) + 1 AS turn_tokens",
            f"slice(concat(head, body, array({vocabulary.end_id})), 1, {max_tokens}) AS ids",
        )
    )
    # Each turn has at least two tokens, so later turns are always truncated. They still count towards the totals.
    leading_turns = top_per_group(
        encoded, ["conv_id"], "turn, role, text", (max_tokens + 1) // 2
    )
    return sql(
        f"""
        WITH totals AS (
            SELECT conv_id, int(sum(turn_tokens)) AS n_tokens, count_if(role = 'assistant') AS n_replies
            FROM encoded GROUP BY conv_id
        ), placed AS (
            SELECT *, sum(turn_tokens) OVER (PARTITION BY conv_id ORDER BY place) - turn_tokens AS turn_start
            FROM opening
        ), joined AS (
            SELECT conv_id, slice(flatten({collect_ordered_list("ids", "place")}), 1, {max_tokens}) AS input_ids,
                   sort_array(collect_list(if(role = 'assistant', turn_start + role_tokens, NULL))) AS reply_starts
            FROM placed WHERE turn_start < {max_tokens} GROUP BY conv_id
        )
        SELECT conv_id, n_tokens, input_ids,
               transform(input_ids, (id, i) -> if(i < boundary, {IGNORE_INDEX}, id)) AS labels,
               int(size(input_ids) - boundary) AS n_trained
        FROM (
            SELECT *, least(get(reply_starts, int(greatest(n_replies - 2, 0))), size(input_ids)) AS boundary
            FROM joined JOIN totals USING (conv_id)
        )
        """,
        encoded=encoded,
        opening=leading_turns,
    )


def pad_batches(
    examples: DataFrame,
    batch_size: int,
    pad_id: int,
    min_width: int = 0,
    multiple_of: int = 1,
) -> DataFrame:
    """Split examples into batches in `conv_id` order and left-pad each example to its batch's `width`.

    The width is the length of the longest example, at least `min_width`, rounded up to a multiple of `multiple_of`.
    Padding is identified by position, so a real token equal to `pad_id` keeps its attention mask and label.
    """
    max_length = (
        f"greatest(max(size(input_ids)) OVER (PARTITION BY batch_no), {min_width})"
    )
    batched = with_batches(
        examples.select("conv_id", "input_ids", "labels"), "conv_id", batch_size
    )
    return batched.selectExpr(
        "*", f"int(ceil({max_length} / {multiple_of}) * {multiple_of}) AS width"
    ).selectExpr(
        "conv_id",
        "batch_no",
        "width",
        f"{pad_left('input_ids', 'width', pad_id)} AS input_ids",
        f"{pad_left('array_repeat(1, size(input_ids))', 'width', 0)} AS attention_mask",
        f"{pad_left('labels', 'width', IGNORE_INDEX)} AS labels",
    )
