"""Tokenise conversations into token ids and loss masks for training."""

from pyspark.sql import DataFrame, SparkSession

from tallyforge.operators.chat import (
    END_OF_TEXT,
    Vocabulary,
    pad_batches,
    tokenise_chats,
    tokenise_whole_chats,
)
from tallyforge.plans import instructions
from tallyforge.runtime import materialize, spread
from tallyforge.sources.outputs import Outputs
from tallyforge.sources.tables import read_table


def _load_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "conversations"))


def token_masks(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer: str | None = None,
    end_id: int = END_OF_TEXT,
) -> DataFrame:
    """Tokenise chats and mask the labels so that only the final assistant exchange contributes to the loss."""
    examples_df = tokenise_chats(
        _load_conversations(spark, data_dir), Vocabulary.load(tokenizer, end_id)
    )
    with Outputs(spark, output) as out:
        return out.store(
            "chat_tokens", examples_df, maxRecordsPerFile=instructions.ROWS_PER_SHARD
        )


def padded_batches(
    spark: SparkSession,
    data_dir: str,
    batch_size: int = 4,
    tokenizer: str | None = None,
    end_id: int = END_OF_TEXT,
) -> DataFrame:
    """Collate tokenised chats into left-padded batches with attention masks and loss labels."""
    examples_df = tokenise_chats(
        _load_conversations(spark, data_dir), Vocabulary.load(tokenizer, end_id)
    )
    return pad_batches(examples_df, batch_size, pad_id=end_id)


def corpus_token_masks(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer: str | None = None,
    end_id: int = END_OF_TEXT,
    max_tokens: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """Tokenise the instruction corpus's full training chats, masking the loss on all but the attributes and answer.

    Chats are never truncated because the answer comes last. Those longer than `max_tokens` are quarantined and counted.
    """
    with Outputs(spark, output) as out:
        train_df = instructions.build_chats(spark, data_dir, out, seed).where(
            instructions.TRAIN
        )
        turns_df = spread(train_df).selectExpr(
            "question_id AS conv_id", "posexplode(turns) AS (turn, said)"
        )
        turns_df = turns_df.selectExpr(
            "conv_id", "turn", "said.role", "said.content AS text"
        )
        is_answer = f"role = 'assistant' AND turn > {len(instructions.OPENING_TURNS)}"
        examples_df = tokenise_whole_chats(
            turns_df, Vocabulary.load(tokenizer, end_id), is_answer
        )
        if max_tokens is not None:
            examples_df = materialize(examples_df)
            overlong_df = out.store(
                "overlong_chats", examples_df.where(f"n_tokens > {max_tokens}")
            )
            out.report("overlong_chats", overlong_df.selectExpr("count(*) AS n"))
            examples_df = examples_df.where(f"n_tokens <= {max_tokens}")
        return out.store(
            "corpus_tokens", examples_df, maxRecordsPerFile=instructions.ROWS_PER_SHARD
        )


JOBS = (token_masks, padded_batches, corpus_token_masks)
