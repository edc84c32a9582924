"""Build instruction-tuning data for a model that predicts a question's entities, and evaluate its replies."""

from collections.abc import Callable, Sequence
from itertools import cycle

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tallyforge.functions.arrays import collect_ordered_list
from tallyforge.functions.literals import array, literal
from tallyforge.functions.text import (
    last_bracketed,
    parse_string_list,
    format_python_list,
    python_string,
)
from tallyforge.models import adapter
from tallyforge.models.language_model import LanguageModel, SamplingConfig
from tallyforge.operators import chat
from tallyforge.operators.encoding import distinct_levels
from tallyforge.operators.inference import apply_model
from tallyforge.operators.sampling import bernoulli_expr
from tallyforge.plans import questions
from tallyforge.runtime import create_local_df, materialize, spread, sql
from tallyforge.sources.outputs import Outputs
from tallyforge.sources.tables import read_table

TRAIN = "subset = 'train'"
EVAL = "subset = 'eval'"
TRAIN_SHARE = 0.9
ROWS_PER_SHARD = 100_000
MAX_NEW_TOKENS = 120

ENTITY_PROMPT = "Which entities is the question about?"
# Prefix for every prompt: the task instructions and a one-shot example. Roles alternate, starting with the user.
OPENING_TURNS = (
    "You label search questions. First list the attributes that a question spells out, each with its type, its "
    "text and the positions of its first and last character; write nothing if there are none. When asked, name "
    "the one or two entities it is about, as a list. Choose only from these:\n{entities}",
    "Understood: attributes first, then the list of entities.",
    "Show memos whose title is budget",
    "[{{'attribute_type': 'TITLE', 'attribute_value': 'budget', 'start_position': 26, 'end_position': 31}}]",
    ENTITY_PROMPT,
    "['Memo']",
    "Why?",
    "It asks for memos, filters them by their own title, and relates them to nothing else.",
    "Right. Do the same for the next question, without giving reasons.",
    "Ready.",
)

# Takes prompts and a limit on new tokens, and returns one reply per prompt.
Generator = Callable[[Sequence[str], int], Sequence[str]]


def build_records(readings: DataFrame, seed: int) -> DataFrame:
    """Join labels and spans into one nested record per question, randomly assigned to the train or eval split."""
    attribute_struct = (
        "struct(attribute_type, attribute_value, start_position, end_position)"
    )
    return sql(
        f"""
        SELECT question_id, if({bernoulli_expr("question_id", TRAIN_SHARE, seed)}, 'train', 'eval') AS subset,
               question, entity_type, relation_target AS entity_type2, attributes
        FROM labelled
        LEFT JOIN (SELECT question_id, {collect_ordered_list(attribute_struct, "span_no")} AS attributes FROM spans GROUP BY ALL)
            USING (question_id)
        """,
        labelled=questions.label_questions(readings),
        spans=questions.tag_spans(readings),
    )


def records(
    spark: SparkSession, data_dir: str, output: str | None = None, seed: int = 0
) -> DataFrame:
    """Build nested records with a 90/10 train/eval split and write them as JSON Lines, omitting null fields."""
    records_df = materialize(
        build_records(materialize(questions.read_valid_readings(spark, data_dir)), seed)
    )
    with Outputs(spark, output) as out:
        export_df = records_df.drop("question_id").withColumnRenamed(
            "question", "query"
        )
        out.write(
            "instruction_records", export_df, ["subset"], "json", ignoreNullFields=True
        )
        out.report(
            "label_pairs",
            records_df.groupBy("subset", "entity_type", "entity_type2").count(),
        )
    return records_df


def _attribute_text(attribute: str) -> str:
    template = "{'attribute_type': %s, 'attribute_value': %s, 'start_position': %d, 'end_position': %d}"
    tag = python_string(f"{attribute}.attribute_type")
    value = python_string(f"{attribute}.attribute_value")
    return f"format_string({literal(template)}, {tag}, {value}, {attribute}.start_position, {attribute}.end_position)"


def with_turns(
    records_df: DataFrame,
    entities: Sequence[str],
    opening: Sequence[str] = OPENING_TURNS,
) -> DataFrame:
    """Add `labels`, `answer`, `whole_chat` and `turns`. For eval records, `turns` holds only the prompt turns."""
    contents = [
        *(literal(content.format(entities="\n".join(entities))) for content in opening),
        "question",
    ]
    prompt_turns = array(map(chat.turn, cycle(["user", "assistant"]), contents))
    completion_turns = array(
        [
            chat.turn(
                "assistant",
                f"coalesce({format_python_list('attributes', _attribute_text)}, '')",
            ),
            chat.turn("user", literal(ENTITY_PROMPT)),
            chat.turn("assistant", "answer"),
        ]
    )
    return records_df.selectExpr(
        "*",
        "array_compact(array(entity_type, entity_type2)) AS labels",
        f"{format_python_list('labels')} AS answer",
        f"concat({prompt_turns}, {completion_turns}) AS whole_chat",
        f"if({TRAIN}, whole_chat, {prompt_turns}) AS turns",
    )


def build_chats(
    spark: SparkSession, data_dir: str, out: Outputs, seed: int
) -> DataFrame:
    """Build records with chat turns from raw questions. Invalid questions are quarantined in `out`."""
    parsed_df = materialize(
        questions.parse_questions(read_table(spark, data_dir, "user_questions"))
    )
    out.write("unsound_questions", questions.get_invalid_rows(parsed_df))
    entities = distinct_levels(
        read_table(spark, data_dir, "field_catalog"), "entity_name"
    )
    return with_turns(
        materialize(build_records(questions.get_valid_readings(parsed_df), seed)),
        entities,
    )


def corpus(
    spark: SparkSession, data_dir: str, output: str | None = None, seed: int = 0
) -> DataFrame:
    """Build and write a corpus of train and eval chat prompts from raw questions and their annotations."""
    with Outputs(spark, output) as out:
        prompts_df = build_chats(spark, data_dir, out, seed).selectExpr(
            "question_id",
            "subset",
            "question",
            "answer",
            "coalesce(array_size(attributes), 0) AS n_attributes",
            f"{chat.render_prompt('turns')} AS prompt",
        )
        train_df = prompts_df.where(TRAIN).selectExpr("prompt AS text")
        out.write("corpus/train", train_df, maxRecordsPerFile=ROWS_PER_SHARD)
        out.write(
            "corpus/eval",
            prompts_df.where(EVAL).select("question_id", "prompt", "answer"),
        )
        return prompts_df


def with_predicted_labels(df: DataFrame, reply_col: str) -> DataFrame:
    """Add the reply's last bracketed substring as `extracted`, and parse it into `labels` if it is a valid list."""
    extracted_df = df.selectExpr("*", f"{last_bracketed(reply_col)} AS extracted")
    return extracted_df.selectExpr("*", f"{parse_string_list('extracted')} AS labels")


def extract_reply_labels(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Extract the predicted entity list from each logged language model reply."""
    replies_df = read_table(spark, data_dir, "user_questions").where(
        "model_reply IS NOT NULL"
    )
    labels_df = with_predicted_labels(replies_df, "model_reply").select(
        "question_id", "extracted", "labels"
    )
    with Outputs(spark, output) as out:
        out.report(
            "replies",
            labels_df.selectExpr(
                "count(*) AS n", "count_if(labels IS NULL) AS n_unreadable"
            ),
        )
    return labels_df


def with_replies(
    prompts_df: DataFrame,
    load_generator: Callable[[], Generator],
    max_new_tokens: int = MAX_NEW_TOKENS,
) -> DataFrame:
    """Generate a `reply` for each `prompt` by batch inference. The generator is loaded on the executors."""

    def make_predict_fn() -> Callable[[pa.Array], list]:
        generate = load_generator()
        return lambda batch: [list(generate(batch.to_pylist(), max_new_tokens))]

    return apply_model(
        prompts_df,
        make_predict_fn,
        ["prompt"],
        "reply string",
        prompts_df.drop("prompt").columns,
        batch_rows=256,
    )


def generate_labels(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    load_generator: Callable[[], Generator] | None = None,
    temperature: float = 0.7,
    seed: int = 0,
    model_dir: str | None = None,
) -> DataFrame:
    """Run a language model over every evaluation prompt, and store its replies and predicted entity lists.

    Unless `load_generator` is given, the model is loaded from the `language_model` table and sampled at `temperature`.
    The table is read from `model_dir` (e.g. the output directory of `tune_model`), which defaults to `data_dir`.
    """
    model_df = (
        None
        if load_generator
        else read_table(spark, model_dir or data_dir, "language_model")
    )
    default_model = model_df and LanguageModel.load(
        model_df, SamplingConfig(temperature, seed=seed)
    )
    with Outputs(spark, output) as out:
        chats_df = build_chats(spark, data_dir, out, seed)
        prompts_df = spread(chats_df.where(EVAL)).selectExpr(
            "question_id",
            "question",
            "labels AS expected",
            f"{chat.render_prompt('turns')} AS prompt",
        )
        replies_df = with_predicted_labels(
            with_replies(prompts_df, load_generator or (lambda: default_model)), "reply"
        )
        results_df = out.store(
            "generated_labels",
            replies_df.selectExpr("*", "labels <=> expected AS is_right"),
        )
        out.report(
            "generation_accuracy",
            results_df.selectExpr("count(*) AS n", "avg(int(is_right)) AS accuracy"),
        )
        return results_df


def tune_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    rank: int = 32,
    rate: float = 0.03,
    seed: int = 0,
) -> DataFrame:
    """Fine-tune the language model on the final exchange of every training chat, and compute each chat's loss.

    The adapter is saved, reloaded and merged into a new `language_model` table in the output directory.
    """
    model_df = read_table(spark, data_dir, "language_model")
    n_prompt_turns = len(OPENING_TURNS) + 1
    base_model = LanguageModel.load(model_df)
    prompt_expr = f"concat({chat.render_prompt(f'slice(whole_chat, 1, {n_prompt_turns})')}, {literal(chat.TURN_START + 'assistant\n')})"
    target_expr = (
        f"substring({chat.render_prompt('whole_chat')}, length(earlier) + 1) AS target"
    )
    keep_cols = ["question_id", "subset", "question", "target"]
    with Outputs(spark, output) as out:
        texts_df = spread(build_chats(spark, data_dir, out, seed)).selectExpr(
            "*", f"{prompt_expr} AS earlier", target_expr
        )
        examples_df = materialize(
            adapter.with_examples(texts_df, base_model, "earlier", "target", keep_cols)
        )
        config = adapter.TuningConfig(rank=rank, rate=rate, seed=seed)
        trained_adapter, losses = adapter.train_adapter(
            examples_df.where(TRAIN), "question_id", base_model, config
        )
        out.write(
            "tuning_losses",
            create_local_df(spark, losses, "step int, n_tokens bigint, loss double"),
        )
        merged_df = out.save_and_reload("adapter", trained_adapter).transform(model_df)
        tuned_model = LanguageModel.load(out.store("language_model.parquet", merged_df))
    return adapter.with_losses(
        examples_df,
        {"base_loss": base_model, "tuned_loss": tuned_model},
        [*keep_cols, "n_tokens"],
    )


JOBS = (records, corpus, extract_reply_labels, generate_labels, tune_model)
