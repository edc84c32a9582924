import ast
import json
import math
import re

import numpy as np
import pytest

from tallyforge import cli
from tallyforge.models import adapter
from tallyforge.models.language_model import LanguageModel, SamplingConfig
from tallyforge.plans import instructions
from tests.by_hand import questions as by_hand
from tests.support import assert_rows, collect_dicts, report, read_output_rows


def test_records_are_nested_split_and_written_without_null_fields(
    spark, tables, tmp_path
):
    spans = by_hand.group_by(by_hand.spans(tables), lambda span: span[0])
    expected = [
        (*label[:4], [span[2:] for span in spans[label[0]]] or None)
        for label in by_hand.labels(tables)
    ]
    records_df = instructions.records(spark, tables.dir, str(tmp_path))
    assert_rows(records_df.drop("subset"), expected)
    assert sum(row["count"] for row in report(tmp_path, "label_pairs")) == len(expected)
    part_files = (tmp_path / "instruction_records" / "subset=eval").glob("*.json")
    eval_records = [
        json.loads(line)
        for path in part_files
        for line in path.read_bytes().splitlines()
    ]
    assert (
        abs(len(eval_records) - len(expected) / 10)
        <= 1.2 * math.sqrt(len(expected)) + 1
    )
    for record in eval_records:
        assert (
            {"query", "entity_type"}
            <= record.keys()
            <= {"query", "entity_type", "entity_type2", "attributes"}
        )
        assert None not in record.values()


def test_corpus_prompts(spark, tables, tmp_path):
    records_by_id = {
        row["question_id"]: row
        for row in collect_dicts(instructions.records(spark, tables.dir))
    }
    corpus = collect_dicts(instructions.corpus(spark, tables.dir, str(tmp_path)))
    prefixes = set()
    assert len(corpus) == len(records_by_id)
    for row in corpus:
        record, turns = records_by_id[row["question_id"]], row["prompt"].split(
            "<|im_end|>\n"
        )
        assert turns.pop() == "" and (row["subset"], row["question"]) == (
            record["subset"],
            record["question"],
        )
        roles, contents = zip(*(turn.split("\n", 1) for turn in turns))
        assert (
            list(roles)
            == (["<|im_start|>user", "<|im_start|>assistant"] * 7)[: len(roles)]
        )
        answer = str(
            [
                name
                for name in (record["entity_type"], record["entity_type2"])
                if name is not None
            ]
        )
        target_turns = (
            [str(record["attributes"] or ""), contents[4], answer]
            if row["subset"] == "train"
            else []
        )
        assert list(contents[10:]) == [row["question"], *target_turns]
        assert (row["answer"], row["n_attributes"]) == (
            answer,
            len(record["attributes"] or []),
        )
        prefixes.add(contents[:10])
    (prefix,) = prefixes
    assert all(
        (row["entity_name"] or "") in prefix[0] for row in tables.rows("field_catalog")
    )
    assert_rows(
        read_output_rows(tmp_path, "corpus/train"),
        [[row["prompt"]] for row in corpus if row["subset"] == "train"],
    )
    assert len(read_output_rows(tmp_path, "corpus/eval")) == sum(
        row["subset"] == "eval" for row in corpus
    )


def test_few_shot_example_offsets_match_attribute_value():
    question, (attribute,) = instructions.OPENING_TURNS[2], ast.literal_eval(
        instructions.OPENING_TURNS[3].format()
    )
    assert (
        question[attribute["start_position"] : attribute["end_position"] + 1]
        == attribute["attribute_value"]
    )


def test_corpus_reads_csv(spark, tiny, tmp_path):
    for name in ("user_questions", "field_catalog"):
        tiny.arrow(name).to_pandas().to_csv(tmp_path / f"{name}.csv", index=False)
    assert_rows(
        instructions.corpus(spark, str(tmp_path)),
        collect_dicts(instructions.corpus(spark, tiny.dir)),
    )


def test_extract_reply_labels(spark, tables, tmp_path):
    expected = []
    for row in tables.rows("user_questions"):
        if (reply := row["model_reply"]) is not None:
            start, end = reply.rfind("["), reply.rfind("]")
            extracted = reply[start : end + 1] if 0 <= start < end else None
            quoted_pattern = r"""'[^'\\]*'|"[^"\\]*\""""
            masked = re.sub(
                r"[ \t\r\n]", "", re.sub(quoted_pattern, "\0", extracted or "")
            )
            items = [item[1:-1] for item in re.findall(quoted_pattern, extracted or "")]
            is_parseable = masked == "[" + ",".join("\0" * len(items)) + "]"
            expected.append(
                (row["question_id"], extracted, items if is_parseable else None)
            )
    assert_rows(
        instructions.extract_reply_labels(spark, tables.dir, str(tmp_path)), expected
    )
    assert report(tmp_path, "replies")[0]["n_unreadable"] == sum(
        row[-1] is None for row in expected
    )


def load_echo():
    """Return a stub generator that replies with the prompt length and token limit."""
    return lambda prompts, limit: [
        f"[1]\nassistant\n['{len(prompt)}', '{limit}'] done" for prompt in prompts
    ]


def test_generation_runs_cli_specified_model_on_all_eval_prompts(
    spark, awkward, tmp_path
):
    prompts = collect_dicts(
        instructions.corpus(spark, awkward.dir).where("subset = 'eval'")
    )
    job = "instructions.generate_labels"
    io_args = ["--input", awkward.dir, "--output", str(tmp_path)]
    cli.main([job, *io_args, "--load-generator", "tests.test_instructions:load_echo"])
    actual = [
        (row["question_id"], row["labels"])
        for row in read_output_rows(tmp_path, f"results/{job}")
    ]
    assert_rows(
        actual,
        [(row["question_id"], [str(len(row["prompt"])), "120"]) for row in prompts],
    )


def greedy_reply(model: list[dict], prompt: str) -> str:
    longest_first, state, reply = (
        sorted(model, key=lambda row: -len(row["token"])),
        np.zeros(64),
        "",
    )
    while prompt:
        token = next(
            (row for row in longest_first if prompt.startswith(row["token"])), None
        )
        state = state * token["decay"] + token["input_weights"] if token else state
        prompt = prompt[len(token["token"]) if token else 1 :]
    for _ in range(120):
        token = max(model, key=lambda row: row["bias"] + state @ row["output_weights"])
        if token["token"] == "<|im_end|>":
            break
        state, reply = (
            state * token["decay"] + token["input_weights"],
            reply + token["token"],
        )
    return reply


def test_default_model_matches_reference_greedy_decoding(spark, tiny):
    prompts = collect_dicts(
        instructions.corpus(spark, tiny.dir).where("subset = 'eval'")
    )
    model = tiny.rows("language_model")
    result_df = instructions.generate_labels(spark, tiny.dir, temperature=0).select(
        "question_id", "reply"
    )
    assert_rows(
        result_df,
        [(row["question_id"], greedy_reply(model, row["prompt"])) for row in prompts],
    )


def test_sampling_applies_top_p_after_top_k():
    logits = np.tile(0.5 * np.log([0.06, 0.4, 0.04, 0.2, 0.3]), (900, 1))
    token_ids = SamplingConfig(temperature=0.5, top_k=4, top_p=0.92).draw(
        logits, (np.arange(900) + 0.5) / 900
    )
    assert np.bincount(token_ids).tolist() == [0, 400, 0, 200, 300]


def test_default_model_eval_accuracy_exceeds_70_percent(spark, sample, tmp_path):
    rows = collect_dicts(instructions.generate_labels(spark, sample.dir, str(tmp_path)))
    accuracy = np.mean([row["labels"] == row["expected"] for row in rows])
    assert accuracy > 0.7
    assert_rows(report(tmp_path, "generation_accuracy"), [(len(rows), accuracy)])


def target_loss(model: list[dict], context: str, target: str) -> tuple[int, float]:
    longest_first = sorted(model, key=lambda row: -len(row["token"]))
    state = np.zeros(64)
    losses = []
    output_weights, bias = (
        np.array([row[name] for row in model]) for name in ("output_weights", "bias")
    )
    for text, is_target in ((context, False), (target, True)):
        while text:
            if token := next(
                (row for row in longest_first if text.startswith(row["token"])), None
            ):
                token_logit = token["bias"] + state @ token["output_weights"]
                losses += [
                    np.logaddexp.reduce(output_weights @ state + bias) - token_logit
                ] * is_target
                state = state * token["decay"] + token["input_weights"]
            text = text[len(token["token"]) if token else 1 :]
    return len(losses), np.mean(losses)


def test_shared_prefix_is_tokenised_once_without_changing_states(spark, monkeypatch):
    tokens = ["a", "b", "ab", "abab", "ba"]
    rng = np.random.default_rng(0)
    weights = (rng.uniform(0.9, 1, (5, 3)), *rng.normal(size=(2, 5, 3)), np.zeros(5))
    model = LanguageModel(
        spark.sparkContext.broadcast((tokens, *weights)), SamplingConfig()
    )
    prefix = "ba?abab" * 100 + "aba"
    tokenise = model.tokeniser()
    calls = []
    texts = [prefix + suffix for suffix in ("", "b", "a", "?b", "babab")]
    monkeypatch.setattr(
        LanguageModel,
        "tokeniser",
        lambda _: lambda text: calls.append(text) or tokenise(text),
    )
    batch_states = model.reader()(texts)
    assert sum(map(len, calls)) < 1.2 * len(prefix)
    assert batch_states == pytest.approx(model.states_after(list(map(tokenise, texts))))
    assert np.array_equal(batch_states, model.reader()(["", *texts])[1:])


def test_adapter_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    factors, output_weights, bias, states = (
        rng.normal(size=shape) for shape in ((8, 2), (5, 3), 5, (9, 3))
    )
    args = (output_weights, bias, states, np.arange(9) % 5)
    delta = 1e-6 * rng.normal(size=factors.shape)
    loss_plus, loss_minus = (
        adapter.loss_and_gradient(factors + sign * delta, *args)[0] for sign in (1, -1)
    )
    assert (
        adapter.loss_and_gradient(factors, *args)[1] * delta
    ).sum() == pytest.approx((loss_plus - loss_minus) / 2)


def test_fine_tuning_halves_loss_and_saves_usable_model(spark, sample, tmp_path):
    rows = collect_dicts(instructions.tune_model(spark, sample.dir, str(tmp_path)))
    model_path = "language_model.parquet"
    corpus = {
        row["question_id"]: row
        for row in collect_dicts(instructions.corpus(spark, sample.dir))
    }
    assert_rows(
        [list(row.values())[:3] for row in rows],
        [list(row.values())[:3] for row in corpus.values()],
    )
    for subset in ("train", "eval"):
        subset_rows = [row for row in rows if row["subset"] == subset]
        assert (
            np.mean([row["tuned_loss"] for row in subset_rows])
            < np.mean([row["base_loss"] for row in subset_rows]) / 2
        )
        for row in subset_rows[:5]:
            prompt, answer = map(corpus[row["question_id"]].get, ("prompt", "answer"))
            full_text = (
                prompt
                if subset == "train"
                else f"{prompt}<|im_start|>assistant\n{row['target']}"
            )
            assert full_text.endswith(row["target"]) and row["target"].endswith(
                f"{answer}<|im_end|>\n"
            )
            assert (
                full_text.count("<|im_start|>"),
                row["target"].count("<|im_start|>"),
            ) == (14, 2)
            for name, model in (
                ("base_loss", sample.rows("language_model")),
                ("tuned_loss", read_output_rows(tmp_path, model_path)),
            ):
                expected = target_loss(
                    model, full_text.removesuffix(row["target"]), row["target"]
                )
                assert (row["n_tokens"], row[name]) == pytest.approx(expected)
    n_trained_tokens = sum(
        step["n_tokens"] for step in read_output_rows(tmp_path, "tuning_losses")
    )
    assert n_trained_tokens == sum(
        row["n_tokens"] for row in rows if row["subset"] == "train"
    )
    for row in instructions.generate_labels(
        spark, sample.dir, temperature=0, model_dir=str(tmp_path)
    ).take(3):
        assert row.reply == greedy_reply(
            read_output_rows(tmp_path, model_path), corpus[row.question_id]["prompt"]
        )
