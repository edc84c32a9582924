"""Fine-tuning of a language model's output weights with a low-rank adapter (LoRA; Hu et al., 2021).

The recurrent weights are frozen, so the hidden state before each target is computed once and replaces its context.
An epoch is a fixed number of steps, each a Spark job over its own shard of the examples. In each step, every block
runs mini-batch Adam starting from the shared adapter, and the results are averaged (Zinkevich et al., 2010).
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyforge.models.blocks import Block, Blocks
from tallyforge.models.language_model import LanguageModel
from tallyforge.models.networks import Adam
from tallyforge.operators.batches import to_numpy, with_batch_columns
from tallyforge.operators.encoding import FittedStage
from tallyforge.operators.inference import apply_model
from tallyforge.operators.ordering import with_position

EXAMPLES_PER_BLOCK = 512
TOKENS_PER_SLICE = 2048


class Adapter(FittedStage):
    """Adds `up @ down` to the output weights in a language model's table. `up` has one row per token."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        up, down = (np.array(self.learned[name]) for name in ("up", "down"))

        def merge_weights(position: pa.Array, weights: pa.Array) -> list[np.ndarray]:
            return [to_numpy(weights) + up[to_numpy(position)] @ down]

        indexed_df = with_position(dataset, "token_id")
        passthrough_cols = dataset.drop("output_weights").columns
        merged_df = with_batch_columns(
            indexed_df,
            merge_weights,
            ["position", "output_weights"],
            "output_weights array<double>",
            passthrough_cols,
        )
        return merged_df.select(*dataset.columns)


@dataclass(frozen=True)
class TuningConfig:
    """Adapter `rank` and training hyperparameters. The learning `rate` decays linearly over `steps`."""

    rank: int = 32
    steps: int = 12
    rate: float = 0.03
    batch_tokens: int = 128
    seed: int = 0


def with_examples(
    df: DataFrame,
    model: LanguageModel,
    context_expr: str,
    target_expr: str,
    keep: Sequence[str],
) -> DataFrame:
    """Add the hidden state after `context_expr` as `start`, and the packed `target_ids` and `n_tokens` of `target_expr`."""

    def load_encoder() -> Callable[..., list]:
        tokenise = model.tokeniser()
        encode_contexts = model.reader()

        def encode_batch(contexts: pa.Array, targets: pa.Array) -> list:
            token_ids = [
                np.array(tokenise(text), np.int32) for text in targets.to_pylist()
            ]
            return [
                encode_contexts(contexts.to_pylist()),
                [ids.tobytes() for ids in token_ids],
                list(map(len, token_ids)),
            ]

        return encode_batch

    return apply_model(
        df,
        load_encoder,
        [context_expr, target_expr],
        "start array<double>, target_ids binary, n_tokens int",
        keep,
    )


def with_losses(
    examples_df: DataFrame, models: dict[str, LanguageModel], keep: Sequence[str]
) -> DataFrame:
    """Add a column named after each model with the target tokens' mean negative log-likelihood, or 0 if there are none.

    The models may differ in their output weights and biases only.
    """

    def compute_mean_loss(
        output_weights: np.ndarray,
        bias: np.ndarray,
        states: np.ndarray,
        token_ids: np.ndarray,
    ) -> float:
        chunks = (
            slice(start, start + TOKENS_PER_SLICE)
            for start in range(0, len(token_ids), TOKENS_PER_SLICE)
        )
        return sum(
            _loss_and_odds(states[chunk] @ output_weights, bias, token_ids[chunk])[0]
            for chunk in chunks
        ) / max(len(token_ids), 1)

    def compute_losses(
        initial_states: pa.Array, packed_ids: pa.Array
    ) -> list[list[float]]:
        states, token_ids, lengths = _unroll_states(
            next(iter(models.values())),
            to_numpy(initial_states),
            packed_ids.to_pylist(),
        )
        examples = list(
            zip(
                *(
                    np.split(values, lengths.cumsum()[:-1])
                    for values in (states, token_ids)
                )
            )
        )
        heads = (
            (np.ascontiguousarray(model.table.value[3].T), model.table.value[4])
            for model in models.values()
        )
        return [
            [compute_mean_loss(*head, *example) for example in examples]
            for head in heads
        ]

    output_schema = ", ".join(f"{name} double" for name in models)
    return with_batch_columns(
        examples_df,
        compute_losses,
        ["start", "target_ids"],
        output_schema,
        keep,
        batch_rows=64,
    )


def train_adapter(
    examples_df: DataFrame, key: str, model: LanguageModel, tuning: TuningConfig
) -> tuple[Adapter, list[tuple]]:
    """Train for one epoch on materialized examples. Return the adapter and (step, token count, mean loss) tuples."""
    vocab_size, hidden_size = model.table.value[3].shape
    down = np.random.default_rng(tuning.seed).normal(
        0, hidden_size**-0.5, (hidden_size, tuning.rank)
    )
    state = Adam(np.vstack([np.zeros((vocab_size, tuning.rank)), down]))
    loss_history = []
    train_df = examples_df.select(key, "start", "target_ids")
    n_examples = examples_df.count()
    with Blocks.pack(
        train_df,
        key,
        n_examples,
        hidden_size,
        effort=vocab_size,
        rows=EXAMPLES_PER_BLOCK,
    ) as blocks:
        for step in range(tuning.steps if n_examples else 0):
            n_tokens, loss, weighted_sums = blocks.reduce(
                partial(_train, model, tuning, step, state)
            )
            if n_tokens:
                state = Adam(*(part / n_tokens for part in weighted_sums))
                loss_history.append((step + 1, n_tokens, float(loss / n_tokens)))
    return (
        Adapter(
            {
                "up": state.parameters[:vocab_size].tolist(),
                "down": state.parameters[vocab_size:].T.tolist(),
            }
        ),
        loss_history,
    )


def loss_and_gradient(
    factors: np.ndarray,
    output_weights: np.ndarray,
    bias: np.ndarray,
    states: np.ndarray,
    token_ids: np.ndarray,
) -> tuple[float, np.ndarray]:
    """Return the summed cross-entropy loss and its gradient with respect to `factors` (`up` stacked on `down.T`)."""
    up, down = np.split(factors, [len(output_weights)])
    logits = states @ output_weights.T
    logits += (projected := states @ down) @ up.T
    loss, grad_logits, normalizers = _loss_and_odds(logits, bias, token_ids)
    # Each gradient row is still scaled by its softmax normalizer, which is cheaper to divide out of the low-rank arrays.
    grad_logits[np.arange(len(token_ids)), token_ids] -= normalizers[:, 0]
    return loss, np.vstack(
        [
            grad_logits.T @ (projected / normalizers),
            states.T @ (grad_logits @ up / normalizers),
        ]
    )


def _loss_and_odds(
    logits: np.ndarray, bias: np.ndarray, token_ids: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the summed cross-entropy loss, the unnormalized probabilities and their row sums. Overwrites `logits`."""
    logits += bias
    logits -= logits.max(axis=1, keepdims=True)
    target_logits = logits[np.arange(len(token_ids)), token_ids]
    normalizers = np.exp(logits, out=logits) @ np.ones(len(bias))
    return (np.log(normalizers) - target_logits).sum(), logits, normalizers[:, None]


def _unroll_states(
    model: LanguageModel, initial_states: np.ndarray, packed_ids: Sequence[bytes]
) -> tuple[np.ndarray, ...]:
    """Return the hidden state before each target token, the flattened token ids, and the length of each target.

    Targets are sorted by descending length, and each time step is vectorized across them.
    """
    _, decay, input_weights, *_ = model.table.value
    token_ids = np.frombuffer(b"".join(packed_ids), np.int32)
    lengths = np.array(list(map(len, packed_ids)), int) // 4
    order = (-lengths).argsort()
    states = np.empty((len(token_ids), decay.shape[1]))
    offsets = (lengths.cumsum() - lengths)[order]
    hidden = initial_states[order]
    for step, n_active in enumerate(
        np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)))
    ):
        positions = offsets[:n_active] + step
        hidden = hidden[:n_active]
        states[positions], input_ids = hidden, token_ids[positions]
        hidden *= decay.take(input_ids, axis=0)
        hidden += input_weights.take(input_ids, axis=0)
    return states, token_ids, lengths


def _train(
    model: LanguageModel, tuning: TuningConfig, step: int, state: Adam, block: Block
) -> tuple:
    shard = slice(step, None, tuning.steps)
    if not len(block["start"][shard]):
        return 0, 0.0, [0.0] * len(state)
    (states, token_ids, _), total_loss = (
        _unroll_states(model, block["start"][shard], block["target_ids"][shard]),
        0.0,
    )
    order = np.random.default_rng([tuning.seed, step]).permutation(len(token_ids))
    for start in range(0, len(token_ids), tuning.batch_tokens):
        batch_idx = order[start : start + tuning.batch_tokens]
        loss, gradient = loss_and_gradient(
            state.parameters,
            *model.table.value[3:],
            states[batch_idx],
            token_ids[batch_idx],
        )
        state, total_loss = (
            state.step(
                gradient / len(batch_idx), tuning.rate * (1 - step / tuning.steps)
            ),
            total_loss + loss,
        )
    return len(token_ids), total_loss, [len(token_ids) * part for part in state]
