"""Batched text generation with a supplied recurrent language model."""

import hashlib
import os
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain, groupby

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame

from tallyforge.operators.batches import to_numpy
from tallyforge.runtime import SizeLimitExceededError
from tallyforge.sources.weights import MAX_PARAMETERS

END_TOKEN = "<|im_end|>"


@dataclass(frozen=True)
class SamplingConfig:
    """Next-token sampling settings. A `temperature` of 0 selects greedy decoding.

    Otherwise, sampling applies `top_k` filtering followed by `top_p` (nucleus) filtering.
    """

    temperature: float = 0.7
    top_k: int = 50
    top_p: float = 0.95
    seed: int = 0

    def draw(self, logits: np.ndarray, uniforms: np.ndarray) -> np.ndarray:
        """Sample one token ID per row of logits, using one uniform random number per row."""
        top_ids = np.argsort(-logits, axis=1, kind="stable")[
            :, : self.top_k if self.temperature else 1
        ]
        top_logits = np.take_along_axis(logits, top_ids, axis=1)
        weights = np.exp((top_logits - top_logits[:, :1]) / (self.temperature or 1))
        cumulative = weights.cumsum(axis=1)
        nucleus_mass = (
            weights * (cumulative - weights < self.top_p * cumulative[:, -1:])
        ).sum(axis=1, keepdims=True)
        return top_ids[
            np.arange(len(top_ids)),
            (cumulative > uniforms[:, None] * nucleus_mass).argmax(axis=1),
        ]


@dataclass(frozen=True)
class LanguageModel:
    """A linear recurrent model: each token scales the hidden state by its `decay` and adds its `input_weights`.

    A candidate token's logit is its `bias` plus the dot product of its `output_weights` and the hidden state.
    """

    table: Broadcast
    sampling: SamplingConfig

    @classmethod
    def load(
        cls, tokens_df: DataFrame, sampling: SamplingConfig = SamplingConfig()
    ) -> "LanguageModel":
        """Validate the size of a weights table with one row per token, then broadcast it."""
        if (
            tokens_df.selectExpr("sum(3 * size(decay))").first()[0] or 0
        ) > MAX_PARAMETERS:
            raise SizeLimitExceededError(
                f"more than {MAX_PARAMETERS} weights in the language model"
            )
        table = tokens_df.toArrow().sort_by("token_id")
        if not table.num_rows:
            raise ValueError("the language model has no tokens")
        weights = (
            to_numpy(table[name])
            for name in ("decay", "input_weights", "output_weights", "bias")
        )
        return cls(
            tokens_df.sparkSession.sparkContext.broadcast(
                (table["token"].to_pylist(), *weights)
            ),
            sampling,
        )

    def __call__(self, prompts: Sequence[str], max_new_tokens: int) -> list[str]:
        """Generate a completion for each prompt, stopping at the end token or after `max_new_tokens`.

        Sampling is seeded per prompt, so a completion does not depend on the rest of the batch.
        """
        vocab, decay, input_weights, output_weights, bias = self.table.value
        states = self.states_after(list(map(self.tokeniser(), prompts)))
        completions = [[] for _ in prompts]
        uniforms = np.array(
            [self._random(prompt).random(max_new_tokens) for prompt in prompts]
        )
        is_end = np.array(vocab, object) == END_TOKEN
        active = np.arange(len(prompts))
        for step in range(max_new_tokens):
            next_ids = self.sampling.draw(
                states[active] @ output_weights.T + bias, uniforms[active, step]
            )
            active = active[~is_end[next_ids]]
            next_ids = next_ids[~is_end[next_ids]]
            if not len(active):
                break
            states[active] = states[active] * decay[next_ids] + input_weights[next_ids]
            for row, token_id in zip(active, next_ids):
                completions[row].append(vocab[token_id])
        return ["".join(completion) for completion in completions]

    def tokeniser(self) -> Callable[[str], list[int]]:
        """Return a greedy, left-to-right longest-match tokeniser that skips out-of-vocabulary text."""
        token_to_id = {token: i for i, token in enumerate(self.table.value[0])}
        pattern = self._pattern()
        return lambda text: list(map(token_to_id.get, pattern.findall(text)))

    def reader(self) -> Callable[[Sequence[str]], np.ndarray]:
        """Return a function that encodes texts as final hidden states, caching the state of their common prefix."""
        vocab, decay, *_ = self.table.value
        tokenise = self.tokeniser()
        pattern = self._pattern()
        max_token_len = max(map(len, vocab))

        @lru_cache(1)
        def encode_prefix(prefix: str) -> tuple[int, np.ndarray]:
            # A match near the end of the common prefix may be part of a longer token in some of the texts.
            ends = (
                match.end()
                for match in pattern.finditer(prefix)
                if match.start() + max_token_len <= len(prefix)
            )
            offset = max(ends, default=0)
            return (
                offset,
                self._advanced(np.zeros(decay.shape[1]), [tokenise(prefix[:offset])])[
                    0
                ],
            )

        def encode(texts: Sequence[str]) -> np.ndarray:
            offset, state = encode_prefix(os.path.commonprefix(texts))
            return self._advanced(state, [tokenise(text[offset:]) for text in texts])

        return encode

    def states_after(self, sequences: Sequence[list[int]]) -> np.ndarray:
        """Return the final hidden state for each token sequence."""
        _, decay, inputs, *_ = self.table.value
        states = np.zeros((len(sequences), decay.shape[1]))
        for state, ids in zip(states, sequences):
            if rev_ids := ids[::-1]:
                state += inputs[rev_ids[0]] + (
                    decay[rev_ids[:-1]].cumprod(axis=0) * inputs[rev_ids[1:]]
                ).sum(0)
        return states

    def _advanced(
        self, initial_state: np.ndarray, sequences: Sequence[list[int]]
    ) -> np.ndarray:
        """Return each sequence's final state starting from `initial_state`, vectorising each step over the batch."""
        _, decay, input_weights, *_ = self.table.value
        ids = np.fromiter(chain.from_iterable(sequences), int)
        lengths = np.array(list(map(len, sequences)), int)
        order = (-lengths).argsort()
        states = np.tile(initial_state, (len(lengths), 1))
        offsets = (lengths.cumsum() - lengths)[order]
        for step, num_active in enumerate(
            np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)))
        ):
            step_ids = ids[offsets[:num_active] + step]
            states[:num_active] *= decay[step_ids]
            states[:num_active] += input_weights[step_ids]
        return states[order.argsort()]

    def _pattern(self) -> re.Pattern:
        tokens = sorted(self.table.value[0], key=lambda token: (token[0], -len(token)))
        by_initial = groupby(tokens, lambda token: token[0])
        branches = (
            f"{re.escape(char)}(?:{'|'.join(re.escape(t[1:]) for t in group)})"
            for char, group in by_initial
        )
        return re.compile("|".join(branches))

    def _random(self, prompt: str) -> np.random.Generator:
        return np.random.default_rng(
            [
                self.sampling.seed,
                int.from_bytes(hashlib.sha256(prompt.encode()).digest()),
            ]
        )
