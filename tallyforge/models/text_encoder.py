"""A text encoder that mean-pools pretrained word vectors, with a low-rank adapter tuned for pair similarity."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame

from tallyforge.functions.text import words
from tallyforge.models.blocks import Block
from tallyforge.models.networks import Adam, PlateauDetector
from tallyforge.models.stages import storable
from tallyforge.models.training import TrainingSet
from tallyforge.operators.batches import to_numpy, with_batch_columns
from tallyforge.operators.graphs import normalize_rows
from tallyforge.sources.weights import load_tensors

# The encoder's maximum sequence length in words. Longer texts are truncated.
MAX_INPUT_WORDS = 128
EPSILON = 1e-12


def encoder_input(text_col: str) -> str:
    """Build a SQL expression that tokenizes and truncates text for the encoder. Null text yields an empty array."""
    return f"slice(coalesce({words(text_col)}, array()), 1, {MAX_INPUT_WORDS})"


@dataclass(frozen=True)
class WordVectors:
    """A broadcast vocabulary with a `width`-dimensional embedding per word."""

    table: Broadcast
    width: int

    @classmethod
    def load(cls, weights: DataFrame) -> "WordVectors":
        """Load the 'word_vectors' tensor from a weights table and broadcast it."""
        vectors, tokens = load_tensors(weights, "word_vectors")["word_vectors"]
        return cls(
            weights.sparkSession.sparkContext.broadcast((pa.array(tokens), vectors)),
            vectors.shape[1],
        )

    def encode(self, texts: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the count and mean embedding of each text's in-vocabulary tokens (a zero vector if there are none)."""
        tokens, vectors = self.table.value
        matches = pc.index_in(texts.flatten(), tokens)
        text_indices = np.arange(len(texts)).repeat(to_numpy(texts.value_lengths()))[
            to_numpy(matches.is_valid())
        ]
        token_ids = to_numpy(matches.drop_null())
        n_known = np.bincount(text_indices, minlength=len(texts))
        means = np.zeros((len(texts), self.width))
        for i, text_token_ids in enumerate(np.split(token_ids, n_known.cumsum())[:-1]):
            means[i] = vectors[text_token_ids].sum(axis=0)
        means /= np.maximum(n_known, 1)[:, None]
        return n_known, np.where(np.abs(means) > EPSILON, means, 0.0)

    def with_vectors(self, df: DataFrame, text_col: str) -> DataFrame:
        """Add each text's in-vocabulary token count as `n_known` and its embedding as `vector`."""
        output_schema = "n_known int, vector array<double>"
        return with_batch_columns(
            df, self.encode, [encoder_input(text_col)], output_schema, batch_rows=1024
        )

    def with_similarity(
        self, df: DataFrame, left_col: str, right_col: str, keep: Sequence[str]
    ) -> DataFrame:
        """Add the cosine `similarity` of two text columns. Their embeddings stay local to the task."""

        def compute_similarity(*text_arrays: pa.ListArray) -> list[np.ndarray]:
            return [
                cosine_similarities(*(self.encode(texts)[1] for texts in text_arrays))
            ]

        inputs = [encoder_input(left_col), encoder_input(right_col)]
        return with_batch_columns(
            df, compute_similarity, inputs, "similarity double", keep, batch_rows=1024
        )

    def with_pair_features(
        self, df: DataFrame, left_col: str, right_col: str, keep: Sequence[str]
    ) -> DataFrame:
        """Add two texts' concatenated embeddings as `features` and their cosine similarity as `base_similarity`."""

        def encode_pairs(*text_arrays: pa.ListArray) -> list[np.ndarray]:
            embeddings = [self.encode(texts)[1] for texts in text_arrays]
            return [np.hstack(embeddings), cosine_similarities(*embeddings)]

        inputs = [encoder_input(left_col), encoder_input(right_col)]
        output_schema = "features array<double>, base_similarity double"
        return with_batch_columns(
            df, encode_pairs, inputs, output_schema, keep, batch_rows=1024
        )


def cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the row-wise cosine similarity, or 0 where either row is a zero vector."""
    return np.vecdot(normalize_rows(left), normalize_rows(right)).clip(-1, 1)


class _Mapped(NamedTuple):
    """Adapted vectors m = v + low @ up, represented by low-rank projections so that m is never materialized."""

    plain: np.ndarray
    low: np.ndarray
    plain_back: np.ndarray
    back: np.ndarray

    def dot(self, other: "_Mapped") -> np.ndarray:
        correction = np.vecdot(self.plain_back, other.low) + np.vecdot(
            self.low, other.back
        )
        return np.vecdot(self.plain, other.plain) + correction

    def inverse_length(self) -> np.ndarray:
        squared_norm = self.dot(self)
        return np.where(squared_norm > 0, squared_norm, np.inf) ** -0.5


@storable
@dataclass(frozen=True)
class PairSimilarity:
    """Cosine similarity of two vectors after applying the same low-rank update to both: v + (v @ down) @ up.

    The pretrained word vectors stay frozen, as in low-rank adaptation (LoRA; Hu et al., 2021).
    """

    down: np.ndarray
    up: np.ndarray

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Return the similarity of the two embeddings concatenated in each row."""
        left, right = map(self._map, np.hsplit(x, 2))
        return (left.dot(right) * left.inverse_length() * right.inverse_length()).clip(
            -1, 1
        )

    def correct(self, vectors: np.ndarray) -> np.ndarray:
        """Apply the low-rank update, returning the adapted vectors that `predict` compares."""
        return vectors + vectors @ self.down @ self.up

    def gradient(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Return the gradient of the sum of squared errors with respect to `down.T` and `up`."""
        left, right = map(self._map, np.hsplit(x, 2))
        inv_norm_product = left.inverse_length() * right.inverse_length()
        cosine = left.dot(right) * inv_norm_product
        grad = 0.0
        dot_coef = (2 * (cosine - y) * inv_norm_product)[:, None]
        for side, other in ((left, right), (right, left)):
            norm_coef = (2 * (cosine - y) * cosine * side.inverse_length() ** 2)[
                :, None
            ]
            d_down = dot_coef * other.back - norm_coef * side.back
            d_up = dot_coef * other.low - norm_coef * side.low
            grad += np.stack(
                [
                    d_down.T @ side.plain,
                    d_up.T @ side.plain + d_up.T @ side.low @ self.up,
                ]
            )
        return grad

    def _map(self, vectors: np.ndarray) -> _Mapped:
        down_proj = vectors @ self.down
        up_proj = vectors @ self.up.T
        return _Mapped(
            vectors, down_proj, up_proj, up_proj + down_proj @ (self.up @ self.up.T)
        )


def tune_similarity(
    pairs: TrainingSet,
    epochs: int,
    rank: int = 16,
    rate: float = 0.02,
    tolerance: float = 5e-3,
) -> list[PairSimilarity]:
    """Minimize the mean squared error between cosine similarity and label, until convergence or for at most `epochs`.

    Returns the model after each epoch. Each epoch takes one scan.
    """

    def compute_loss_and_gradient(
        model: PairSimilarity, block: Block
    ) -> tuple[float, np.ndarray]:
        x, y = block["features"], block["label"]
        return ((model.predict(x) - y) ** 2).sum(), model.gradient(x, y)

    embedding_dim = pairs.width // 2
    plateau = PlateauDetector(tolerance)
    down = np.random.default_rng(pairs.seed).normal(
        0, embedding_dim**-0.5, (rank, embedding_dim)
    )
    optimizer = Adam(np.stack([down, np.zeros_like(down)]))
    history = [PairSimilarity(down.T, np.zeros_like(down))]
    with pairs.blocks() as blocks:
        while pairs.size and len(history) <= epochs and not plateau.is_reached:
            loss, gradient = blocks.reduce(
                partial(compute_loss_and_gradient, history[-1])
            )
            plateau.observe(loss / pairs.size)
            optimizer = optimizer.step(gradient / pairs.size, rate * plateau.pace)
            history.append(
                PairSimilarity(optimizer.parameters[0].T, optimizer.parameters[1])
            )
    return history[1:] or history
