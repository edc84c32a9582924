"""Language identification with a byte-level convolutional neural network (based on Kim, 2014).

Filters of several widths are applied to a window of one-hot encoded bytes, followed by max pooling and a softmax
layer. The network is trained with NumPy on a bounded sample that Spark stratifies equally across languages. For
inference, tasks split each full text into windows and score them in batches, with no shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from tallyforge.functions.literals import quote
from tallyforge.llm.arrays import (
    flatten_binary_array,
    lengths_to_offsets,
    concat_ranges,
)
from tallyforge.llm.rows import unnest_columns, nest_columns, map_column, utf8
from tallyforge.operators.relational import top_per_group
from tallyforge.runtime import collect_at_most, create_local_df, sql

UNDETERMINED = "und"
MAX_LANGUAGES = 1_000

# Padding symbol for windows that extend past the end of a text. Values 0-255 are taken by real bytes.
PAD = 256

# Batch size, kept small enough for the activations to fit in the CPU cache.
WINDOWS_PER_STEP = 64


@dataclass(frozen=True)
class TrainingConfig:
    """Model and training hyperparameters. `sample_windows` caps the total sample size across all languages."""

    widths: tuple[int, ...] = (2, 3, 5)
    filters_per_width: int = 16
    window_bytes: int = 128
    sample_windows: int = 16_000
    steps: int = 800
    learning_rate: float = 0.02
    seed: int = 0


@dataclass
class ByteNetwork:
    """A byte-level CNN language classifier.

    `filters` holds one (offset, symbol, filter) array per width. `dense` has one row per filter, then a bias row.
    """

    languages: list[str]
    window_bytes: int
    filters: list[np.ndarray]
    dense: np.ndarray

    def responses(self, windows: np.ndarray) -> list[np.ndarray]:
        """Return one (position, window, filter) feature map per filter width.

        The input is one-hot, so each convolution reduces to a sum of weight lookups.
        """
        symbols = self._by_position(windows)
        n = windows.shape[1]
        feature_maps = [
            weights[0].take(symbols[:n], axis=0) for weights in self.filters
        ]
        for feature_map, weights in zip(feature_maps, self.filters):
            for offset in range(1, len(weights)):
                feature_map += weights[offset].take(
                    symbols[offset : offset + n], axis=0
                )
        return feature_maps

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the probability of each language for each window."""
        return _softmax(_max_pool(self.responses(windows)) @ self.dense)

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradients of the mean cross-entropy loss for each array in `filters`, then for `dense`."""
        feature_maps = self.responses(windows)
        symbols = self._by_position(windows)
        features = _max_pool(feature_maps)
        logit_grads = _softmax(features @ self.dense)
        logit_grads[np.arange(len(labels)), labels] -= 1
        logit_grads /= len(labels)
        pooled_grads = np.hsplit(
            (logit_grads @ self.dense.T * (features > 0))[:, :-1], len(self.filters)
        )
        filter_grads = [np.zeros_like(weights) for weights in self.filters]
        for filter_grad, feature_map, pooled_grad in zip(
            filter_grads, feature_maps, pooled_grads
        ):
            max_positions = feature_map.argmax(axis=0)
            window_idx, filter_idx = np.indices(max_positions.shape)
            for offset, offset_grad in enumerate(filter_grad):
                np.add.at(
                    offset_grad,
                    (symbols[max_positions + offset, window_idx], filter_idx),
                    pooled_grad,
                )
        return [*filter_grads, features.T @ logit_grads]

    def score_texts(self, texts: pa.Array) -> np.ndarray:
        """Return each text's mean window probabilities, weighted by unpadded length. Texts must be non-empty."""
        windows, window_offsets = split_into_windows(texts, self.window_bytes)
        batch_starts = range(0, len(windows), WINDOWS_PER_STEP)
        scores = np.concatenate(
            [
                self.probabilities(windows[start : start + WINDOWS_PER_STEP])
                for start in batch_starts
            ]
        )
        totals = np.add.reduceat(
            scores * (windows != PAD).sum(axis=1, keepdims=True), window_offsets[:-1]
        )
        return totals / totals.sum(axis=1, keepdims=True)

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the network to a single-row DataFrame for storage."""
        row = (
            self.languages,
            self.window_bytes,
            [weights.tolist() for weights in self.filters],
            self.dense.tolist(),
        )
        schema = """languages array<string>, window_bytes int, filters array<array<array<array<float>>>>,
            dense array<array<float>>"""
        return create_local_df(spark, [row], schema)

    @classmethod
    def from_table(cls, df: DataFrame) -> Self:
        """Deserialize a network from the output of `to_table`."""
        row = df.first()
        filters = [np.array(weights, np.float32) for weights in row.filters]
        return cls(
            row.languages, row.window_bytes, filters, np.array(row.dense, np.float32)
        )

    def _by_position(self, windows: np.ndarray) -> np.ndarray:
        symbols = np.full(
            (windows.shape[1] + max(map(len, self.filters)) - 1, len(windows)), PAD
        )
        symbols[: windows.shape[1]] = windows.T
        return symbols


def train(
    df: DataFrame,
    text_col: str = "text",
    label_col: str = "lang",
    training: TrainingConfig = TrainingConfig(),
) -> ByteNetwork:
    """Train a network with Adam on a bounded, language-balanced sample of texts, using one window per text.

    Rows with a null label or no letters are skipped, and duplicate texts count once. Sampling uses a hash of the
    text, so it is independent of partitioning. Empty input produces a network with no languages.
    """
    sample = _sample_windows(df, text_col, label_col, training)
    languages, labels = np.unique(
        np.array(sample["label"].to_pylist(), object), return_inverse=True
    )
    rng = np.random.default_rng(training.seed)
    shapes = [(width, PAD + 1, training.filters_per_width) for width in training.widths]
    shapes.append(
        (len(training.widths) * training.filters_per_width + 1, len(languages))
    )
    parameters = [rng.normal(0, 0.05, shape).astype(np.float32) for shape in shapes]
    network = ByteNetwork(
        languages.tolist(), training.window_bytes, parameters[:-1], parameters[-1]
    )
    if len(languages) < 2:
        return network

    windows, _ = split_into_windows(
        sample["bytes"].combine_chunks(), training.window_bytes
    )
    moments = [np.zeros((2, *shape), np.float32) for shape in shapes]
    for step in range(1, training.steps + 1):
        batch_idx = rng.integers(len(windows), size=WINDOWS_PER_STEP)
        # Truncate about half of the windows to mimic short texts and the final window of a text.
        cutoffs = rng.integers(2, 2 * training.window_bytes, size=(WINDOWS_PER_STEP, 1))
        batch = np.where(
            np.arange(training.window_bytes) < cutoffs, windows[batch_idx], PAD
        )
        learning_rate = training.learning_rate * (1 - step / (training.steps + 1))
        for weights, (mean, mean_sq), grad in zip(
            parameters, moments, network.gradients(batch, labels[batch_idx])
        ):
            mean += 0.1 * (grad - mean)
            mean_sq += 0.001 * (grad * grad - mean_sq)
            weights -= (
                learning_rate
                * mean
                / (1 - 0.9**step)
                / (np.sqrt(mean_sq / (1 - 0.999**step)) + 1e-6)
            )
    return network


def identify_language(
    df: DataFrame,
    network: ByteNetwork,
    text_col: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add the most likely language as `lang_pred` and its probability as `score`, based only on `text_col`.

    Texts that are null or have no letters get `und` and a score of 0, as do all texts if the network has no
    languages. Ties are broken alphabetically. Empty input produces empty output.
    """

    def predict(batch: pa.RecordBatch) -> list:
        predictions = np.full(batch.num_rows, UNDETERMINED, object)
        scores = np.zeros(batch.num_rows)
        valid_idx = np.flatnonzero(
            pc.match_substring_regex(batch["data"].view(pa.string()), r"\pL")
        )
        if network.languages and len(valid_idx):
            probabilities = network.score_texts(batch["data"].take(valid_idx))
            predictions[valid_idx] = np.array(network.languages, object)[
                probabilities.argmax(axis=1)
            ]
            scores[valid_idx] = probabilities.max(axis=1)
        return [predictions.tolist(), scores]

    scored_df = map_column(
        nest_columns(df, keep, data=utf8(text_col)),
        "data",
        predict,
        "lang_pred string, score double",
        1 << 20,
    )
    return unnest_columns(scored_df, "lang_pred", "score")


def split_into_windows(
    texts: pa.Array, window_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into padded byte windows.

    Return the windows and their offsets: the index of each text's first window, followed by the total window count.
    """
    data, offsets = flatten_binary_array(texts)
    lengths = np.diff(offsets)
    window_offsets = lengths_to_offsets(-(-lengths // window_bytes))
    is_byte = np.ones(window_offsets[-1] * window_bytes, bool)
    is_byte[
        concat_ranges(
            window_offsets[:-1] * window_bytes + lengths, -lengths % window_bytes
        )
    ] = False
    windows = np.full(len(is_byte), PAD, np.uint16)
    windows[is_byte] = data
    return windows.reshape(-1, window_bytes), window_offsets


def _max_pool(feature_maps: list[np.ndarray]) -> np.ndarray:
    """Apply ReLU and global max pooling to each window, then append a column of ones for the bias."""
    pooled = [feature_map.max(axis=0, initial=0) for feature_map in feature_maps]
    return np.hstack([*pooled, np.ones_like(pooled[0][:, :1])])


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _sample_windows(
    df: DataFrame, text_col: str, label_col: str, training: TrainingConfig
) -> pa.Table:
    labelled_df = df.selectExpr(
        f"string({quote(label_col)}) AS label", f"string({quote(text_col)}) AS text"
    )
    labelled_df = labelled_df.where(r"label IS NOT NULL AND text RLIKE '\\p{L}'")
    counts = sql(
        "SELECT label, approx_count_distinct(text) FROM labelled GROUP BY label",
        labelled=labelled_df,
    )
    counts = collect_at_most(
        counts, min(MAX_LANGUAGES, training.sample_windows), "languages"
    )
    quota = training.sample_windows // max(len(counts), 1)
    window_bytes = training.window_bytes
    start_expr = (
        f"1 + int(pmod(lot, greatest(octet_length(text) - {window_bytes}, 0) + 1))"
    )
    # Pre-filter to about twice the per-language quota, so the shuffle stays close to the sample size.
    candidates_df = sql(
        f"""
        SELECT /*+ BROADCAST(counts) */ DISTINCT label, xxhash64({training.seed}, text) AS lot,
               substring(binary(text), {start_expr}, {window_bytes}) AS bytes
        FROM labelled JOIN counts USING (label)
        WHERE xxhash64({training.seed}, text) / pow(2, 64) + 0.5 <= 2 * {quota} / n_texts
        """,
        labelled=labelled_df,
        counts=create_local_df(df.sparkSession, counts, "label string, n_texts bigint"),
    )
    sample = top_per_group(candidates_df, ["label"], "lot", quota).toArrow()
    return sample.sort_by([("label", "ascending"), ("place", "ascending")])
