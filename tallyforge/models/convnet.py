"""Inference on symbol sequences with a pretrained convolutional network."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyforge.functions.arrays import pad_right
from tallyforge.functions.literals import literal
from tallyforge.operators.batches import to_numpy, with_batch_columns
from tallyforge.sources.weights import load_tensors

INPUT_LENGTH = 240
KERNEL_WIDTH = 11
POOL_WIDTH = 5
BLOCKS = 2
# The receptive field of the last block extends this many input positions to either side.
RECEPTIVE_RADIUS = BLOCKS * (KERNEL_WIDTH // 2 + POOL_WIDTH // 2)
PEAK_TOLERANCE = 1e-9

TENSORS = ("symbols", "conv1", "norm1", "conv2", "norm2", "dense1", "norm3", "dense2")


def has_valid_length(text_expr: str) -> str:
    """Return a SQL predicate checking that the string is non-empty and fits the network's input length."""
    return f"length({text_expr}) BETWEEN 1 AND {INPUT_LENGTH}"


def channels(text_expr: str, symbols: Sequence[str]) -> str:
    """Return a SQL expression for each position's input channel, with -1 for unknown symbols and padding."""
    indices_expr = f"transform(split({text_expr}, ''), symbol -> int(array_position({literal(symbols)}, symbol)) - 1)"
    return pad_right(indices_expr, str(INPUT_LENGTH), -1)


def matrix_bytes(channels_expr: str, width: int) -> str:
    """Return a SQL expression for the one-hot input matrix as a row-major uint8 buffer, for tensor libraries."""
    row_expr = (
        f"rpad(if(channel < 0, X'', lpad(X'01', channel + 1, X'00')), {width}, X'00')"
    )
    return f"binary(array_join(transform({channels_expr}, channel -> string({row_expr})), ''))"


@dataclass(frozen=True)
class ConvNet:
    """Two blocks of convolution, ReLU, scaling and average pooling, then global max pooling and a dense head."""

    symbols: list[str]
    tensors: Mapping[str, np.ndarray]

    @classmethod
    def load(cls, weights_df: DataFrame) -> "ConvNet":
        """Load the network from a DataFrame of weights."""
        tensors = load_tensors(weights_df, *TENSORS)
        return cls(
            tensors["symbols"].tokens,
            {name: tensor.values for name, tensor in tensors.items()},
        )

    @property
    def filters(self) -> int:
        """The number of filters in the last block."""
        return len(self.tensors["conv2"])

    def transform(
        self, df: DataFrame, text_expr: str, keep: Sequence[str]
    ) -> DataFrame:
        """Add each filter's maximum activation (`peaks`), its first position (`pixels`), and `predicted_score`.

        Per-position activations are reduced inside the task, so they are never stored or shuffled.
        """
        broadcast_tensors = df.sparkSession.sparkContext.broadcast(dict(self.tensors))

        def score_batch(inputs: pa.Array) -> list[np.ndarray]:
            return _forward(broadcast_tensors.value, to_numpy(inputs))

        schema = "peaks array<double>, pixels array<int>, predicted_score double"
        return with_batch_columns(
            df,
            score_batch,
            [channels(text_expr, self.symbols)],
            schema,
            keep,
            batch_rows=512,
        )


def _forward(tensors: Mapping[str, np.ndarray], inputs: np.ndarray) -> list[np.ndarray]:
    conv1_weights, conv2_weights = (
        _conv_weights(tensors[name]) for name in ("conv1", "conv2")
    )
    # Compute the first convolution as one table lookup per kernel tap. Channel -1 indexes the appended zero row.
    lookup_tables = np.pad(tensors["symbols"], ((0, 1), (0, 0))) @ conv1_weights
    padding = KERNEL_WIDTH // 2
    peaks = []
    peak_positions = []
    for padded in np.pad(inputs, ((0, 0), (padding, padding)), constant_values=-1):
        conv_out = sum(
            table[padded[tap : tap + INPUT_LENGTH]]
            for tap, table in enumerate(lookup_tables)
        )
        hidden = np.pad(
            _finish_block(conv_out, tensors["conv1"], tensors["norm1"]),
            ((padding, padding), (0, 0)),
        )
        conv_out = sum(
            hidden[tap : tap + INPUT_LENGTH] @ weights
            for tap, weights in enumerate(conv2_weights)
        )
        activations = _finish_block(conv_out, tensors["conv2"], tensors["norm2"])
        peaks.append(activations.max(axis=0))
        peak_positions.append(
            (activations >= peaks[-1] - PEAK_TOLERANCE).argmax(axis=0)
        )
    dense1 = tensors["dense1"]
    dense2 = tensors["dense2"]
    dense_out = _rectify_and_scale(
        np.array(peaks) @ dense1[:, :-1].T, dense1, tensors["norm3"]
    )
    return [
        np.array(peaks),
        np.array(peak_positions),
        dense_out @ dense2[0, :-1] + dense2[0, -1],
    ]


def _conv_weights(layer: np.ndarray) -> np.ndarray:
    """Return a convolutional layer's weights with shape [tap, channel, filter]."""
    return np.ascontiguousarray(
        layer[:, :-1].reshape(len(layer), KERNEL_WIDTH, -1).transpose(1, 2, 0)
    )


def _rectify_and_scale(
    weighted_sums: np.ndarray, layer: np.ndarray, norm: np.ndarray
) -> np.ndarray:
    return np.maximum(weighted_sums + layer[:, -1], 0) * norm[:, 0] + norm[:, 1]


def _finish_block(
    conv_out: np.ndarray, layer: np.ndarray, norm: np.ndarray
) -> np.ndarray:
    activations = _rectify_and_scale(conv_out, layer, norm)
    pooled = activations.copy()
    counts = np.ones((INPUT_LENGTH, 1))
    for shift in range(1, POOL_WIDTH // 2 + 1):
        pooled[shift:] += activations[:-shift]
        pooled[:-shift] += activations[shift:]
        counts[shift:] += 1
        counts[:-shift] += 1
    return pooled / counts
