"""Inference with a pretrained bidirectional LSTM over fixed-length windows."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyforge.models.stages import sigmoid
from tallyforge.operators.batches import to_numpy, with_batch_columns
from tallyforge.sources.weights import load_tensors


class BidirectionalLstm:
    """A bidirectional LSTM encoder with one weight matrix per direction.

    Row order: input gate, forget gate, cell candidate, output gate. Column order: input weights, hidden weights, bias.
    """

    def __init__(self, weights: DataFrame):
        layers = [
            tensor.values
            for tensor in load_tensors(
                weights, "lstm_forward", "lstm_backward"
            ).values()
        ]
        self.width = sum(len(layer) // 4 for layer in layers)
        self._layers = weights.sparkSession.sparkContext.broadcast(layers)

    def transform(
        self, df: DataFrame, signal_col: str, keep: Sequence[str]
    ) -> DataFrame:
        """Add the `encoding` of a (timesteps, channels) array: the final forward and backward states, concatenated."""
        broadcast_layers = self._layers

        def encode(windows: pa.Array) -> list[np.ndarray]:
            timesteps, (forward, backward) = (
                to_numpy(windows).swapaxes(0, 1),
                broadcast_layers.value,
            )
            return [
                np.hstack(
                    [
                        _final_state(forward, timesteps),
                        _final_state(backward, timesteps[::-1]),
                    ]
                )
            ]

        return with_batch_columns(
            df, encode, [signal_col], "encoding array<double>", keep, batch_rows=128
        )


def _final_state(layer: np.ndarray, timesteps: np.ndarray) -> np.ndarray:
    hidden = cell = np.zeros((len(layer) // 4, timesteps.shape[1]))
    for x in timesteps:
        input_gate, forget_gate, candidate, output_gate = np.split(
            layer @ np.vstack([x.T, hidden, np.ones(len(x))]), 4
        )
        cell = sigmoid(forget_gate) * cell + sigmoid(input_gate) * np.tanh(candidate)
        hidden = sigmoid(output_gate) * np.tanh(cell)
    return hidden.T
