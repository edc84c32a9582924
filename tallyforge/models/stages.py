"""Fitted models as `pyspark.ml` stages that can be saved, loaded and chained."""

import dataclasses
from collections.abc import Sequence
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyforge.operators.batches import to_numpy, with_batch_columns
from tallyforge.operators.encoding import FittedStage

# Inputs are clipped to this magnitude so that an outlier produces an extreme output rather than NaN.
MAX_FEATURE_VALUE = 1e100
PREDICTION_BATCH_ROWS = 1536

_MODEL_TYPES: dict[str, type] = {}


class Predictor(Protocol):
    """A fitted model. For a binary classifier, `predict` returns the probability of label 1."""

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Return predictions for a feature matrix with one row per example."""


def storable(model_type: type) -> type:
    """Register a dataclass of arrays, numbers and other storable classes so that `from_state` can deserialize it."""
    _MODEL_TYPES[model_type.__name__] = model_type
    return model_type


def to_state(value: object) -> object:
    """Serialize a model to JSON-compatible data."""
    if dataclasses.is_dataclass(value):
        fields = {
            field.name: to_state(getattr(value, field.name))
            for field in dataclasses.fields(value)
        }
        return {"type": type(value).__name__, "fields": fields}
    if isinstance(value, np.ndarray):
        return {"dtype": value.dtype.name, "values": value.tolist()}
    if isinstance(value, (list, tuple)):
        return [to_state(item) for item in value]
    return value.item() if isinstance(value, np.generic) else value


def from_state(state: object) -> object:
    """Deserialize the output of `to_state`. Only registered classes are instantiated, and nothing is unpickled."""
    if isinstance(state, list):
        return [from_state(item) for item in state]
    if not isinstance(state, dict):
        return state
    if "dtype" in state:
        return np.array(state["values"], state["dtype"])
    return _MODEL_TYPES[state["type"]](
        **{name: from_state(value) for name, value in state["fields"].items()}
    )


def sigmoid(z: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * z)


class ModelStage(FittedStage):
    """Adds a model's predictions for an array column. Supports both batch and streaming DataFrames."""

    @classmethod
    def of(
        cls, model: Predictor, output_schema: str, features_col: str = "features"
    ) -> "ModelStage":
        """Wrap a model. `output_schema` is the new column's name and type, such as 'probability double'."""
        return cls(
            {
                "model": to_state(model),
                "features": features_col,
                "output": output_schema,
            }
        )

    @property
    def model(self) -> Predictor:
        """The wrapped model."""
        return from_state(self.learned["model"])

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return with_predictions(
            dataset, self.model, self.learned["output"], self.learned["features"]
        )


def with_predictions(
    df: DataFrame,
    model: Predictor,
    schema: str,
    features_col: str = "features",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Return the `keep` columns (all by default) plus a prediction column with the name and type in `schema`."""

    def predict(batch: pa.Array) -> list[np.ndarray]:
        x = to_numpy(batch).clip(-MAX_FEATURE_VALUE, MAX_FEATURE_VALUE)
        # BLAS summation order depends on the shape. Pad to a fixed shape so equal rows get bit-identical results.
        return [
            model.predict(np.pad(x, ((0, PREDICTION_BATCH_ROWS - len(x)), (0, 0))))[
                : len(x)
            ]
        ]

    inputs = [f"cast({features_col} AS array<double>)"]
    return with_batch_columns(
        df, predict, inputs, schema, keep, batch_rows=PREDICTION_BATCH_ROWS
    )


@storable
@dataclasses.dataclass(frozen=True)
class Panel:
    """Models evaluated on the same input, such as a voting ensemble or one-vs-rest classifiers."""

    names: list
    members: list[Predictor]

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Return one column of predictions per member."""
        return np.column_stack([member.predict(x) for member in self.members])
