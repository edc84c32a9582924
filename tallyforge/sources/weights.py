"""Load pretrained model weights from a table with one row per filter, unit or vocabulary entry."""

from typing import NamedTuple

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tallyforge.functions.literals import is_in
from tallyforge.operators.batches import to_numpy
from tallyforge.runtime import SizeLimitExceededError

# Weights are sent to every executor, so cap the number of parameters per model (512 MB).
MAX_PARAMETERS = 1 << 26


class Tensor(NamedTuple):
    """A weight matrix and, for vocabulary tensors, the token for each row."""

    values: np.ndarray
    tokens: list[str]


def load_tensors(weights_df: DataFrame, *tensor_names: str) -> dict[str, Tensor]:
    """Collect the named tensors from a (tensor, row_no, token, weights) table, enforcing `MAX_PARAMETERS`."""
    selected_df = weights_df.where(is_in("tensor", tensor_names))
    if (selected_df.selectExpr("sum(size(weights))").first()[0] or 0) > MAX_PARAMETERS:
        raise SizeLimitExceededError(
            f"more than {MAX_PARAMETERS} weights in {tensor_names}"
        )
    table = selected_df.toArrow().sort_by("row_no")
    tensors = {}
    for name in tensor_names:
        rows = table.filter(pc.field("tensor") == name)
        if not rows.num_rows:
            raise ValueError(f"the weights lack the tensor {name}")
        tensors[name] = Tensor(to_numpy(rows["weights"]), rows["token"].to_pylist())
    return tensors
