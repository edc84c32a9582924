"""Batch inference for models that are expensive to initialize, loaded once per Python worker."""

import sys
import uuid
from collections.abc import Callable, Sequence
from types import ModuleType

import pyarrow as pa
from pyspark.sql import DataFrame

from tallyforge.operators.batches import with_batch_columns

# Maximum number of cached models per worker. The least recently used model is evicted first.
MODELS_PER_WORKER = 3

ModelLoader = Callable[[], Callable[..., Sequence]]


def cache_per_worker[Model](
    loader: Callable[[], Model], name: str | None = None
) -> Callable[[], Model]:
    """Wrap `loader` for use in tasks, caching its result in each worker process.

    The cached model is shared by all later tasks and jobs that use this wrapper or another with the same `name`.
    The name must therefore change whenever the model does (e.g. a hash of its weights). A failed load is retried on
    the next call.
    """
    cache_key = name or uuid.uuid4().hex
    capacity = MODELS_PER_WORKER

    def get_model() -> Model:
        # Each task gets its own copy of this package, so the cache is stored in sys.modules to persist across tasks.
        cache = vars(
            sys.modules.setdefault("_tallyforge_worker", ModuleType("worker"))
        ).setdefault("models", {})
        if cache_key not in cache and len(cache) >= capacity:
            del cache[next(iter(cache))]
        cache[cache_key] = cache.pop(cache_key) if cache_key in cache else loader()
        return cache[cache_key]

    return get_model


def apply_model(
    df: DataFrame,
    loader: ModelLoader,
    inputs: Sequence[str],
    outputs: str,
    keep: Sequence[str] | None = None,
    batch_rows: int = 256,
    name: str | None = None,
) -> DataFrame:
    """Run `with_batch_columns` with a model that is expensive to initialize or cannot be pickled.

    `loader` returns the batch prediction function. It runs on the executors, once per worker that receives rows
    (see `cache_per_worker`).
    """
    get_model = cache_per_worker(loader, name)

    def predict_batch(*columns: pa.Array) -> Sequence:
        return get_model()(*columns)

    return with_batch_columns(df, predict_batch, inputs, outputs, keep, batch_rows)
