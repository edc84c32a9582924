"""Tests that models are loaded on the executors and cached per worker."""

import os
import uuid
from pathlib import Path

import numpy as np
import onnxruntime
import pytest
from onnxruntime.datasets import get_example

from tallyforge.operators.batches import to_numpy
from tallyforge.operators.inference import (
    MODELS_PER_WORKER,
    apply_model,
    cache_per_worker,
)
from tallyforge.runtime import create_local_df
from tests.support import assert_rows


def test_model_loads_once_per_worker_across_tasks_and_jobs(spark):
    def load_model():
        load_info = [os.getpid(), uuid.uuid4().hex]
        return lambda ids: [[value] * len(ids) for value in load_info]

    def run_job(name: str) -> set[tuple[int, str]]:
        df = spark.range(600, numPartitions=60)
        return set(
            apply_model(
                df, load_model, ["id"], "worker bigint, load string", keep=[], name=name
            ).collect()
        )

    loads = run_job("first") | run_job("first")
    assert len({worker for worker, _ in loads}) == len(loads) < 60
    assert not loads & run_job("second")


def test_worker_cache_evicts_least_recently_used_model():
    loads = []
    models = [
        cache_per_worker(lambda n=n: loads.append(n) or n)
        for n in range(MODELS_PER_WORKER + 1)
    ]
    access_order = [*range(MODELS_PER_WORKER), 0, MODELS_PER_WORKER, 0, 1]
    assert [models[n]() for n in access_order] == access_order
    assert loads == [*range(MODELS_PER_WORKER + 1), 1]


def test_failed_load_is_retried_on_next_call():
    divisors = iter([0, 2])
    model = cache_per_worker(lambda: 1 / next(divisors))
    with pytest.raises(ZeroDivisionError):
        model()
    assert model() == model() == 0.5


def test_onnx_model_runs_on_executors(spark):
    x = np.random.default_rng(0).normal(size=(3, 4, 5)).astype(np.float32)
    input_df = create_local_df(
        spark, enumerate(x.tolist()), "id int, x array<array<float>>"
    )
    model_bytes = Path(get_example("sigmoid.onnx")).read_bytes()

    def load_model():
        session = onnxruntime.InferenceSession(model_bytes)
        return lambda batch: session.run(None, {"x": to_numpy(batch)})

    scored_df = apply_model(
        input_df, load_model, ["x"], "y array<array<float>>", keep=["id"]
    )
    assert_rows(scored_df, enumerate(1 / (1 + np.exp(-x))), tolerance=1e-6)
