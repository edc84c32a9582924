"""Fixtures for the corpus operator tests."""

import pytest

from tests.llm.corpus import add_edge_case_documents


@pytest.fixture(scope="session")
def documents(tiny) -> list[dict]:
    """Return the smallest document sample with edge-case rows added."""
    return add_edge_case_documents(tiny.rows("documents"))


@pytest.fixture
def steps(spark, monkeypatch):
    """Return a function that renders the physical plans of a result and every DataFrame checkpointed in the test."""
    checkpointed, df_class = [], type(spark.range(0))
    original_checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df: checkpointed.append(df) or original_checkpoint(df),
    )
    return lambda result: "\n".join(
        df._jdf.queryExecution().executedPlan().toString()
        for df in (*checkpointed, result)
    )
