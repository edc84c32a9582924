"""Shared fixtures for the local Spark session and the jobs' input tables."""

import os

import pytest

from tallyforge.models.families import FAMILIES, gradient_boosting
from tallyforge.session import build_session
from tests.awkward_tables import write_edge_case_tables
from tests.support import Tables, configured, samples


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.buffer.pageSize": "1m",
        "spark.python.unix.domain.socket.enabled": "true",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    # Thousands of short jobs run faster without the JVM's optimising compiler.
    os.environ.setdefault(
        "SPARK_SUBMIT_OPTS", "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m"
    )
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample() -> Tables:
    """Return sample tables large enough to evaluate model accuracy."""
    return samples("sf0.01")


@pytest.fixture(scope="session")
def tiny() -> Tables:
    """Return the smallest sample tables."""
    return samples("sf0.001")


@pytest.fixture(scope="session")
def awkward(tiny, tmp_path_factory) -> Tables:
    """Return the smallest tables with nulls, non-finite values, skewed keys and edge-case rows injected."""
    return write_edge_case_tables(tiny, tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session", params=["sample", "awkward"])
def tables(request) -> Tables:
    """Parametrize a test over the sample and edge-case datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def cluster_like(spark, monkeypatch):
    """Disable partition coalescing and size-based broadcasts so that small inputs use the same plans as large ones."""
    monkeypatch.setattr("tallyforge.operators.relational.MAX_BROADCAST_BYTES", -1)
    conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with configured(spark, conf):
        yield


@pytest.fixture(scope="module")
def short_trials():
    """Divide the sampled tree count by 20 in gradient boosting search trials, saving about a thousand scans."""

    def build_with_fewer_trees(**params):
        return gradient_boosting(
            **params | {name: params[name] // 20 for name in params.keys() & {"trees"}}
        )

    with pytest.MonkeyPatch.context() as patch:
        patch.setitem(FAMILIES, "gradient_boosting", build_with_fewer_trees)
        yield
