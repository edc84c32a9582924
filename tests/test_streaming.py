"""Streaming recovery tests: each query reads randomly ordered rows, fails once after writing a batch, and restarts."""

from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from tallyforge.plans.molecules_sql import DOCKING_SCORES_SQL
from tallyforge.streaming import docking, requests
from tallyforge.streaming.inbox import Inbox
from tests.by_hand.requests import expected_model_features, expected_validation_results
from tests.support import assert_matches_sql, assert_rows, read_output_rows


@dataclass(frozen=True)
class CrashingFileStreamSource(Inbox):
    """Simulates the worst-case failure: the second micro-batch is written but not committed to the checkpoint."""

    def start(self, stream_df, process_batch, checkpoint_dir):
        def process_with_failure(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            if batch_id == 1:
                raise InterruptedError("crash made up for the test")

        return super().start(stream_df, process_with_failure, checkpoint_dir)


def replay(table, input_dir, start_query, redeliver: bool) -> None:
    input_dir.mkdir()
    splits = np.array_split(np.random.default_rng(0).permutation(table.num_rows), 3)
    for file_index, row_indices in enumerate(splits[:2]):
        pq.write_table(table.take(row_indices), input_dir / f"{file_index}.parquet")
    with pytest.raises(StreamingQueryException, match="made up for the test"):
        start_query(
            CrashingFileStreamSource(str(input_dir), files_per_batch=1)
        ).awaitTermination()
    pq.write_table(
        table.take(np.r_[splits[2], splits[0]] if redeliver else splits[2]),
        input_dir / "2.parquet",
    )
    start_query(Inbox(str(input_dir), files_per_batch=1)).awaitTermination()


def assert_quarantined(rows: list[dict], tables) -> None:
    """Assert that all invalid records are quarantined, grouped by request with the raw request body."""
    bodies = {row["request_id"]: row["body"] for row in tables.rows("score_requests")}
    failures = defaultdict(list)
    for request_id, record_no, _, errors in expected_validation_results(tables):
        failures[request_id] += [(record_no, errors)] * bool(errors)
    expected = [
        (request_id, sorted(records), bodies[request_id])
        for request_id, records in failures.items()
        if records
    ]
    assert_rows(
        [(row["request_id"], row["failures"], row["body"]) for row in rows], expected
    )


def test_validation_stream(spark, tables, tmp_path):
    output_dir = str(tmp_path / "out")
    table = tables.arrow("score_requests")
    replay(
        table,
        tmp_path / "in",
        lambda source: requests.start_validation(spark, source, output_dir),
        redeliver=True,
    )
    assert_rows(
        requests.read_validation_results(spark, output_dir),
        expected_validation_results(tables),
    )
    assert_quarantined(read_output_rows(tmp_path / "out", "failed_records"), tables)


def test_docking_stream(spark, tables, tmp_path):
    output_dir = str(tmp_path / "out")
    table = tables.arrow("docking_lines")
    replay(
        table,
        tmp_path / "in",
        lambda source: docking.start_score_keeping(spark, source, output_dir),
        redeliver=False,
    )
    scores_df = docking.read_scores(spark, output_dir)
    assert_matches_sql(scores_df, tables, DOCKING_SCORES_SQL)
    parsed_line_count = scores_df.selectExpr("sum(n_lines)").first()[0]
    assert (
        parsed_line_count + len(read_output_rows(tmp_path / "out", "unreadable_lines"))
        == table.num_rows
    )
