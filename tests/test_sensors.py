from collections import defaultdict

import numpy as np
import pytest

from tallyforge.plans import sensors, sensors_sql
from tests.support import (
    assert_matches_sql,
    assert_rows,
    collect_dicts,
    report,
    read_output_rows,
)

REFERENCE_SQL = {
    sensors.feature_table: sensors_sql.FEATURE_TABLE_SQL,
    sensors.window_tensors: sensors_sql.WINDOW_TENSORS_SQL,
    sensors.class_balance: sensors_sql.CLASS_BALANCE_SQL,
    sensors.confusion_report: sensors_sql.CONFUSION_REPORT_SQL,
}


@pytest.mark.parametrize("job", REFERENCE_SQL)
def test_job_matches_reference_sql(spark, tables, job):
    assert_matches_sql(job(spark, tables.dir), tables, REFERENCE_SQL[job])


def test_feature_table_reads_text_files_and_quarantines_malformed_lines(
    spark, awkward, tmp_path
):
    lines_by_file = defaultdict(dict)
    for row in awkward.rows("sensor_lines"):
        lines_by_file[row["study_id"], row["subset"], row["file_kind"]][
            row["line_no"]
        ] = (row["line_text"] or "")
    for (study, subset, kind), lines in lines_by_file.items():
        folder = tmp_path / "sensor_lines" / str(study) / subset
        folder.mkdir(parents=True, exist_ok=True)
        text = "".join(
            f"{lines.get(line_no, '')}\n" for line_no in range(1, max(lines) + 1)
        )
        (
            folder / (f"{kind}.txt" if subset == "meta" else f"{kind}_{subset}.txt")
        ).write_bytes(text.encode())
    features_df = sensors.feature_table(spark, str(tmp_path), str(tmp_path / "out"))
    assert_matches_sql(features_df, awkward, sensors_sql.FEATURE_TABLE_SQL)
    assert {
        row["id"] for row in read_output_rows(tmp_path / "out", "feature_dictionary")
    } <= set(range(1, 25))
    assert len(read_output_rows(tmp_path / "out", "feature_dictionary")) > 20
    n_feature_lines = sum(
        max(lines) for (*_, kind), lines in lines_by_file.items() if kind == "X"
    )
    assert (
        len(read_output_rows(tmp_path / "out", "unreadable_feature_lines"))
        == n_feature_lines - features_df.count()
    )


def test_window_encodings(spark, tables):
    windows = tables.query(sensors_sql.WINDOW_TENSORS_SQL).to_pylist()
    signals = np.array([window["signal"] for window in windows])
    hidden_states = []
    for name, timesteps in (
        ("lstm_forward", range(32)),
        ("lstm_backward", range(31, -1, -1)),
    ):
        weights = tables.tensor(name)[1]
        h = c = np.zeros((len(windows), 128))
        for step in timesteps:
            i, f, g, o = np.hsplit(
                signals[:, step] @ weights[:, :6].T
                + h @ weights[:, 6:-1].T
                + weights[:, -1],
                4,
            )
            c = c / (1 + np.exp(-f)) + np.tanh(g) / (1 + np.exp(-i))
            h = np.tanh(c) / (1 + np.exp(-o))
        hidden_states.append(h)
    expected = [
        (w["study_id"], w["subset"], w["line_no"], h)
        for w, h in zip(windows, np.hstack(hidden_states))
    ]
    assert_rows(sensors.window_encodings(spark, tables.dir), expected)


@pytest.mark.parametrize(
    "job", [sensors.kernel_classifier, sensors.sequence_classifier]
)
def test_classifier_is_accurate_on_held_out_windows(spark, sample, tmp_path, job):
    rows = collect_dicts(job(spark, sample.dir, str(tmp_path)))
    (scores,) = report(tmp_path, f"{job.__name__}_scores")
    assert scores["accuracy"] == pytest.approx(
        np.mean([row["activity_id"] == row["predicted_id"] for row in rows])
    )
    assert min(scores.values()) >= 0.85
    confusion_matrix = read_output_rows(tmp_path, f"{job.__name__}_confusion")
    assert len(confusion_matrix) == 36 and sum(
        cell["n"] for cell in confusion_matrix
    ) == len(rows)


@pytest.mark.parametrize(
    "job", [sensors.kernel_classifier, sensors.sequence_classifier]
)
def test_held_out_windows_do_not_leak_into_training(spark, awkward, tmp_path, job):
    filtered_tables = awkward.changed(
        tmp_path,
        "sensor_lines",
        lambda rows: [
            r for r in rows[::-1] if r["subset"] != "test" or r["line_no"] > 2
        ],
    )
    expected = collect_dicts(job(spark, awkward.dir).where("line_no > 2"))
    assert 7 in {row["activity_id"] for row in expected} - {
        row["predicted_id"] for row in expected
    }
    assert all(
        sum(row.get("probabilities", [1])) == pytest.approx(1) for row in expected
    )
    assert_rows(job(spark, filtered_tables.dir), expected)


def test_saved_classifiers_label_windows_without_label_files(spark, awkward, tmp_path):
    jobs = {
        "kernel_id": sensors.kernel_classifier,
        "sequence_id": sensors.sequence_classifier,
    }
    test_predictions = {
        column: collect_dicts(job(spark, awkward.dir, str(tmp_path)))
        for column, job in jobs.items()
    }
    losses = read_output_rows(tmp_path, "sequence_losses")
    assert (
        losses[-1]["train_loss"] < losses[0]["train_loss"] / 2
        and losses[-1]["test_loss"] > 0
    )

    lines = [
        row
        for row in awkward.rows("sensor_lines")
        if row["file_kind"] not in ("y", "activity_labels")
    ]
    unlabelled = awkward.changed(tmp_path / "in", "sensor_lines", lambda _: lines)
    rows = collect_dicts(
        sensors.label_windows(spark, unlabelled.dir, model_dir=str(tmp_path))
    )
    rows_by_window = {tuple(row.values())[:3]: row for row in rows}
    feature_windows, signal_windows = (
        {tuple(row.values())[:3] for row in awkward.query(sql).to_pylist()}
        for sql in (sensors_sql.FEATURE_TABLE_SQL, sensors_sql.WINDOW_TENSORS_SQL)
    )
    assert rows_by_window.keys() == feature_windows | signal_windows and len(
        rows_by_window
    ) == len(rows)
    for window, row in rows_by_window.items():
        assert (
            row["has_features"]
            == (window in feature_windows)
            == (row["kernel_id"] is not None)
        )
        assert (
            row["has_signal"]
            == (window in signal_windows)
            == (row["sequence_id"] is not None)
        )
        predicted_ids = {row["kernel_id"], row["sequence_id"]}
        assert row["agree"] == (
            None if None in predicted_ids else len(predicted_ids) == 1
        )
    for column, predictions in test_predictions.items():
        assert all(
            rows_by_window[row["study_id"], "test", row["line_no"]][column]
            == row["predicted_id"]
            for row in predictions
        )

    sensors.window_tensors(spark, awkward.dir, str(tmp_path))
    incomplete = {
        tuple(row.values())[:3]
        for row in read_output_rows(tmp_path, "incomplete_windows")
        if row["faulty_channels"]
    }
    assert incomplete and not incomplete & signal_windows
