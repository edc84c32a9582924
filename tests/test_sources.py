from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.ml.feature import Binarizer

from tallyforge import cli
from tallyforge.plans import biopsies, passengers
from tallyforge.runtime import create_local_df, get_shared_dir
from tallyforge.sources import bucketed_table, docking, text_files
from tallyforge.sources.delimited import read_csv
from tallyforge.sources.merged_table import MergedTable
from tallyforge.sources.outputs import Outputs
from tallyforge.sources.tables import read_table
from tallyforge.streaming.docking import read_scores
from tests.support import assert_rows, configured, report, read_output_rows

# Synthetic passenger CSVs with different column orders.
TRAIN_CSV = (
    "passenger_id,survived,pclass,full_name,sex,age,sibsp,parch,ticket,fare,cabin,embarked\r\n"
    '1,1,3,"Doe, Ms. ""Jo""\n\\Ann ",female,NaN,0,0,007,7.5,"",S\r\n'
)
TEST_CSV = "passenger_id,sex,pclass,full_name,age,sibsp,parch,ticket,fare,cabin,embarked\n2,male,1, É,4,1,0,A,,B1,\n"


def test_passenger_lists_are_unioned_by_column_name(spark, tmp_path):
    (input_dir := tmp_path / "passengers").mkdir()
    (input_dir / "train.csv").write_bytes(TRAIN_CSV.encode("utf-8-sig"))
    (input_dir / "test.csv").write_bytes(TEST_CSV.encode())
    expected = [
        (
            1,
            "train",
            1,
            3,
            'Doe, Ms. "Jo"\n\\Ann ',
            "female",
            None,
            0,
            0,
            "007",
            7.5,
            None,
            "S",
        ),
        (2, "test", None, 1, " É", "male", 4.0, 1, 0, "A", None, "B1", None),
    ]
    for _ in range(2):
        assert_rows(
            passengers.ingest_lists(spark, str(tmp_path), str(tmp_path / "out")),
            expected,
        )
    assert passengers.group_features(spark, str(tmp_path / "out")).count() == 2
    (input_dir / "test.csv").write_bytes(TEST_CSV.replace("cabin", "deck").encode())
    with pytest.raises(ValueError, match="differ in their columns"):
        passengers.ingest_lists(spark, str(tmp_path))


def test_csv_is_read_in_splits_when_multiline_is_disabled(spark, tmp_path):
    header, record = TEST_CSV.splitlines(keepends=True)
    (tmp_path / "passengers").mkdir()
    (tmp_path / "passengers" / "test.csv").write_bytes((header + record * 300).encode())
    path_args = ["--input", str(tmp_path), "--output", str(tmp_path / "out")]
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        cli.main(["passengers.ingest_lists", *path_args, "--no-multi-line"])
    assert len(list(tmp_path.glob("out/passengers.parquet/*/*.parquet"))) > 3
    assert [
        row["full_name"]
        for row in read_output_rows(tmp_path / "out", "passengers.parquet")
    ] == [" É"] * 300


def test_types_are_inferred_without_a_schema(spark, tmp_path):
    (tmp_path / "list.csv").write_bytes(TRAIN_CSV.encode("utf-8-sig"))
    assert read_csv(spark, str(tmp_path / "list.csv")).select(
        "passenger_id", "fare"
    ).first() == (1, 7.5)


def test_headerless_matrix_is_read_by_position(spark, tmp_path):
    padding = ",1" * 9
    (tmp_path / "matrix.csv").write_text(
        f"1,M,2{padding}\n2,m,2{padding}\n3,,2{padding}\n4,B,oops{padding}\n5,B{padding}\n"
    )
    actual_df = biopsies.ingest_matrix(
        spark, str(tmp_path / "matrix.csv"), str(tmp_path)
    )
    assert_rows(
        actual_df, [(1, [2.0] + [1.0] * 9, 1, 1), (2, [2.0] + [1.0] * 9, 0, -1)]
    )
    assert report(tmp_path, "incomplete_samples") == [{"n_incomplete": 3}]


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path):
    lines = [f"line {i}" * (i % 4) for i in range(3000)]
    (input_dir := tmp_path / "docking_lines").mkdir()
    (input_dir / "a.txt").write_text("\n".join(lines[:2000]) + "\n")
    (input_dir / "b.txt").write_text("\n".join(lines[2000:]))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        assert (
            text_files.read_numbered_lines(spark, str(input_dir)).rdd.getNumPartitions()
            > 10
        )
        assert_rows(
            read_table(spark, str(tmp_path), "docking_lines"), enumerate(lines, start=1)
        )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_merged_table_compacts_and_ignores_duplicate_and_uncommitted_batches(
    spark, tmp_path
):
    table = MergedTable(spark, str(tmp_path), docking.latest_scores, max_parts=2)
    for batch_id in (0, 1, 1, 2, 0, 3):
        table.add(
            batch_id,
            create_local_df(
                spark, [("m", -1.0 * batch_id, 9 - batch_id, 1)], docking.SCORE_SCHEMA
            ),
        )
    assert [path.name.partition("-")[2] for path in sorted(tmp_path.iterdir())][
        2
    ] == "snapshot"
    assert_rows(table.read(docking.SCORE_SCHEMA), [("m", 0.0, 9, 4)])
    (max(tmp_path.iterdir()) / "_SUCCESS").unlink()
    assert table.last_batch() == 2
    assert_rows(table.read(docking.SCORE_SCHEMA), [("m", 0.0, 9, 3)])


def test_batch_retry_is_idempotent_and_preserves_first_attempt_files(spark, tmp_path):
    table = MergedTable(spark, str(tmp_path), docking.latest_scores)
    table.add(
        0, batch_df := create_local_df(spark, [("m", -1.0, 9, 1)], docking.SCORE_SCHEMA)
    )
    (success_marker,) = tmp_path.glob("*/_SUCCESS")
    success_marker.unlink()
    uncommitted_paths = set(tmp_path.rglob("*"))
    table.add(0, batch_df)
    assert uncommitted_paths < set(tmp_path.rglob("*"))
    success_marker.touch()
    assert_rows(table.read(docking.SCORE_SCHEMA), [("m", -1.0, 9, 1)])


def test_rerun_archives_previous_table_and_failed_write_preserves_current(
    spark, tmp_path
):
    for n_rows in (3, 5):
        with Outputs(spark, str(tmp_path)) as writer:
            assert writer.store("results/ids", spark.range(n_rows)).count() == n_rows
    (version_dir,) = (tmp_path / "_history").iterdir()
    assert spark.read.parquet(str(version_dir / "results/ids")).count() == 3
    with pytest.raises(PySparkException, match="made up"), Outputs(
        spark, str(tmp_path)
    ) as writer:
        writer.write(
            "results/ids",
            spark.range(1).selectExpr(
                "string(raise_error('failure made up for the test')) AS x"
            ),
        )
    assert len(read_output_rows(tmp_path, "results/ids")) == 5


def test_table_or_model_can_be_overwritten_by_derived_version(spark, tmp_path):
    with Outputs(spark, str(tmp_path)) as writer:
        assert_rows(
            writer.store("ids", writer.store("ids", spark.range(3)).where("id > 1")),
            [(2,)],
        )
        binarizer = writer.save_and_reload("stage", Binarizer(threshold=1.0))
        assert (
            writer.save_and_reload("stage", binarizer.setThreshold(2.0)).getThreshold()
            == 2
        )
    (archived_path,) = tmp_path.glob("_history/*/stage")
    assert Binarizer.load(str(archived_path)).getThreshold() == 1


def test_output_writer_preserves_unrelated_files_and_raises_on_failed_write(
    spark, tmp_path
):
    (tmp_path / "notes.txt").write_text("mine")
    with pytest.raises(PySparkException, match="made up"), Outputs(
        spark, str(tmp_path)
    ) as writer:
        writer.write("good", spark.range(3))
        writer.write(
            "bad",
            spark.range(1).selectExpr(
                "string(raise_error('failure made up for the test')) AS x"
            ),
        )
    assert (
        len(read_output_rows(tmp_path, "good")) == 3
        and (tmp_path / "notes.txt").read_text() == "mine"
    )


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="biopsies"):
        read_table(spark, str(tmp_path), "biopsies")


def test_cli_runs_batch_and_streaming_jobs_and_parses_options(spark, tiny, tmp_path):
    cli.main(
        [
            "produce.head_tail",
            "--input",
            tiny.dir,
            "--output",
            str(tmp_path),
            "--rows",
            "2",
        ]
    )
    assert len(read_output_rows(tmp_path, "results/produce.head_tail")) == 4

    (input_dir := tmp_path / "inbox").mkdir()
    (input_dir / "0.parquet").write_bytes(
        (tiny.folder / "docking_lines.parquet").read_bytes()
    )
    cli.main(
        ["stream.docking_scores", "--input", str(input_dir), "--output", str(tmp_path)]
    )
    assert read_scores(spark, str(tmp_path)).count() > 0
    assert all(
        job in cli.build_parser().format_help()
        for job in ("survival.ensemble", "sensors.feature_table")
    )
    args = cli.build_parser().parse_args(
        "produce.price_histogram --input a --output b --edges 1 2.5".split()
    )
    assert args.edges == [1.0, 2.5]


def test_small_key_lookup_reads_only_matching_buckets(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(bucketed_table, "ROWS_PER_BUCKET", 50)
    df = spark.range(1000).selectExpr("string(id) AS ticket", "id * 2 AS n")
    with Outputs(spark, str(tmp_path)) as writer:
        bucketed_table.BucketedTable.store(writer, "counts", df, "ticket")
    table = bucketed_table.BucketedTable.open(spark, str(tmp_path / "counts"))
    matched_df = table.rows_for(
        create_local_df(
            spark, [("7",), ("7",), ("800",), ("unknown",)], "ticket string"
        )
    )
    assert_rows(matched_df, [("7", 14), ("800", 1600)])
    assert len(matched_df.inputFiles()) <= 3 < table.n_buckets
    assert table.rows_for(df).count() == 1000 and table.rows_for(df.limit(0)).isEmpty()
