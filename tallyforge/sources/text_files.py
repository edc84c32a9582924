"""Readers for text files where line order or file order is significant."""

from pyspark.sql import DataFrame, SparkSession

from tallyforge.functions.literals import literal
from tallyforge.operators.ordering import with_position
from tallyforge.operators.relational import lookup
from tallyforge.runtime import materialize, sql
from tallyforge.sources.mol2 import RECORD_DELIMITER


def read_numbered_lines(
    spark: SparkSession, path: str, separator: str = "\n"
) -> DataFrame:
    """Read all lines under `path` as (file, line_no, line_text), numbered from 1 within each file.

    Large files are read in parallel splits. Each line number is the line's position in its split plus the line
    counts of the file's preceding splits, so no file has to be processed by a single task.
    """
    lines_df = materialize(
        spark.read.text(path, recursiveFileLookup=True, lineSep=separator).selectExpr(
            "_metadata.file_path AS file",
            "_metadata.file_block_start AS split_start",
            "monotonically_increasing_id() AS serial",
            "value AS line_text",
        )
    )
    offsets_df = sql(
        """
        SELECT file, split_start,
               sum(count(*)) OVER (PARTITION BY file ORDER BY split_start) - max(serial) AS shift
        FROM lines GROUP BY file, split_start
        """,
        lines=lines_df,
    )
    joined_df = lookup(
        lines_df, offsets_df, ["file", "split_start"], spread_by=["serial"]
    )
    return joined_df.selectExpr("file", "serial + shift AS line_no", "line_text")


def read_summary_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read one or more files as (line_no, line_text), numbered consecutively across files in file name order."""
    lines_df = with_position(read_numbered_lines(spark, path), "file, line_no")
    return lines_df.selectExpr("position + 1 AS line_no", "line_text")


def read_study_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read motion study files stored as `<study id>/<subset>/<kind>.txt`, with one row per line.

    A file name may include its subset as a suffix, as in `train/X_train.txt`.
    """
    path_pattern = literal(r"/([0-9]+)/([^/]+)/([^/]+?)(?:_\2)?\.txt\z")
    return (
        read_numbered_lines(spark, folder)
        .where(f"file RLIKE {path_pattern}")
        .selectExpr(
            f"bigint(regexp_extract(file, {path_pattern}, 1)) AS study_id",
            f"regexp_extract(file, {path_pattern}, 2) AS subset",
            f"regexp_extract(file, {path_pattern}, 3) AS file_kind",
            "line_no",
            "line_text",
        )
    )


def read_molecule_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read `<set>/<name>.mol2` files as one row per record, with the record number in `first_record_no`.

    Files are read in parallel splits, so they can be any size. File IDs start at 1 and follow file name order.
    """
    glob_pattern = f"{folder}/*/*.mol2"
    record_header = literal(RECORD_DELIMITER.lstrip())
    paths_df = (
        spark.read.format("binaryFile")
        .load(glob_pattern)
        .selectExpr("_metadata.file_path AS file")
    )
    chunks_df = read_numbered_lines(spark, glob_pattern, RECORD_DELIMITER)
    # A file's first chunk is a record only if nothing, not even a newline, precedes the record header.
    starts_with_record = f"line_no = 1 AND startswith(line_text, {record_header})"
    first_chunks_df = chunks_df.where(starts_with_record).selectExpr(
        "file", "1 AS first_piece"
    )
    file_index_df = with_position(paths_df, "split_part(file, '/', -1), file").join(
        first_chunks_df, "file", "left"
    )
    return lookup(
        chunks_df.where(f"line_no > 1 OR {starts_with_record}"),
        file_index_df,
        ["file"],
        ["line_no"],
    ).selectExpr(
        "position + 1 AS file_id",
        "split_part(file, '/', -2) AS mol_set",
        f"if(line_no = 1, line_text, concat({record_header}, line_text)) AS mol2_text",
        "int(line_no - coalesce(first_piece, 2)) AS first_record_no",
    )
