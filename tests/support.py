"""Helpers for reading test tables without Spark and comparing results."""

import hashlib
import json
import math
import os
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Tables:
    """A directory of Parquet input tables."""

    folder: Path

    @property
    def dir(self) -> str:
        return str(self.folder)

    def arrow(self, name: str) -> pa.Table:
        return pq.read_table(self.folder / f"{name}.parquet")

    def rows(self, name: str) -> list[dict]:
        return self.arrow(name).to_pylist()

    def tensor(self, name: str) -> tuple[list[str], np.ndarray]:
        result = self.query(
            f"SELECT token, weights FROM model_weights WHERE tensor = '{name}' ORDER BY row_no"
        )
        return result["token"].to_pylist(), np.array(result["weights"].to_pylist())

    def query(self, sql: str) -> pa.Table:
        with duckdb.connect() as connection:
            for path in self.folder.glob("*.parquet"):
                connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
            return pa.table(connection.sql(sql))

    def changed(
        self,
        target_dir: Path,
        name: str,
        transform: Callable[[list[dict]], Iterable[dict]],
    ) -> "Tables":
        """Write a transformed copy of one table to `target_dir`, symlink the rest and return the new dataset."""
        target_dir.mkdir(exist_ok=True)
        for path in self.folder.glob("*.parquet"):
            if path.stem != name:
                (target_dir / path.name).symlink_to(path)
        table = pa.Table.from_pylist(
            list(transform(self.rows(name))), self.arrow(name).schema
        )
        pq.write_table(table, target_dir / f"{name}.parquet")
        return Tables(target_dir)


def samples(name: str) -> Tables:
    """Return the sample tables for the named scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Tables(Path(os.environ["TEST_DATA_DIR"]) / name)


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply Spark settings within a `with` block and reset them to their defaults on exit."""
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in settings:
            spark.conf.unset(key)


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    sizes = [
        row[1]
        for row in df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    ]
    return max(sizes) / sum(sizes)


def read_output_rows(output_dir: Path, name: str) -> list[dict]:
    """Read the rows of a Parquet table written by a job."""
    return pq.read_table(output_dir / name).to_pylist()


def report(output_dir: Path, name: str) -> list[dict]:
    """Read the records of a JSON Lines report written by a job."""
    parts = sorted((output_dir / "reports" / name).glob("*.json"))
    return [
        json.loads(line) for part in parts for line in part.read_bytes().splitlines()
    ]


def is_finite(*values) -> bool:
    return all(value is not None and math.isfinite(value) for value in values)


def split_by_md5(
    rows: list[dict], key: str, test_divisor: int
) -> tuple[list[dict], list[dict]]:
    """Return (train, test), where test is the first 1/`test_divisor` of the rows sorted by MD5 of the key."""
    sorted_rows = sorted(
        rows, key=lambda row: hashlib.md5(str(row[key]).encode()).hexdigest()
    )
    test_size = math.ceil(len(rows) / test_divisor)
    return sorted_rows[test_size:], sorted_rows[:test_size]


def correlation(x, y, ranked: bool = False) -> float | None:
    if len(set(x)) < 2 or len(set(y)) < 2:
        return None
    if ranked:
        x, y = (
            np.searchsorted(np.sort(v), v, "left")
            + np.searchsorted(np.sort(v), v, "right")
            for v in (x, y)
        )
    return float(np.corrcoef(x, y)[0, 1])


def assert_rows(
    actual: DataFrame | Iterable, expected: Iterable, tolerance: float = 1e-9
) -> None:
    """Assert that rows (dicts or tuples in column order) match in any order, with floats within `tolerance`."""
    actual_rows, expected_rows = (
        sorted(map(_normalize_value, rows), key=_row_sort_key)
        for rows in (
            collect_dicts(actual) if isinstance(actual, DataFrame) else actual,
            expected,
        )
    )
    for left, right in zip(actual_rows, expected_rows):
        assert _values_match(
            left, right, tolerance
        ), f"got {str(left)[:600]}, expected {str(right)[:600]}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(df: DataFrame, tables: Tables, sql: str) -> None:
    """Assert that `df` has the same column names, types and rows as the result of a DuckDB query."""
    actual, expected = df.toArrow(), tables.query(sql)
    assert [(f.name, _format_type(f.type)) for f in actual.schema] == [
        (f.name, _format_type(f.type)) for f in expected.schema
    ]
    assert_rows(actual.to_pylist(), expected.to_pylist())


def _format_type(data_type: pa.DataType) -> str:
    return (
        f"list<{_format_type(data_type.value_type)}>"
        if pa.types.is_list(data_type)
        else str(data_type)
    )


def _normalize_value(value):
    if isinstance(value, (np.ndarray, np.generic)):
        return value.tolist()
    if isinstance(value, dict):
        value = list(value.values())
    return (
        [_normalize_value(item) for item in value]
        if isinstance(value, (list, tuple))
        else value
    )


def _row_sort_key(row: list) -> tuple:
    exact_values = [repr(value) for value in row if isinstance(value, (str, int))]
    return exact_values, [round(value, 6) for value in row if isinstance(value, float)]


def _values_match(left, right, tolerance: float) -> bool:
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(
            _values_match(a, b, tolerance) for a, b in zip(left, right)
        )
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
    return type(left) is type(right) and left == right
