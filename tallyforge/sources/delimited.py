"""CSV readers that apply a declared schema."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyforge.functions.literals import literal, quote
from tallyforge.functions.numeric import finite
from tallyforge.operators.relational import concat, conform
from tallyforge.sources import files

# RFC 4180: quotes are escaped by doubling; backslashes and leading or trailing whitespace are preserved.
CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_header(spark: SparkSession, path: str) -> list[str]:
    """Return the column names of a CSV file or directory, without any byte-order mark."""
    return spark.read.csv(path, header=True, **CSV_OPTIONS).columns


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str | None = None,
    multi_line: bool = True,
    optional: Collection[str] = (),
) -> DataFrame:
    """Read CSV with a header, matching columns to the schema by name.

    Extra columns are ignored, and only `optional` columns may be missing. Without a `schema`, types are inferred,
    which costs an extra scan. Multiline CSV is not splittable, so disable `multi_line` when each record is one line.
    """
    if schema is None:
        return spark.read.csv(
            path, header=True, inferSchema=True, multiLine=multi_line, **CSV_OPTIONS
        )
    target_schema = StructType.fromDDL(schema)
    header = read_header(spark, path)
    if missing_columns := set(target_schema.names) - {*header, *optional}:
        raise ValueError(f"{path} lacks the columns {sorted(missing_columns)}")
    return conform(
        _read_csv_with_schema(spark, path, header, target_schema, multi_line),
        target_schema,
    )


def read_csv_subsets(
    spark: SparkSession,
    folder: str,
    schema: str,
    multi_line: bool = True,
    optional: Collection[str] = (),
) -> DataFrame:
    """Union `<subset>.csv` files or directories by column name, adding each base name as the `subset` column.

    All subsets must have the same columns, except that `optional` columns, such as a label, may be missing.
    With `multi_line` disabled, large files are read in parallel splits.
    """
    target_schema = StructType.fromDDL(schema)
    headers = {
        path: read_header(spark, path) for path in files.glob(spark, f"{folder}/*.csv")
    }
    if not headers:
        raise FileNotFoundError(f"no CSV files in {folder}")
    required_columns = set(target_schema.names).union(*headers.values()) - {
        "subset",
        *optional,
    }
    subset_dfs = []
    for path, header in headers.items():
        if missing_columns := required_columns - set(header):
            raise ValueError(
                f"the subsets differ in their columns: {path} lacks {sorted(missing_columns)}"
            )
        subset = path.rpartition("/")[2].removesuffix(".csv")
        subset_df = _read_csv_with_schema(
            spark, path, header, target_schema, multi_line
        ).drop("subset")
        subset_dfs.append(subset_df.selectExpr("*", f"{literal(subset)} AS subset"))
    return conform(concat(*subset_dfs), target_schema)


def read_headerless_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read headerless CSV with one record per line, so large files are splittable. Malformed fields become null."""
    return spark.read.csv(path, schema=schema, **CSV_OPTIONS)


def normalize_missing_values(df: DataFrame) -> DataFrame:
    """Replace empty strings, NaN and infinite values with null."""
    normalizers = {"string": lambda column: f"nullif({column}, '')", "double": finite}
    return df.selectExpr(
        *(
            f"{normalizers.get(dtype, str)(quote(name))} AS {quote(name)}"
            for name, dtype in df.dtypes
        )
    )


def _read_csv_with_schema(
    spark: SparkSession,
    path: str,
    header: list[str],
    target_schema: StructType,
    multi_line: bool,
) -> DataFrame:
    read_schema = StructType()
    for name in header:
        read_schema.add(
            name,
            target_schema[name].dataType if name in target_schema.names else "string",
        )
    # Spark can validate each file's header against the schema, unless it generated a name for a blank header field.
    has_blank_name = any(
        name == f"_c{position}" for position, name in enumerate(header)
    )
    return spark.read.csv(
        path,
        read_schema,
        header=True,
        enforceSchema=has_blank_name,
        multiLine=multi_line,
        **CSV_OPTIONS,
    )
