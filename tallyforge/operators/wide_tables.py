"""Expanding map entries into columns, for any number of distinct map keys."""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame

from tallyforge.functions.literals import is_in, literal, quote, unique_names
from tallyforge.operators.ordering import with_position

COLUMNS_PER_TABLE = 2000


def name_positions(df: DataFrame, names_col: str) -> DataFrame:
    """Give each distinct `name` in an array column a zero-based `position`, by descending frequency and then name."""
    name_counts = (
        df.selectExpr(f"explode({quote(names_col)}) AS name").groupBy("name").count()
    )
    return with_position(name_counts, "count DESC, name").drop("count")


def column_groups(
    df: DataFrame, keys: Sequence[str], map_col: str, positions: DataFrame
) -> Iterator[DataFrame]:
    """Yield tables of bounded width, joinable on `keys`, that together have one column per map key in `map_col`.

    The first has all rows and the most frequent names according to `name_positions`. Later tables include only the
    rows that have at least one of their names. Only one table's names are collected to the driver at a time.
    """
    for start in range(0, positions.count() or 1, COLUMNS_PER_TABLE):
        chunk = positions.where(
            f"position >= {start} AND position < {start + COLUMNS_PER_TABLE}"
        )
        map_keys = sorted(row.name for row in chunk.collect())
        rows = df
        if start:
            rows = df.where(
                f"exists(map_keys({quote(map_col)}), name -> {is_in('name', map_keys)})"
            )
        columns = zip(map_keys, unique_names(map_keys, keys))
        yield rows.selectExpr(
            *map(quote, keys),
            *(
                f"{quote(map_col)}[{literal(name)}] AS {quote(alias)}"
                for name, alias in columns
            ),
        )
