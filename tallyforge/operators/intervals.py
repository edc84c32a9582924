"""Closed integer intervals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyforge.functions.literals import names
from tallyforge.runtime import sql


def with_span_numbers(
    df: DataFrame, keys: Sequence[str], max_gap: int = 0
) -> DataFrame:
    """Group each key's [`lo`, `hi`] intervals into spans (gaps and islands), adding a zero-based `span_no`.

    An interval belongs to the current span if it starts at most `max_gap` after the largest preceding `hi`.
    """
    window_spec = f"PARTITION BY {names(*keys)} ORDER BY lo, hi"
    return sql(
        f"""
        WITH reached AS (
            SELECT *, max(hi) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS _end FROM df
        )
        SELECT * EXCEPT (_end), int(count_if(lo > _end + {max_gap}) OVER ({window_spec})) AS span_no FROM reached
        """,
        df=df,
    )
