"""Parse docking run summaries, whose lines have the format `NAME_pose_N,cluster,rmsd,contacts,score`."""

from pyspark.sql import DataFrame

from tallyforge.functions.numeric import parse_decimal
from tallyforge.functions.text import strip
from tallyforge.operators.relational import keep_latest

SCORE_SCHEMA = "mol_name string, score double, line_no bigint, n_lines bigint"

_NAME_EXPR = strip("substring_index(line_text, '_', 1)")
_SCORE_EXPR = parse_decimal(strip("split_part(line_text, ',', 5)"))
IS_PARSEABLE_EXPR = f"coalesce(contains(line_text, '_') AND {_NAME_EXPR} != '' AND {_SCORE_EXPR} IS NOT NULL, false)"


def parse_scores(lines: DataFrame) -> DataFrame:
    """Return one score row per parseable line."""
    return lines.where(IS_PARSEABLE_EXPR).selectExpr(
        f"{_NAME_EXPR} AS mol_name",
        f"{_SCORE_EXPR} AS score",
        "line_no",
        "1L AS n_lines",
    )


def latest_scores(scores: DataFrame) -> DataFrame:
    """Return each molecule's latest score by line number and its line count. Lower scores mean stronger binding."""
    return keep_latest(scores, ["mol_name"], "line_no", "n_lines")
