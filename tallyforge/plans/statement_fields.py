"""Profile statement fields with arbitrary keys, and normalize them into tidy tables."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tallyforge.operators.custom import Aggregate, aggregate_groups, expand_rows
from tallyforge.operators.relational import lookup
from tallyforge.operators.tidying import tidy_cells
from tallyforge.plans.questions import STATEMENT_KEYS, deduplicate_questions
from tallyforge.runtime import materialize, sql
from tallyforge.sources.readings import FLAT_STATEMENT_SCHEMA, flat_statements
from tallyforge.sources.tables import read_table

GROUP = ("entity_type", "statement_type")
PROFILE_SCHEMA = "n_filled bigint, kinds array<string>, longest_text int, longest_list int, has_records boolean"


class FieldProfile(NamedTuple):
    """Partial summary statistics for one field. Each maximum length is -1 until a value with a length is seen."""

    n_filled: int = 0
    kinds: frozenset[str] = frozenset()
    longest_text: int = -1
    longest_list: int = -1
    has_records: bool = False


class FieldProfileAggregate(Aggregate):
    """Compute the `PROFILE_SCHEMA` columns from each cell's kind, text, item count and whether any item is a dict."""

    def start(self) -> FieldProfile:
        return FieldProfile()

    def add(
        self,
        state: FieldProfile,
        kind: str,
        text: str | None,
        n_items: int | None,
        has_records: bool,
    ) -> FieldProfile:
        lengths = -1 if text is None else len(text), -1 if n_items is None else n_items
        return self.merge(
            state, FieldProfile(1, frozenset([kind]), *lengths, has_records)
        )

    def merge(self, left: FieldProfile, right: FieldProfile) -> FieldProfile:
        return FieldProfile(
            left.n_filled + right.n_filled,
            left.kinds | right.kinds,
            *map(max, left[2:], right[2:]),
        )

    def finish(self, state: FieldProfile) -> tuple:
        lengths = (
            None if length < 0 else length
            for length in (state.longest_text, state.longest_list)
        )
        return state.n_filled, sorted(state.kinds), *lengths, state.has_records


def _read_flat_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    questions = deduplicate_questions(
        read_table(spark, data_dir, "user_questions").where("question IS NOT NULL")
    )
    return materialize(
        expand_rows(
            questions,
            flat_statements,
            ["query_literal"],
            FLAT_STATEMENT_SCHEMA,
            ["question_id"],
        )
    )


def field_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the value kinds and maximum lengths of every field, per entity type and statement type."""
    statements = _read_flat_statements(spark, data_dir).selectExpr(
        f"struct({', '.join(GROUP)}) AS kind", "cells"
    )
    cells = statements.selectExpr("kind", "inline(cells)")
    input_cols = ["value.kind", "value.text", "n_items", "has_records"]
    profiles = aggregate_groups(
        cells,
        ["kind", "column_name"],
        FieldProfileAggregate(),
        input_cols,
        PROFILE_SCHEMA,
    )
    statement_counts = sql(
        "SELECT kind, count(*) AS n_statements FROM statements GROUP BY kind",
        statements=statements,
    )
    joined = lookup(profiles, statement_counts, ["kind"], ["column_name"], "inner")
    return joined.select("kind.*", "column_name", "n_statements", *profiles.columns[2:])


def tidy_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the fields common to all statements of each entity and statement type, and unwrap single-element lists."""
    statements = _read_flat_statements(spark, data_dir)
    cells = tidy_cells(
        statements.selectExpr(*STATEMENT_KEYS, *GROUP, "inline(cells)"),
        statements,
        GROUP,
        STATEMENT_KEYS,
    )
    value_exprs = (
        f"value.{field} AS cell_{field}" for field in ("kind", "text", "json")
    )
    return cells.selectExpr(
        *STATEMENT_KEYS, "column_name", *GROUP, "unwrapped", *value_exprs
    )


JOBS = (field_shapes, tidy_statements)
