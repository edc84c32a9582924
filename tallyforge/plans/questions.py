"""Flatten, audit and derive weak labels from search questions and their structured queries (readings)."""

from pyspark.sql import DataFrame, SparkSession

from tallyforge.functions.literals import literal
from tallyforge.functions.text import find_ignore_case, contains_ignore_case, path_leaf
from tallyforge.operators.profiling import hit_rates
from tallyforge.operators.relational import lookup, pivot_by_position
from tallyforge.operators.wide_tables import column_groups, name_positions
from tallyforge.runtime import concurrently, materialize, spread, sql
from tallyforge.sources.outputs import Outputs
from tallyforge.sources.readings import with_families, with_readings
from tallyforge.sources.tables import read_table

# Minimum mention rate for an entity's name or an operator's values to be used as weak labels.
RELIABILITY_THRESHOLDS = {"entity": 0.85, "operator": 0.7}
STATEMENT_KEYS = ("question_id", "statement_no")
STATEMENT_FIELDS = ("statement_type", "field_name", "operator", "value_text")


def deduplicate_questions(questions: DataFrame) -> DataFrame:
    """Deduplicate on question text and query literal, keeping the lowest `question_id`."""
    deduplicated = sql(
        "SELECT min(question_id) AS question_id, question, query_literal FROM q GROUP BY ALL",
        q=questions,
    )
    return spread(deduplicated, source=questions)


def parse_questions(questions: DataFrame) -> DataFrame:
    """Deduplicate questions and parse their query literals. `defect` is null for valid rows."""
    deduplicated = deduplicate_questions(questions)
    return with_readings(
        deduplicated, "query_literal", deduplicated.columns
    ).selectExpr(
        "question_id",
        "question",
        "entity_type",
        "statements",
        "if(question IS NULL OR defect IS NOT NULL, query_literal, NULL) AS unsound_literal",
        "if(question IS NULL, 'no question', defect) AS defect",
    )


def get_invalid_rows(parsed: DataFrame) -> DataFrame:
    """Return the invalid rows with their query literal and rejection reason."""
    return parsed.where("defect IS NOT NULL").selectExpr(
        "question_id", "question", "unsound_literal AS query_literal", "defect"
    )


def get_valid_readings(parsed: DataFrame) -> DataFrame:
    """Return the valid rows that have at least one statement."""
    return parsed.where("defect IS NULL AND size(statements) > 0").drop(
        "defect", "unsound_literal"
    )


def read_valid_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and parse `user_questions`, and return the valid readings."""
    return get_valid_readings(
        parse_questions(read_table(spark, data_dir, "user_questions"))
    )


def explode_top_level_statements(readings: DataFrame) -> DataFrame:
    """Return one row per top-level statement, with its question and entity type."""
    return (
        readings.selectExpr(
            "question_id", "question", "entity_type", "inline(statements)"
        )
        .where("size(path) = 1")
        .selectExpr(
            "*",
            "path[0] AS statement_no",
            "get(relation_targets, 0) AS relation_target",
        )
    )


def statements(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse each question's reading safely, and flatten it to one row per top-level statement."""
    parsed = materialize(parse_questions(read_table(spark, data_dir, "user_questions")))
    flattened = explode_top_level_statements(get_valid_readings(parsed))
    with Outputs(spark, output) as out:
        out.write("unsound_questions", get_invalid_rows(parsed))
        out.report(
            "several_targets",
            flattened.where("size(relation_targets) > 1").select(
                *STATEMENT_KEYS, "relation_targets"
            ),
        )
        result = flattened.select(
            *STATEMENT_KEYS,
            "entity_type",
            *STATEMENT_FIELDS,
            "value_kind",
            "relation_target",
        )
        return out.store("statements", result)


def nested_statements(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Flatten nested statements at every depth to one row each."""
    nodes = materialize(
        read_valid_readings(spark, data_dir).selectExpr(
            "question_id", "inline(statements)"
        )
    )
    children = nodes.where("size(path) = 2").selectExpr(
        "*", "path[0] AS statement_no", "get(path, 1) AS child_no"
    )
    childless_counts = sql(
        """
        SELECT statement_type, count_if(n_children = 0) AS n_childless
        FROM nodes GROUP BY statement_type HAVING max(n_children) > 0
        """,
        nodes=nodes,
    )
    with Outputs(spark, output) as out:
        out.report("childless_statements", childless_counts)
        out.write(
            "child_statements",
            pivot_by_position(children, STATEMENT_KEYS, "child_no", STATEMENT_FIELDS),
        )
    return nodes.where("size(path) > 1").selectExpr(
        "question_id",
        "array_join(cast(path AS array<string>), '.') AS path",
        "size(path) - 1 AS depth",
        "parent_type",
        *STATEMENT_FIELDS,
        "n_children",
    )


def child_statements(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Pivot the children of each top-level statement into one wide row, with a cell per child and field.

    The result holds each row's cells in arrays sorted by name; the stored table has one column per distinct name. If
    there are too many for one table, the less frequent columns overflow into `wide_statements_1` and so on, each
    containing only the rows that have at least one of its columns.
    """
    questions = deduplicate_questions(
        read_table(spark, data_dir, "user_questions").where("question IS NOT NULL")
    )
    # Deduplicate cells by name, keeping the last occurrence.
    parents = sql(
        """
        WITH ordered AS (
            SELECT question_id, statement_no, family.parent_type, family.n_children,
                   sort_array(transform(family.cells, (c, i) -> struct(
                       c.name AS name, i AS position, c.text AS text, c.json AS json
                   ))) AS cells
            FROM readings LATERAL VIEW posexplode(families) AS statement_no, family WHERE family.n_children > 0
        ), settled AS (
            SELECT * EXCEPT (cells), filter(cells, (c, i) -> c.name IS DISTINCT FROM get(cells, i + 1).name) AS cells
            FROM ordered
        )
        SELECT * EXCEPT (cells), cells.name AS cell_names, cells.text AS cell_texts, cells.json AS cell_json
        FROM settled
        """,
        readings=with_families(questions, "query_literal", ["question_id"]),
    )
    parents = materialize(parents)
    positions = name_positions(parents, "cell_names")
    cells_expr = "map_from_arrays(cell_names, zip_with(cell_texts, cell_json, (t, j) -> coalesce(t, j))) AS cells"
    keyword_counts_sql = ", ".join(
        f"'{word}', count_if(contains(lower(name), '{word}'))"
        for word in ("entity", "relation")
    )
    with Outputs(spark, output) as out:
        for index, table in enumerate(
            column_groups(
                parents.selectExpr(*STATEMENT_KEYS, cells_expr),
                STATEMENT_KEYS,
                "cells",
                positions,
            )
        ):
            out.write(f"wide_statements_{index}" if index else "wide_statements", table)
        out.report(
            "wide_columns",
            positions.selectExpr(
                f"stack(2, {keyword_counts_sql}) AS (word, n_columns)"
            ),
        )
    return parents


def catalog_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the entity catalog with the entity types and relation targets used in questions."""
    links = sql(
        "SELECT entity_type, relation_target, count_if(statement_no = 0) AS n_questions FROM flat GROUP BY ALL",
        flat=explode_top_level_statements(read_valid_readings(spark, data_dir)),
    )
    return sql(
        """
        WITH facts AS (
            SELECT inline(array(
                struct(entity_type AS entity, false AS listed, n_questions AS asked,
                       relation_target AS target, string(NULL) AS source),
                struct(relation_target AS entity, false AS listed, 0L AS asked,
                       string(NULL) AS target, entity_type AS source)))
            FROM links
            UNION ALL
            SELECT entity_name, true, 0, NULL, NULL FROM catalogue
        )
        SELECT entity, bool_or(listed) AS in_catalog, sum(asked) AS n_questions,
               bool_or(listed) AND sum(asked) = 0 AS unused,
               sort_array(collect_list(target)) AS targets, sort_array(collect_list(source)) AS sources
        FROM facts WHERE entity IS NOT NULL GROUP BY entity
        """,
        links=links,
        catalogue=read_table(spark, data_dir, "field_catalog"),
    )


def entity_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find questions whose readings have conflicting entity types."""
    return sql(
        """
        SELECT question, sort_array(collect_list(entity_type)) AS entity_types, sum(n) AS n_readings,
               min(lowest_id) AS first_id
        FROM (SELECT question, entity_type, count(*) AS n, min(question_id) AS lowest_id FROM readings GROUP BY ALL)
        GROUP BY question HAVING count(*) > 1
        """,
        readings=read_valid_readings(spark, data_dir),
    )


def label_questions(readings: DataFrame) -> DataFrame:
    """Return one labeled row per question text and entity type, using the reading with the smallest relation target."""
    return sql(
        """
        WITH winners AS (
            SELECT question, entity_type, min(struct(relation_target IS NULL, relation_target, question_id)) AS best
            FROM flat GROUP BY ALL
        )
        SELECT best.question_id, question, entity_type, best.relation_target,
               array_compact(array(entity_type, best.relation_target)) AS labels
        FROM winners
        """,
        flat=explode_top_level_statements(readings),
    )


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign one or two entity labels to each question, preferring a reading with a relation."""
    return label_questions(read_valid_readings(spark, data_dir))


def _with_reliability_flag(kind: str, rates: DataFrame) -> DataFrame:
    return rates.toDF("item", "n", "n_mentioned", "rate").selectExpr(
        f"'{kind}' AS kind",
        "*",
        f"rate >= {literal(RELIABILITY_THRESHOLDS[kind])} AS reliable",
    )


def _compute_entity_mention_rates(readings: DataFrame) -> DataFrame:
    questions = readings.select("entity_type", "question").distinct()
    return _with_reliability_flag(
        "entity",
        hit_rates(
            questions, ["entity_type"], contains_ignore_case("question", "entity_type")
        ),
    )


def _compute_value_mention_rates(readings: DataFrame, *by: str) -> DataFrame:
    return hit_rates(
        explode_top_level_statements(readings).where("operator IS NOT NULL"),
        by,
        contains_ignore_case("question", "value_text"),
    )


def _compute_operator_mention_rates(readings: DataFrame) -> DataFrame:
    return _with_reliability_flag(
        "operator", _compute_value_mention_rates(readings, "operator")
    )


def mention_rates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute how often entity names and filter values appear in the question, and flag reliable weak labels."""
    readings = materialize(read_valid_readings(spark, data_dir))
    with Outputs(spark, output) as out:
        out.write(
            "value_rates",
            _compute_value_mention_rates(readings, "entity_type", "operator"),
        )
    return _compute_entity_mention_rates(readings).union(
        _compute_operator_mention_rates(readings)
    )


def tag_spans(readings: DataFrame) -> DataFrame:
    """Tag each question's spans: the entity first, then values in statement order. End positions are inclusive."""

    def filter_reliable(df: DataFrame, join_key: str, rates: DataFrame) -> DataFrame:
        reliable_keys = rates.where("reliable").selectExpr(f"item AS {join_key}")
        return lookup(
            df, reliable_keys, [join_key], spread_by=["question_id"], how="inner"
        )

    entities, filter_values = concurrently(
        readings.sparkSession,
        lambda: filter_reliable(
            readings, "entity_type", _compute_entity_mention_rates(readings)
        ),
        lambda: filter_reliable(
            explode_top_level_statements(readings),
            "operator",
            _compute_operator_mention_rates(readings),
        ),
    )
    return sql(
        f"""
        WITH candidates AS (
            SELECT question_id, -1 AS statement_no, upper(entity_type) AS attribute_type,
                   upper(entity_type) AS attribute_value, {find_ignore_case("question", "entity_type")} AS start
            FROM entities
            UNION ALL
            SELECT question_id, statement_no, {path_leaf("field_name")}, value_text,
                   {find_ignore_case("question", "value_text")}
            FROM filter_values
        )
        SELECT question_id, row_number() OVER (PARTITION BY question_id ORDER BY statement_no) - 1 AS span_no,
               attribute_type, attribute_value, start AS start_position,
               start + length(attribute_value) - 1 AS end_position
        FROM candidates WHERE start >= 0 AND attribute_value != '' AND attribute_type IS NOT NULL
        """,
        entities=entities,
        filter_values=filter_values,
    )


def spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weakly label each question with tagged spans for its entity and its filter values."""
    return tag_spans(materialize(read_valid_readings(spark, data_dir)))


JOBS = (
    statements,
    nested_statements,
    child_statements,
    catalog_audit,
    entity_conflicts,
    labels,
    mention_rates,
    spans,
)
