"""Quality filtering: flag documents that fail either base rule or are outliers for their language and source.

Word length, symbols, duplicate lines and repeated phrases are scored jointly by their Mahalanobis distance from a
minimum covariance determinant estimate, which is robust to the low-quality documents themselves. A source where symbols
are common therefore keeps its documents. Everything runs in Spark SQL: text statistics are computed once, map-side, and
only aggregates are shuffled.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallyforge.functions.literals import array, literal, quote
from tallyforge.llm import robust_covariance
from tallyforge.llm.rows import unnest_columns, nest_columns, lot
from tallyforge.operators.relational import LookupTable
from tallyforge.runtime import materialize, sql

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Each variance-stabilized statistic with its scale: a difference small enough never to be significant.
FEATURES = (
    ("ln(word_chars / n_words)", 0.03),
    ("asin(sqrt(n_symbols / word_chars))", 0.03),
    ("asin(sqrt(n_dup_lines / n_lines))", 0.18),
    ("asin(sqrt(n_repeat_words / n_words))", 0.18),
)


@dataclass(frozen=True)
class QualityRules:
    """Base rule thresholds and outlier detection settings.

    The estimate is fitted on the `support` fraction of a cohort. A document is an outlier if its distance exceeds the
    `confidence` quantile for normally distributed data. Small cohorts give unreliable estimates, so a cohort of n
    documents gets weight n^2 / (n^2 + `half_trust`^2) and its parent cohort gets the rest. Within the parent, each
    cohort counts as at most `half_trust` documents, so that one very large source cannot dominate the pooled estimate.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    support: float = 0.75
    confidence: float = 0.9999
    half_trust: float = 10


def evaluate_quality(
    df: DataFrame,
    text: str = "text",
    by: Sequence[str] = ("lang", "source"),
    rules: QualityRules = QualityRules(),
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add `COUNT_COLUMNS`, `base_failed`, `kept`, and the squared `distance` within the cohort defined by `by`.

    `word_chars` counts code points in words, `n_dup_lines` counts non-blank lines that duplicate an earlier line, and
    `n_repeat_words` counts words covered by a repeated word trigram. Null and empty texts have no words and fail.
    Documents that fail the base rules get a null distance and are excluded from the fit; duplicate rows each
    contribute to it. Null is treated as a regular language or source value. The parent cohort omits the last `by`
    column. Empty input produces empty output.
    """
    key_exprs = [f"string({quote(column)})" for column in by]
    cohort_key, parent_key = (
        f"to_json(cast({array(exprs)} AS array<string>))"
        for exprs in (key_exprs, key_exprs[:-1])
    )
    rows = nest_columns(
        df,
        keep,
        text=f"coalesce(string({quote(text)}), '')",
        own=cohort_key,
        pooled=parent_key,
    )
    failed_expr = f"n_words < {max(rules.min_words, 1)} OR 100 * n_repeat_words > {rules.max_repeat_percent} * n_words"
    stats = materialize(
        _compute_text_stats(rows).selectExpr(
            "*", f"{failed_expr} AS base_failed", f"{lot(rows)} AS lot"
        )
    )

    features = {
        f"x{i}": f"if(base_failed, NULL, {expr} / {scale}D)"
        for i, (expr, scale) in enumerate(FEATURES)
    }
    points = stats.selectExpr(
        "*", "own AS cohort", *(f"{expr} AS {name}" for name, expr in features.items())
    )
    eligible = materialize(
        points.where("NOT base_failed").select("own", "pooled", "lot", *features)
    )
    weights = sql(
        f"""
        SELECT own, pooled AS parent, 1 / (1 + pow({rules.half_trust}D / count(*), 2)) AS weight,
               1 / (1 + count(*) / {rules.half_trust}D) AS share
        FROM eligible GROUP BY ALL
        """,
        eligible=eligible,
    )
    weights = LookupTable(weights, ["own"])
    weighted_points = weights.attach_to(eligible, ["lot"], "inner").selectExpr(
        "stack(2, own, 1D, pooled, share) AS (cohort, mass)", "lot", *features
    )
    fit = robust_covariance.fit(
        materialize(weighted_points), len(FEATURES), rules.support
    )
    scored = fit.shrunk(weights.rows.withColumnRenamed("own", "cohort")).with_distance(
        points
    )
    threshold = robust_covariance.chi_square_quantile(rules.confidence, len(FEATURES))
    passed_expr = f"NOT base_failed AND distance <= {literal(threshold)}"
    return unnest_columns(
        scored, *COUNT_COLUMNS, "base_failed", kept=passed_expr, distance="distance"
    )


def _compute_text_stats(rows: DataFrame) -> DataFrame:
    """Replace `text` with `COUNT_COLUMNS` and `n_lines`.

    Repeated trigrams are found by sorting to avoid pairwise comparison. The first pass sorts integers that pack each
    trigram's hash and position; the second sorts the actual text of the few trigrams with a duplicate hash.
    """
    return sql(
        f"""
        WITH parts AS (
            SELECT * EXCEPT (text), regexp_extract_all(text, {literal(WORD_PATTERN)}, 0) AS words,
                   filter(split(text, '\\n'), line -> line RLIKE {literal(WORD_PATTERN)}) AS lines,
                   bigint(regexp_count(text, {literal(SYMBOL_PATTERN)})) AS n_symbols
            FROM rows
        ), hashed AS (
            SELECT * EXCEPT (lines), size(lines) AS n_lines,
                   bigint(size(lines) - size(array_distinct(lines))) AS n_dup_lines,
                   sort_array(transform(
                       slice(words, 3, size(words)),
                       (third, i) -> shiftleft(bigint(hash(words[i], words[i + 1], third)), 32) | i
                   )) AS marks
            FROM parts
        ), suspected AS (
            SELECT * EXCEPT (marks), sort_array(transform(
                filter(marks, (m, i) -> (m ^ get(marks, i - 1)) >> 32 = 0 OR (m ^ get(marks, i + 1)) >> 32 = 0),
                mark -> named_struct(
                    'phrase', concat_ws(' ', slice(words, int(mark & 2147483647) + 1, 3)), 'at', int(mark & 2147483647)
                )
            )) AS suspects
            FROM hashed
        )
        SELECT * EXCEPT (words, suspects), bigint(size(words)) AS n_words,
               bigint(length(concat_ws('', words))) AS word_chars,
               bigint(size(array_distinct(flatten(transform(
                   filter(suspects, (s, i) -> s.phrase IN (get(suspects, i - 1).phrase, get(suspects, i + 1).phrase)),
                   s -> array(s.at, s.at + 1, s.at + 2)
               ))))) AS n_repeat_words
        FROM suspected
        """,
        rows=rows,
    )
