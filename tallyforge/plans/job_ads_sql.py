"""DuckDB SQL implementations of the job ad audits."""

COLUMN_AUDIT_SQL = """
SELECT subset, column_name, count(*) AS n_rows, count(*) - count(x) AS n_null, count(DISTINCT x) AS n_distinct,
       CASE WHEN NOT regexp_matches(column_name, '_id_|^row_index|^label$') THEN max(length(x))::int END
           AS max_length,
       max_length >= 100 AS is_long
FROM (SELECT COLUMNS(*)::varchar FROM job_ad_pairs)
UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(* EXCLUDE (pair_id, subset))))
GROUP BY subset, column_name
"""


def _id_lists(name: str, other: str) -> str:
    return f"""
    SELECT subset, '{name}' AS id_name, list_sort(list_distinct(list({name}_title_en))) AS titles,
           list_sort(list_distinct(list({name}_description_en))) AS descriptions,
           count(*) FILTER ({name}_title_en = {name}_description_en AND {other}_title_en != {other}_description_en)
               AS n_violations
    FROM job_ad_pairs GROUP BY subset"""


KEY_AUDIT_SQL = f"""
SELECT subset, id_name, len(titles) AS n_title, len(descriptions) AS n_description,
       len(list_intersect(titles, descriptions)) AS n_both,
       len([id FOR id, place IN titles IF id = descriptions[place]]) AS n_same_place,
       titles = descriptions AS all_equal, n_violations
FROM ({_id_lists("job_id", "row_index")} UNION ALL {_id_lists("row_index", "job_id")})
"""

LENGTH_PROFILE_SQL = """
WITH measured AS (
    SELECT subset, count(*) AS n_pairs, avg(if(label = 1, 1, 0)) AS same_share, count(x) AS n,
           avg(x) AS mean_length, stddev_samp(x) AS std_length, min(x) AS min_length,
           quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75,
           quantile_cont(x, 0.9) AS p90, max(x) AS max_length,
           count(*) FILTER (x < 128) AS a, count(*) FILTER (x <= 128) AS b,
           count(*) FILTER (x < 1000) AS c, count(*) FILTER (x <= 1000) AS d
    FROM (SELECT *, length(description_en)::int AS x FROM job_ad_pairs) GROUP BY subset
)
SELECT * EXCLUDE (a, b, c, d), (a + b + (b > a)::int) * 50 / nullif(n, 0) AS rank_128,
       (c + d + (d > c)::int) * 50 / nullif(n, 0) AS rank_1000
FROM measured
"""
