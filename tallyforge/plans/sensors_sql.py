"""DuckDB SQL reference queries for the motion-study jobs."""

_SENSOR_FILE_CTES = r"""
trimmed AS (SELECT *, trim(line_text, E' \t\r\n') AS entry FROM sensor_lines),
ids AS (
    SELECT study_id, subset, line_no, file_kind, try_cast(entry AS int) AS id
    FROM trimmed WHERE regexp_full_match(entry, '\d{1,9}')
), outcomes AS (SELECT study_id, subset, line_no, id AS activity_id FROM ids WHERE file_kind = 'y'),
subjects AS (SELECT study_id, subset, line_no, id AS subject_id FROM ids WHERE file_kind = 'subject'),
activities AS (
    SELECT study_id, try_cast(regexp_extract(entry, '^\d+') AS int) AS activity_id,
           arg_max(regexp_replace(entry, '^\d+[ \t\r\n]+', ''), line_no) AS activity
    FROM trimmed WHERE file_kind = 'activity_labels' AND regexp_matches(entry, '^\d{1,9}[ \t\r\n]') GROUP BY ALL
), numeric_lines AS (
    SELECT study_id, subset, line_no, file_kind, try_cast(tokens AS double[]) AS numbers
    FROM (SELECT *, regexp_split_to_array(entry, '[ \t\r\n]+') AS tokens FROM trimmed)
    WHERE list_bool_and([regexp_full_match(t, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                         AND isfinite(try_cast(t AS double)) FOR t IN tokens])
)"""

FEATURE_TABLE_SQL = f"""
WITH {_SENSOR_FILE_CTES}
SELECT study_id, subset, line_no, numbers AS features, activity_id, activity, subject_id
FROM numeric_lines LEFT JOIN outcomes USING (study_id, subset, line_no)
LEFT JOIN subjects USING (study_id, subset, line_no) LEFT JOIN activities USING (study_id, activity_id)
WHERE file_kind = 'X' AND len(numbers) = 24
"""

WINDOW_TENSORS_SQL = f"""
WITH {_SENSOR_FILE_CTES}, stacked AS (
    SELECT study_id, subset, line_no, list(numbers ORDER BY file_kind) AS channels FROM numeric_lines
    WHERE regexp_full_match(file_kind, 'body_(acc|gyro)_[xyz]') AND len(numbers) = 32
    GROUP BY ALL HAVING count(*) = 6
), windows AS (
    SELECT study_id, subset, line_no,
           [[channel[step]::float FOR channel IN channels] FOR step IN generate_series(1, 32)] AS signal,
           CASE WHEN activity IS NOT NULL THEN activity_id END AS activity_id
    FROM stacked LEFT JOIN outcomes USING (study_id, subset, line_no)
    LEFT JOIN activities USING (study_id, activity_id)
), classes AS (
    SELECT coalesce(list_sort(list_distinct(list(activity_id))), []) AS seen FROM windows WHERE subset = 'train'
)
SELECT windows.*, [if(class = activity_id, 1, 0) FOR class IN seen] AS target FROM windows, classes
"""

CLASS_BALANCE_SQL = f"""
WITH {_SENSOR_FILE_CTES}
SELECT subset, coalesce(activities.activity, 'unknown') AS activity, count(*) AS n_windows,
       count(*) / sum(count(*)) OVER (PARTITION BY subset) AS window_share,
       count(DISTINCT (study_id, subject_id)) FILTER (subject_id IS NOT NULL) AS n_subjects
FROM outcomes LEFT JOIN subjects USING (study_id, subset, line_no) LEFT JOIN activities USING (study_id, activity_id)
GROUP BY 1, 2
"""

CONFUSION_REPORT_SQL = f"""
WITH cells AS (
    SELECT study_id, subset, line_no, activity_id, unnest(features) AS x, unnest(range(24)) AS feature
    FROM ({FEATURE_TABLE_SQL}) WHERE activity IS NOT NULL
), fitted AS (
    SELECT activity_id AS class, feature, avg(x) AS mean, greatest(var_pop(x), 1e-9) AS variance
    FROM cells WHERE subset = 'train' GROUP BY ALL
), costs AS (
    SELECT study_id, line_no, activity_id, class, sum(ln(variance) + (x - mean) ** 2 / variance) AS cost
    FROM cells JOIN fitted USING (feature) WHERE subset = 'test' GROUP BY ALL
), tested AS (
    SELECT study_id, line_no, activity_id AS truth, first(class ORDER BY cost, class) AS choice
    FROM costs GROUP BY ALL
), classes AS (
    SELECT id, count(*) FILTER (truth = id AND choice = id) AS n_right, count(*) FILTER (truth = id) AS n_true,
           if(n_true > 0, n_right / n_true, 0) AS recall,
           2 * n_right / (n_true + count(*) FILTER (choice = id)) AS f1
    FROM (SELECT truth AS id FROM tested UNION SELECT choice FROM tested), tested GROUP BY id
)
SELECT a.id AS actual_id, b.id AS predicted_id,
       (SELECT count(*) FROM tested WHERE truth = a.id AND choice = b.id) AS n, a.recall, a.f1,
       (SELECT avg((truth = choice)::int) FROM tested) AS accuracy, (SELECT avg(f1) FROM classes) AS macro_f1
FROM classes AS a, classes AS b
"""
