"""Reference queries for the biopsy jobs in plain DuckDB SQL."""

from tallyforge.plans.biopsies import FEATURES

_COLUMNS = ", ".join(FEATURES)
_SAMPLES = f"""
samples AS (
    SELECT *, (diagnosis = 'M')::int AS label, count(*) OVER () AS n_samples,
           row_number() OVER (ORDER BY md5(sample_id::varchar)) AS draw
    FROM biopsies WHERE diagnosis IS NOT NULL AND {" AND ".join(f"isfinite({name})" for name in FEATURES)}
), cells AS (FROM samples UNPIVOT (x FOR feature IN ({_COLUMNS})))"""

CLASS_MOMENTS_SQL = f"""
WITH cells AS (
    SELECT if(diagnosis = 'M', 'positive', 'negative') AS own_class, feature AS name, x
    FROM biopsies UNPIVOT (x FOR feature IN ({_COLUMNS})) WHERE diagnosis IS NOT NULL AND isfinite(x)
), wanted AS (
    SELECT class_name, unnest({list(FEATURES)}) AS feature
    FROM (SELECT unnest(['positive', 'negative', 'all']) AS class_name)
)
SELECT class_name, feature, count(x) AS n, avg(x) AS mean_value, stddev_pop(x) AS std
FROM wanted LEFT JOIN cells ON name = feature AND class_name IN (own_class, 'all') GROUP BY ALL
"""

GINI_SPLITS_SQL = f"""
WITH {_SAMPLES}, sided AS (
    SELECT *, avg(x) OVER (PARTITION BY feature) AS threshold, x < threshold - 1e-9 AS is_below FROM cells
), scored AS (
    SELECT feature, max(threshold) AS threshold, count(*) FILTER (is_below) AS n_below,
           count(*) FILTER (NOT is_below) AS n_above,
           avg(label) FILTER (is_below) AS p, avg(label) FILTER (NOT is_below) AS q,
           (n_below * (1 - p * p - (1 - p) ** 2) + n_above * (1 - q * q - (1 - q) ** 2)) / count(*) AS gini
    FROM sided GROUP BY feature
)
SELECT * EXCLUDE (p, q), CASE WHEN gini IS NOT NULL THEN row_number() OVER (
    ORDER BY round(gini, 12) NULLS LAST, list_position({list(FEATURES)}, feature)) END::int AS place
FROM scored
"""

NAIVE_BAYES_SQL = f"""
WITH {_SAMPLES}, fitted AS (
    SELECT label AS class, feature, avg(x) AS mean, greatest(var_pop(x), 1e-9) AS variance
    FROM cells WHERE draw > ceil(n_samples / 4) GROUP BY ALL
)
SELECT sample_id, label,
       CASE WHEN count(DISTINCT class) = 2
            THEN sum((1 - 2 * class) * (ln(variance) + (x - mean) ** 2 / variance) / 2) END AS log_odds,
       (log_odds > 0)::int AS predicted
FROM cells LEFT JOIN fitted USING (feature) WHERE draw <= ceil(n_samples / 4) GROUP BY sample_id, label
"""

NEIGHBOUR_VOTE_SQL = f"""
WITH {_SAMPLES}, split AS (SELECT *, if(draw <= ceil(n_samples / 5), 'test', 'train') AS subset FROM samples),
nearest AS (
    SELECT a.sample_id, min_by({{'id': b.sample_id, 'label': b.label}}, (
        round({" + ".join(f"(a.{name} - b.{name}) ** 2" for name in FEATURES)}, 9), b.sample_id), 3) AS found
    FROM split AS a JOIN split AS b ON b.subset = 'train' AND a.sample_id != b.sample_id GROUP BY a.sample_id
)
SELECT sample_id, subset, label, coalesce([other.id FOR other IN found], []) AS neighbours,
       (list_avg([other.label FOR other IN found]) > 0.5)::int AS predicted
FROM split LEFT JOIN nearest USING (sample_id)
"""
