"""DuckDB SQL reference queries for the passenger jobs."""

_PEOPLE_CTE = """
people AS (
    SELECT * REPLACE (CASE WHEN isfinite(age) THEN age END AS age),
           if(ticket IS NULL, 1, count(*) OVER (PARTITION BY subset, ticket)) AS shared_with,
           (shared_with > 1)::int AS shared_ticket,
           CASE WHEN isfinite(fare) THEN fare / shared_with END AS price,
           sibsp + parch AS family_size,
           CASE WHEN family_size >= 4 THEN 4 WHEN family_size >= 2 THEN 3
                WHEN family_size >= 0 THEN family_size + 1 END AS family_rank,
           ['Single', 'OneFM', 'SmallF', 'MedF'][family_rank] AS family_group,
           string_split(string_split(full_name, ', ')[2], '.')[1] AS title
    FROM passengers
)"""

_PEER_SOURCE_SQL = """
    people AS peer WHERE peer.subset = 'train' AND peer.sex = p.sex AND peer.pclass = p.pclass
    AND (p.age IS NULL OR peer.age BETWEEN p.age - 10 AND p.age + 10)"""


def _build_imputation_sql(column: str, fill_value_sql: str) -> str:
    return f"""
    SELECT passenger_id, {column}, NULL::bigint AS n_peers FROM people WHERE {column} IS NOT NULL
    UNION ALL
    SELECT passenger_id, ({fill_value_sql}), (SELECT count(peer.{column}) FROM {_PEER_SOURCE_SQL})
    FROM people AS p WHERE {column} IS NULL"""


def _build_mode_imputation_sql(column: str) -> str:
    donors_sql = f"{_PEER_SOURCE_SQL} AND peer.{column} IS NOT NULL"
    return _build_imputation_sql(
        column,
        f"SELECT peer.{column} FROM {donors_sql} GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1",
    )


_IMPUTED_PRICES_SQL = _build_imputation_sql(
    "price", f"SELECT median(peer.price) FROM {_PEER_SOURCE_SQL}"
)
_IMPUTED_AGES_SQL = """
    SELECT passenger_id, title,
           coalesce(p.age, (
               SELECT median(peer.age) FROM people AS peer
               WHERE peer.subset = 'train' AND peer.sex = p.sex AND peer.pclass = p.pclass
                 AND (p.basis = 'class' OR peer.title = p.title)
           )) AS age,
           basis
    FROM (
        SELECT *, CASE WHEN age IS NOT NULL THEN 'given'
                       WHEN count(title) FILTER (subset = 'train' AND survived IS NOT NULL)
                           OVER (PARTITION BY title) > 30 THEN 'title'
                       ELSE 'class' END AS basis
        FROM people
    ) AS p"""

GROUP_FEATURES_SQL = f"""
WITH {_PEOPLE_CTE} SELECT passenger_id, shared_with, shared_ticket, price, family_size, family_group FROM people
"""

PORT_IMPUTATION_SQL = f"WITH {_PEOPLE_CTE} {_build_mode_imputation_sql('embarked')}"

PRICE_IMPUTATION_SQL = f"WITH {_PEOPLE_CTE} {_IMPUTED_PRICES_SQL}"

AGE_IMPUTATION_SQL = f"WITH {_PEOPLE_CTE} {_IMPUTED_AGES_SQL}"

IMPUTATION_PEERS_SQL = f"""
WITH {_PEOPLE_CTE}, gaps AS (
    SELECT column_name, sex, pclass, age, min(passenger_id) AS passenger_id, count(*) AS n_passengers
    FROM people, (VALUES ('embarked'), ('fare')) AS columns(column_name)
    WHERE if(column_name = 'fare', isfinite(fare) IS NOT TRUE, embarked IS NULL) GROUP BY ALL
)
SELECT column_name, p.passenger_id, peer.passenger_id AS peer_id, n_passengers, peer.age - p.age AS age_gap
FROM gaps AS p, {_PEER_SOURCE_SQL} AND if(column_name = 'fare', isfinite(peer.fare), peer.embarked IS NOT NULL)
"""

# All feature table columns except `stage`, which is randomly assigned.
MODEL_FEATURES_SQL = f"""
WITH {_PEOPLE_CTE}, ages AS ({_IMPUTED_AGES_SQL}), prices AS ({_IMPUTED_PRICES_SQL}), ports AS ({_build_mode_imputation_sql("embarked")}),
families AS ({_build_mode_imputation_sql("family_rank")})
SELECT passenger_id, CASE WHEN subset = 'train' AND survived IN (0, 1) THEN survived END AS label,
       CASE sex WHEN 'female' THEN 0 WHEN 'male' THEN 1 END AS sex, ages.age, shared_ticket, prices.price,
       if(pclass = 3, 1, 0) AS pclass_3, if(pclass = 2, 1, 0) AS pclass_2, if(pclass = 1, 1, 0) AS pclass_1,
       if(ports.embarked = 'C', 1, 0) AS embarked_c, if(ports.embarked = 'Q', 1, 0) AS embarked_q,
       if(ports.embarked = 'S', 1, 0) AS embarked_s,
       if(families.family_rank = 1, 1, 0) AS family_single, if(families.family_rank = 2, 1, 0) AS family_onefm,
       if(families.family_rank = 3, 1, 0) AS family_smallf, if(families.family_rank = 4, 1, 0) AS family_medf
FROM people JOIN ages USING (passenger_id) JOIN prices USING (passenger_id) JOIN ports USING (passenger_id)
JOIN families USING (passenger_id)
"""

MISSING_REPORT_SQL = """
WITH cells AS (
    FROM (
        SELECT COLUMNS(*)::varchar
        FROM (SELECT * REPLACE (if(isfinite(age), age, NULL) AS age, if(isfinite(fare), fare, NULL) AS fare)
              FROM passengers)
    ) UNPIVOT INCLUDE NULLS (
        x FOR column_name IN (pclass, full_name, sex, age, sibsp, parch, ticket, fare, cabin, embarked))
), counted AS (
    SELECT column_name,
           count(*) FILTER (subset = 'train' AND x IS NULL) AS train_missing,
           avg((x IS NULL)::int) FILTER (subset = 'train') AS train_share,
           count(*) FILTER (subset = 'test' AND x IS NULL) AS test_missing,
           avg((x IS NULL)::int) FILTER (subset = 'test') AS test_share
    FROM cells GROUP BY column_name
)
SELECT *, CASE WHEN train_share >= 0.25 THEN 'drop'
               WHEN train_missing + test_missing = 0 OR column_name IN ('full_name', 'ticket', 'cabin') THEN 'keep'
               WHEN column_name IN ('sex', 'embarked') THEN 'mode' ELSE 'median' END AS treatment
FROM counted
"""

SURVIVAL_RATES_SQL = f"""
WITH {_PEOPLE_CTE},
labelled AS (SELECT COLUMNS(*)::varchar, 'all' AS "all" FROM people WHERE subset = 'train' AND survived IN (0, 1))
SELECT feature, feature_value, count(*) AS n, count(*) FILTER (survived = '1') AS n_survived,
       n_survived / n AS rate, n / (SELECT count(*) FROM labelled) AS row_share
FROM labelled UNPIVOT (feature_value FOR feature IN (
    "all", pclass, sex, sibsp, parch, embarked, shared_ticket, shared_with, family_size, family_group))
GROUP BY feature, feature_value
"""

SURVIVAL_HISTOGRAMS_SQL = """
WITH cells AS (
    FROM passengers UNPIVOT (x FOR feature IN (age, fare))
    WHERE subset = 'train' AND survived IN (0, 1) AND sex IS NOT NULL AND isfinite(x) AND x >= 0
), scales AS (
    SELECT feature, CASE WHEN count(*) > 2 AND min(x) < max(x) THEN skewness(x) END AS skew,
           coalesce(skew > 2 OR skew <= -2, false) AS log_scale
    FROM cells GROUP BY feature
)
SELECT feature, sex, survived, floor(if(log_scale, 10 * log10(x + 1) + 1e-9, x))::bigint AS bin_no,
       count(*) AS n, skew, log_scale
FROM cells JOIN scales USING (feature) GROUP BY ALL
"""

OUTLIERS_SQL = """
WITH cells AS (
    FROM (SELECT passenger_id, age, fare, sibsp::double AS sibsp, parch::double AS parch
          FROM passengers WHERE subset = 'train')
    UNPIVOT (observed FOR column_name IN (age, fare, sibsp, parch)) WHERE isfinite(observed)
), quartiles AS (
    SELECT column_name, quantile_cont(observed, 0.25) AS q1, quantile_cont(observed, 0.75) AS q3
    FROM cells GROUP BY column_name
)
SELECT column_name, passenger_id, observed, q1 - 1.5 * (q3 - q1) AS low_fence, q3 + 1.5 * (q3 - q1) AS high_fence
FROM cells JOIN quartiles USING (column_name) WHERE observed NOT BETWEEN low_fence - 1e-9 AND high_fence + 1e-9
"""
