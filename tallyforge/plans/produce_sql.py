"""DuckDB SQL reference queries for the produce jobs."""

_MEASURE_COLUMNS = """average_price, total_volume, plu_4046, plu_4225, plu_4770, total_bags, small_bags, large_bags,
    xlarge_bags"""
_MONTH_NUMBER_EXPR = r"CASE WHEN regexp_full_match(week_date, '\d{4}-\d\d-\d\d') THEN month(try_cast(week_date AS date)) END"
_MONTH_LABELS = "['JAN', 'FEB', 'MARCH', 'APRIL', 'MAY', 'JUNE', 'JULY', 'AUG', 'SEPT', 'OCT', 'NOV', 'DEC']"
_REPORTS_SUBQUERY = f"""(
    SELECT *, CASE WHEN isfinite(average_price) THEN average_price END AS price,
           CASE WHEN isfinite(total_volume) THEN total_volume END AS sold, {_MONTH_NUMBER_EXPR} AS month_of_year
    FROM produce_prices
)"""

MARKET_REPORT_SQL = f"""
SELECT sale_year, kind, count(*) AS n_rows, coalesce(sum(sold), 0) AS volume, min(price) AS min_price,
       max(price) AS max_price, avg(price) AS mean_price, median(price) AS median_price
FROM {_REPORTS_SUBQUERY} WHERE sale_year IS NOT NULL AND kind IS NOT NULL GROUP BY ALL
"""

DESCRIBE_SQL = f"""
WITH cells AS (
    SELECT column_name, CASE WHEN isfinite(raw) THEN raw END AS x
    FROM (SELECT sale_year::double AS sale_year, {_MEASURE_COLUMNS} FROM produce_prices)
    UNPIVOT INCLUDE NULLS (raw FOR column_name IN (sale_year, {_MEASURE_COLUMNS}))
)
SELECT column_name, if(column_name = 'sale_year', 'int', 'double') AS data_type, count(x) AS n,
       count(*) - count(x) AS n_missing, avg(x) AS mean_value, stddev_samp(x) AS std, min(x) AS min_value,
       quantile_cont(x, 0.25) AS p25, median(x) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max_value
FROM cells GROUP BY column_name
"""

HEAD_TAIL_SQL = f"""
WITH placed AS (
    SELECT row_number() OVER (ORDER BY sale_year NULLS LAST, market NULLS LAST, price DESC NULLS LAST, obs_id)
               AS place,
           obs_id, sale_year, market, price AS average_price
    FROM {_REPORTS_SUBQUERY}
)
SELECT 'head' AS side, * FROM placed WHERE place <= 5
UNION ALL
SELECT 'tail', * FROM placed WHERE place > (SELECT count(*) FROM placed) - 5
"""

BAG_MISMATCHES_SQL = """
SELECT obs_id, market, total_bags,
       if(isfinite(small_bags), small_bags, 0) + if(isfinite(large_bags), large_bags, 0)
           + if(isfinite(xlarge_bags), xlarge_bags, 0) AS bag_sum,
       abs(bag_sum - total_bags) AS gap
FROM produce_prices WHERE isfinite(total_bags) AND gap > 1
"""

MONTHLY_PROFILE_SQL = f"""
SELECT coalesce(month_of_year, 0)::int AS month_no, {_MONTH_LABELS}[month_of_year] AS month_label, count(*) AS n_rows,
       avg(price) AS mean_price, coalesce(sum(sold), 0) AS volume
FROM {_REPORTS_SUBQUERY} GROUP BY month_of_year
"""

PRICE_DENSITY_SQL = """
WITH prices AS (SELECT average_price AS x FROM produce_prices WHERE isfinite(average_price)),
spread AS (
    SELECT stddev_samp(x) * pow(count(*), -0.2) AS h, min(x) AS lowest, max(x) AS highest
    FROM prices HAVING min(x) < max(x)
), grid AS (
    SELECT point_no, h, lowest - 3 * h + point_no * (highest - lowest + 6 * h) / 199 AS price
    FROM (SELECT *, unnest(range(200)) AS point_no FROM spread)
), curve AS (
    SELECT *, (SELECT avg(exp(-pow((price - x) / h, 2) / 2)) FROM prices) / (h * sqrt(2 * pi())) AS height FROM grid
)
SELECT point_no::int AS point_no, price, if(height < 1e-12, 0, height) AS density, h AS bandwidth FROM curve
"""

PRICE_BOXES_SQL = f"""
WITH boxes AS (
    SELECT kind, quantile_cont(price, 0.25) AS q1, median(price) AS q2, quantile_cont(price, 0.75) AS q3
    FROM {_REPORTS_SUBQUERY} GROUP BY kind
), judged AS (
    SELECT *, price BETWEEN q1 - 1.5 * (q3 - q1) - 1e-9 AND q3 + 1.5 * (q3 - q1) + 1e-9 AS inside
    FROM {_REPORTS_SUBQUERY} JOIN boxes USING (kind) WHERE price IS NOT NULL
)
SELECT kind, count(*) AS n, q1, q2, q3, min(price) FILTER (inside) AS whisker_low,
       max(price) FILTER (inside) AS whisker_high, count(*) FILTER (NOT inside) AS n_outside
FROM judged GROUP BY ALL
"""

PRICE_LETTER_VALUES_SQL = f"""
WITH sorted AS (
    SELECT sale_year, count(*) AS n, list(price ORDER BY price) AS xs
    FROM {_REPORTS_SUBQUERY} WHERE sale_year IS NOT NULL AND price IS NOT NULL GROUP BY sale_year
), positions AS (
    SELECT *, 1 / pow(2, depth + 1) AS tail_share, tail_share * (n - 1) + 1 AS a, n + 1 - a AS b
    FROM (SELECT *, unnest(generate_series(1, greatest(floor(log2(n))::int - 3, 1))) AS depth FROM sorted)
)
SELECT sale_year, depth::int AS depth, n, tail_share,
       xs[floor(a)::int] + (a - floor(a)) * (xs[ceil(a)::int] - xs[floor(a)::int]) AS low,
       xs[floor(b)::int] + (b - floor(b)) * (xs[ceil(b)::int] - xs[floor(b)::int]) AS high
FROM positions
"""

AMOUNT_CORRELATIONS_SQL = f"""
WITH cells AS (
    SELECT obs_id, name, x FROM produce_prices UNPIVOT INCLUDE NULLS (x FOR name IN ({_MEASURE_COLUMNS}))
), paired AS (
    SELECT a.name AS col_a, b.name AS col_b, isfinite(a.x) AND isfinite(b.x) AS complete,
           CASE WHEN complete THEN a.x END AS u, CASE WHEN complete THEN b.x END AS v
    FROM cells AS a JOIN cells AS b ON a.obs_id = b.obs_id AND a.name < b.name
), ranked AS (
    SELECT *, (rank() OVER by_u + count(*) OVER by_u) / 2 AS u_rank,
           (rank() OVER by_v + count(*) OVER by_v) / 2 AS v_rank
    FROM paired
    WINDOW by_u AS (PARTITION BY col_a, col_b ORDER BY u), by_v AS (PARTITION BY col_a, col_b ORDER BY v)
)
SELECT col_a, col_b, count(u) AS n,
       CASE WHEN min(u) < max(u) AND min(v) < max(v) THEN corr(u, v) END AS pearson,
       CASE WHEN min(u) < max(u) AND min(v) < max(v) THEN corr(u_rank, v_rank) FILTER (complete) END AS spearman
FROM ranked GROUP BY col_a, col_b
"""

_VOLUME_COLUMNS = (
    "total_volume",
    "plu_4046",
    "plu_4225",
    "plu_4770",
    "small_bags",
    "large_bags",
    "xlarge_bags",
)
_SCALED_VOLUMES_SQL = ", ".join(
    f"({column} - (SELECT avg({column}) FROM train)) / (SELECT if(min({column}) < max({column}), stddev_pop({column}), 1) FROM train)"
    for column in _VOLUME_COLUMNS
)

PRICE_FEATURES_SQL = f"""
WITH usable AS (
    SELECT *, {_MONTH_LABELS}[month_of_year] AS month_name, count(*) OVER () AS n,
           row_number() OVER (ORDER BY md5(obs_id::varchar)) AS place, (3 * n + 9) // 10 AS n_test,
           CASE WHEN place <= n_test THEN 'test'
                WHEN place <= n_test + (n - n_test + 4) // 5 THEN 'val' ELSE 'train' END AS subset
    FROM {_REPORTS_SUBQUERY}
    WHERE market IN ('California', 'GreatLakes', 'Midsouth', 'Northeast', 'Plains', 'Southeast', 'SouthCentral',
                     'West')
      AND kind IN ('conventional', 'organic') AND month_of_year IS NOT NULL AND sale_year IS NOT NULL
      AND price IS NOT NULL AND {" AND ".join(f"isfinite({column})" for column in _VOLUME_COLUMNS)}
), train AS (FROM usable WHERE subset = 'train'),
levels AS (
    SELECT list_sort(list(DISTINCT sale_year::varchar))[2:] AS all_years,
           list_sort(list(DISTINCT market))[2:] AS all_markets,
           list_sort(list(DISTINCT month_name))[2:] AS all_months
    FROM usable
)
SELECT obs_id, subset,
       [{_SCALED_VOLUMES_SQL}, (kind = 'organic')::double]
           || [(level = sale_year::varchar)::double FOR level IN all_years]
           || [(level = market)::double FOR level IN all_markets]
           || [(level = month_name)::double FOR level IN all_months] AS features,
       average_price
FROM usable, levels
"""
