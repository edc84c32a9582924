"""DuckDB SQL implementations of the molecule jobs that need neither the MOL2 parser nor the neural network."""

DOCKING_SCORES_SQL = r"""
WITH parsed AS (
    SELECT line_no, trim(split_part(line_text, '_', 1), E' \t\r\n') AS mol_name,
           trim(split_part(line_text, ',', 5), E' \t\r\n') AS written, try_cast(written AS double) AS number
    FROM docking_lines WHERE contains(line_text, '_')
)
SELECT mol_name, arg_max(number, line_no) AS score, max(line_no) AS line_no, count(*) AS n_lines
FROM parsed
WHERE mol_name != '' AND regexp_full_match(written, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(number)
GROUP BY mol_name
"""

SCORE_TIERS_SQL = f"""
SELECT mol_name, score,
       CASE WHEN score < quantile_cont(score, 0.05) OVER () - 1e-9 THEN 10
            WHEN score < avg(score) OVER () - 1e-9 THEN 5 ELSE 1 END AS tier
FROM molecule_strings JOIN ({DOCKING_SCORES_SQL}) USING (mol_name) WHERE length(smiles) BETWEEN 1 AND 240
"""

STRING_ENCODING_SQL = """
WITH judged AS (
    SELECT *, coalesce(length(smiles), 0)::int AS n_chars,
           CASE WHEN n_chars = 0 THEN 'empty' WHEN n_chars > 240 THEN 'too_long' ELSE 'kept' END AS status
    FROM molecule_strings
), encoded AS (
    SELECT mol_name, list(coalesce(row_no, -1)::int ORDER BY place) AS channels,
           (count(*) FILTER (place <= n_chars AND row_no IS NULL))::int AS n_unknown
    FROM (SELECT *, unnest(generate_series(1, 240)) AS place FROM judged WHERE status = 'kept')
    LEFT JOIN (FROM model_weights WHERE tensor = 'symbols') ON token = substr(smiles, place, 1)
    GROUP BY mol_name
)
SELECT mol_name, n_chars, status, channels, n_unknown FROM judged LEFT JOIN encoded USING (mol_name)
"""
