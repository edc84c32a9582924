"""Reference query for exact nearest neighbour search in plain DuckDB SQL."""

NEAREST_NEIGHBOURS_SQL = """
WITH usable AS (
    SELECT vec_id, label, embedding::double[] AS v FROM embeddings
    WHERE len(embedding) > 0 AND len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), measured AS (
    SELECT a.vec_id, b.vec_id AS neighbour_id, list_distance(a.v, b.v) AS distance, b.label AS neighbour_label
    FROM usable AS a JOIN usable AS b ON len(a.v) = len(b.v) AND a.vec_id != b.vec_id
)
SELECT vec_id, row_number() OVER (PARTITION BY vec_id ORDER BY round(distance ** 2, 9), neighbour_id)::int AS place,
       neighbour_id, distance, neighbour_label
FROM measured QUALIFY place <= 3
"""
