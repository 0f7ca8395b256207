WITH RECURSIVE pairs AS (
    SELECT cod_espazo AS code, espazo AS name FROM feed_poblacion WHERE cod_espazo IS NOT NULL
    UNION
    SELECT id_municipio, nombre FROM dim_municipio
),
links AS (
    SELECT DISTINCT a.code AS source, b.code AS target
    FROM pairs AS a JOIN pairs AS b USING (name)
    WHERE name <> ''
),
reachable(code, other) AS (
    SELECT DISTINCT code, code FROM pairs
    UNION
    SELECT code, target FROM reachable JOIN links ON other = source
)
SELECT code AS cod_espazo,
    min(other) AS group_code,
    count(*) AS n_codes,
    min(id_municipio) AS current_code
FROM reachable LEFT JOIN dim_municipio ON other = id_municipio
GROUP BY code
