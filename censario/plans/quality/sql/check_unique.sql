WITH pairs AS (
    SELECT id_municipio AS code, nombre FROM dim_municipio
    UNION
    SELECT cod_espazo, espazo FROM feed_poblacion
    WHERE cod_espazo IS NOT NULL AND espazo IS NOT NULL
)
SELECT nombre,
    count(DISTINCT code) AS n_codes,
    min(code) AS min_code,
    max(code) AS max_code,
    min(id_municipio) AS stored_code
FROM pairs LEFT JOIN dim_municipio USING (nombre)
GROUP BY nombre
HAVING n_codes > 1
