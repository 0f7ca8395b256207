WITH candidates AS (
    SELECT cod_espazo, first(espazo ORDER BY recibido, id_fila) AS nombre
    FROM feed_poblacion
    WHERE cod_espazo IS NOT NULL
        AND cod_espazo NOT IN (SELECT id_municipio FROM dim_municipio)
        AND length(espazo) <= 100
    GROUP BY cod_espazo
)
SELECT id_municipio, nombre, false AS is_new FROM dim_municipio
UNION ALL
SELECT min(cod_espazo), nombre, true
FROM candidates ANTI JOIN dim_municipio USING (nombre)
GROUP BY nombre
