WITH lines AS (
    SELECT 'feed_poblacion' AS feed, * FROM feed_poblacion
    UNION ALL BY NAME SELECT 'feed_nacimientos' AS feed, * FROM feed_nacimientos
    UNION ALL BY NAME SELECT 'feed_defunciones' AS feed, * FROM feed_defunciones
    UNION ALL BY NAME SELECT 'feed_edad' AS feed, * FROM feed_edad
    UNION ALL BY NAME SELECT 'feed_lugar' AS feed, * FROM feed_lugar
)
SELECT feed, recibido::DATE AS received_on,
    count(*) AS n_lines,
    count(*) FILTER (dato_n IS NULL OR isnan(dato_n)) AS n_missing,
    count(*) - count(id_municipio) AS n_unknown_place
FROM lines LEFT JOIN dim_municipio ON cod_espazo = id_municipio
GROUP BY feed, received_on
