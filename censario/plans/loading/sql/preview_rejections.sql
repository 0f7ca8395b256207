WITH lines AS (
    SELECT 'feed_poblacion' AS feed, * FROM feed_poblacion
    UNION ALL BY NAME SELECT 'feed_nacimientos' AS feed, * FROM feed_nacimientos
    UNION ALL BY NAME SELECT 'feed_defunciones' AS feed, * FROM feed_defunciones
    UNION ALL BY NAME SELECT 'feed_edad' AS feed, * FROM feed_edad
    UNION ALL BY NAME SELECT 'feed_lugar' AS feed, * FROM feed_lugar
),
offered AS (
    FROM lines WHERE if(feed = 'feed_poblacion', NOT isnan(dato_n), tempo IS NULL OR tempo >= 2000)
)
SELECT feed,
    CASE
        WHEN tempo IS NULL OR cod_espazo IS NULL OR sexo IS NULL THEN 'missing_key'
        WHEN feed IN ('feed_edad', 'feed_lugar') AND coalesce(grupo_idade, lugar_nacemento) IS NULL
            THEN 'missing_label'
        WHEN length(grupo_idade) > 20 OR length(lugar_nacemento) > 100 THEN 'label_too_long'
        WHEN tempo NOT BETWEEN 2002 AND 2025 THEN 'year_outside_calendar'
        WHEN sexo NOT IN ('Homes', 'Mulleres', 'Total') THEN 'unknown_sex'
        WHEN NOT isnan(dato_n) AND abs(dato_n) > 2147483647 THEN 'value_out_of_range'
        WHEN id_municipio IS NULL THEN 'unknown_municipality'
    END AS reason,
    count(*) AS n_lines,
    count(DISTINCT id_descarga) AS n_downloads,
    max(recibido) AS last_received
FROM offered LEFT JOIN dim_municipio ON cod_espazo = id_municipio
WHERE reason IS NOT NULL
GROUP BY feed, reason
