WITH lines AS (
    SELECT 'feed_poblacion' AS feed, * FROM feed_poblacion
    UNION ALL BY NAME SELECT 'feed_nacimientos' AS feed, * FROM feed_nacimientos
    UNION ALL BY NAME SELECT 'feed_defunciones' AS feed, * FROM feed_defunciones
    UNION ALL BY NAME SELECT 'feed_edad' AS feed, * FROM feed_edad
    UNION ALL BY NAME SELECT 'feed_lugar' AS feed, * FROM feed_lugar
)
SELECT feed, id_fila, id_descarga,
    concat_ws(',',
        if(tempo IS NULL, 'tempo', NULL),
        if(cod_espazo IS NULL, 'cod_espazo', NULL),
        if(sexo IS NULL, 'sexo', NULL),
        if(feed = 'feed_edad' AND grupo_idade IS NULL, 'grupo_idade', NULL),
        if(feed = 'feed_lugar' AND lugar_nacemento IS NULL, 'lugar_nacemento', NULL)
    ) AS null_columns,
    count(*) AS n_copies
FROM lines
WHERE null_columns <> ''
GROUP BY ALL
