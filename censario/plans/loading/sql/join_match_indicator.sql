WITH lines AS (
    SELECT 'feed_poblacion' AS feed, tempo, cod_espazo FROM feed_poblacion WHERE tempo IS NOT NULL
    UNION ALL SELECT 'feed_nacimientos', tempo, cod_espazo FROM feed_nacimientos WHERE tempo >= 2000
    UNION ALL SELECT 'feed_defunciones', tempo, cod_espazo FROM feed_defunciones WHERE tempo >= 2000
    UNION ALL SELECT 'feed_edad', tempo, cod_espazo FROM feed_edad WHERE tempo >= 2000
),
stored AS (
    SELECT 'feed_poblacion' AS source, id_fecha, id_municipio FROM fact_poblacion
    UNION ALL SELECT 'feed_nacimientos', id_fecha, id_municipio FROM fact_nacimientos
    UNION ALL SELECT 'feed_defunciones', id_fecha, id_municipio FROM fact_defunciones
    UNION ALL SELECT 'feed_edad', id_fecha, id_municipio FROM fact_poblacion_edad
)
SELECT feed, tempo, cod_espazo, n_lines,
    count(source) AS n_stored,
    if(count(source) > 0, 'both', 'left_only') AS match_tag
FROM (SELECT *, count(*) AS n_lines FROM lines WHERE cod_espazo IS NOT NULL GROUP BY ALL)
LEFT JOIN (FROM stored WHERE dayofyear(id_fecha) = 1)
    ON source = feed AND id_municipio = cod_espazo AND year(id_fecha) = tempo
GROUP BY feed, tempo, cod_espazo, n_lines
