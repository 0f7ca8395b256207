WITH lines AS (
    SELECT 'feed_poblacion' AS feed, * FROM feed_poblacion
    UNION ALL BY NAME SELECT 'feed_nacimientos' AS feed, * FROM feed_nacimientos
    UNION ALL BY NAME SELECT 'feed_defunciones' AS feed, * FROM feed_defunciones
    UNION ALL BY NAME SELECT 'feed_edad' AS feed, * FROM feed_edad
    UNION ALL BY NAME SELECT 'feed_lugar' AS feed, * FROM feed_lugar
),
checked AS (FROM lines WHERE feed = 'feed_poblacion' OR tempo >= 2000),
broken AS (
    SELECT feed, 'tempo' AS column_name, tempo::VARCHAR AS bad_value
    FROM checked WHERE tempo NOT BETWEEN 2002 AND 2025
    UNION ALL
    SELECT feed, 'cod_espazo', cod_espazo::VARCHAR
    FROM checked WHERE cod_espazo NOT IN (SELECT id_municipio FROM dim_municipio)
    UNION ALL
    SELECT feed, 'sexo', sexo
    FROM checked WHERE sexo NOT IN ('Homes', 'Mulleres', 'Total')
    UNION ALL
    SELECT feed, 'grupo_idade', grupo_idade
    FROM checked WHERE grupo_idade NOT IN (SELECT rango FROM dim_grupo_edad)
)
SELECT *, count(*) AS n_lines FROM broken WHERE bad_value IS NOT NULL GROUP BY ALL
