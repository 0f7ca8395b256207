WITH lines AS (
    SELECT 'feed_poblacion' AS feed, * FROM feed_poblacion
    UNION ALL BY NAME SELECT 'feed_nacimientos' AS feed, * FROM feed_nacimientos
    UNION ALL BY NAME SELECT 'feed_defunciones' AS feed, * FROM feed_defunciones
    UNION ALL BY NAME SELECT 'feed_edad' AS feed, * FROM feed_edad
    UNION ALL BY NAME SELECT 'feed_lugar' AS feed, * FROM feed_lugar
)
SELECT feed, id_fila, 'espazo' AS column_name, length(espazo)::DOUBLE AS found
FROM lines WHERE length(espazo) > 100
UNION
SELECT feed, id_fila, 'grupo_idade', length(grupo_idade)
FROM lines WHERE length(grupo_idade) > 20
UNION
SELECT feed, id_fila, 'lugar_nacemento', length(lugar_nacemento)
FROM lines WHERE length(lugar_nacemento) > 100
UNION
SELECT feed, id_fila, 'dato_n', dato_n
FROM lines WHERE NOT isnan(dato_n) AND round(dato_n) NOT BETWEEN -2147483648 AND 2147483647
