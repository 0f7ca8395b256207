WITH lines AS (
    SELECT 'age' AS dimension, grupo_idade AS label, recibido, id_fila,
        (SELECT coalesce(max(id_grupo_edad), 0) FROM dim_grupo_edad) AS last_id
    FROM feed_edad
    WHERE tempo >= 2000 AND length(label) <= 20 AND label NOT IN (SELECT rango FROM dim_grupo_edad)
    UNION ALL
    SELECT 'birthplace', lugar_nacemento, recibido, id_fila, 0
    FROM feed_lugar
    WHERE tempo >= 2000 AND length(lugar_nacemento) <= 100
),
first_lines AS (
    FROM lines
    QUALIFY row_number() OVER (PARTITION BY dimension, label ORDER BY recibido, id_fila) = 1
)
SELECT dimension, label,
    last_id + row_number() OVER (PARTITION BY dimension ORDER BY recibido, id_fila) AS member_id,
    true AS is_new
FROM first_lines
UNION ALL
SELECT 'age', rango, id_grupo_edad, false FROM dim_grupo_edad
