WITH stored AS (
    SELECT 'fact_poblacion' AS fact_table, id_fecha, id_municipio, NULL::VARCHAR AS rango,
        poblacion_total AS total, hombres, mujeres
    FROM fact_poblacion
    UNION ALL
    SELECT 'fact_nacimientos', id_fecha, id_municipio, NULL, nacimientos_total, hombres, mujeres
    FROM fact_nacimientos
    UNION ALL
    SELECT 'fact_defunciones', id_fecha, id_municipio, NULL, defunciones_total, hombres, mujeres
    FROM fact_defunciones
    UNION ALL
    SELECT 'fact_poblacion_edad', id_fecha, id_municipio, rango, poblacion_total, hombres, mujeres
    FROM fact_poblacion_edad LEFT JOIN dim_grupo_edad USING (id_grupo_edad)
),
bands AS (
    SELECT 'fact_poblacion_edad' AS table_name, id_grupo_edad, min(rango) AS rango
    FROM restored_labels WHERE restored_labels.table_name = 'dim_grupo_edad' GROUP BY id_grupo_edad
),
restored AS (
    SELECT table_name AS fact_table, id_fecha, id_municipio, rango,
        CASE table_name
            WHEN 'fact_nacimientos' THEN nacimientos_total
            WHEN 'fact_defunciones' THEN defunciones_total
            ELSE poblacion_total
        END AS total, hombres, mujeres
    FROM restored_facts LEFT JOIN bands USING (table_name, id_grupo_edad)
    WHERE table_name
        IN ('fact_poblacion', 'fact_nacimientos', 'fact_defunciones', 'fact_poblacion_edad')
),
keys AS (
    SELECT fact_table, id_fecha, id_municipio, rango,
        count(DISTINCT [total, hombres, mujeres]) AS n_versions,
        count(*) FILTER (is_stored) AS n_stored, count(*) FILTER (NOT is_stored) AS n_restored,
        max(total) FILTER (is_stored) AS stored_total,
        max(total) FILTER (NOT is_stored) AS restored_total
    FROM (SELECT *, true AS is_stored FROM stored UNION ALL SELECT *, false FROM restored)
    GROUP BY ALL
)
SELECT fact_table, id_fecha, id_municipio, rango,
    CASE
        WHEN n_restored = 0 THEN 'only_stored'
        WHEN n_stored = 0 THEN 'only_restored'
        WHEN n_versions > 1 THEN 'changed'
        ELSE 'repeated'
    END AS status,
    n_stored, n_restored, stored_total, restored_total
FROM keys
WHERE n_versions > 1 OR n_stored <> n_restored
