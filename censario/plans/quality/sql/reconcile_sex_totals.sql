WITH facts(fact_table, id_fecha, id_municipio, total, hombres, mujeres) AS (
    SELECT 'fact_poblacion', * FROM fact_poblacion
    UNION ALL SELECT 'fact_nacimientos', * FROM fact_nacimientos
    UNION ALL SELECT 'fact_defunciones', * FROM fact_defunciones
),
judged AS (
    SELECT *, CASE
        WHEN total >= 0 AND hombres >= 0 AND mujeres >= 0 THEN 'mismatch'
        WHEN hombres >= 0 AND mujeres >= 0 THEN 'total_unknown'
        WHEN total >= 0 AND mujeres >= 0 THEN 'hombres_unknown'
        WHEN total >= 0 AND hombres >= 0 THEN 'mujeres_unknown'
    END AS problem
    FROM facts
)
SELECT fact_table, id_fecha, id_municipio, problem,
    CASE problem
        WHEN 'mismatch' THEN nullif(total::BIGINT - hombres - mujeres, 0)
        WHEN 'total_unknown' THEN hombres::BIGINT + mujeres
        WHEN 'hombres_unknown' THEN total::BIGINT - mujeres
        WHEN 'mujeres_unknown' THEN total::BIGINT - hombres
    END AS amount
FROM judged
WHERE amount IS NOT NULL
