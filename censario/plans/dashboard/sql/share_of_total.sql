SELECT id_fecha, id_municipio, comarca, poblacion_total,
    poblacion_total / nullif(sum(poblacion_total) OVER (PARTITION BY id_fecha), 0) AS overall_share,
    CASE WHEN comarca IS NOT NULL THEN
        poblacion_total / nullif(sum(poblacion_total) OVER (PARTITION BY id_fecha, comarca), 0)
    END AS district_share,
    CASE WHEN comarca IS NOT NULL THEN
        rank() OVER (PARTITION BY id_fecha, comarca ORDER BY poblacion_total DESC)
    END::INT AS district_rank
FROM fact_poblacion JOIN dim_municipio USING (id_municipio)
WHERE poblacion_total IS NOT NULL
