SELECT id_fecha,
    CASE grouping(provincia, comarca)
        WHEN 0 THEN 'comarca' WHEN 1 THEN 'provincia' ELSE 'all'
    END AS area_level,
    provincia, comarca,
    count(*) AS n_municipalities,
    sum(poblacion_total)::BIGINT AS population,
    sum(hombres)::BIGINT AS hombres,
    sum(mujeres)::BIGINT AS mujeres
FROM fact_poblacion JOIN dim_municipio USING (id_municipio)
GROUP BY id_fecha, ROLLUP (provincia, comarca)
