SELECT nombre,
    sum(poblacion_total)::BIGINT AS population,
    population / nullif(sum(population) OVER (), 0) AS share
FROM fact_poblacion JOIN dim_municipio USING (id_municipio)
WHERE year(id_fecha) = (SELECT year(max(id_fecha))::INT FROM fact_poblacion)
GROUP BY id_municipio, nombre
