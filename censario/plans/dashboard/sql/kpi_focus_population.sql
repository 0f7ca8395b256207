SELECT (SELECT year(max(id_fecha))::INT FROM fact_poblacion) AS anio,
    sum(poblacion_total)::BIGINT AS population
FROM fact_poblacion JOIN dim_municipio USING (id_municipio)
WHERE nombre = 'Zurbalén' AND year(id_fecha) = (SELECT year(max(id_fecha))::INT FROM fact_poblacion)
