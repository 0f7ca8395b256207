SELECT year(max(id_fecha))::INT AS anio, sum(poblacion_total)::BIGINT AS population
FROM fact_poblacion
WHERE year(id_fecha) = (SELECT year(max(id_fecha))::INT FROM fact_poblacion)
