SELECT year(id_fecha)::INT AS anio, nombre, sum(poblacion_total)::BIGINT AS population
FROM fact_poblacion JOIN dim_municipio USING (id_municipio)
WHERE anio BETWEEN 2002 AND 2025
    AND nombre = 'Zurbalén'
GROUP BY anio, nombre
ORDER BY anio, nombre
