SELECT id_fecha, id_municipio, year(id_fecha)::INT AS anio, nombre, comarca, provincia,
    poblacion_total, hombres, mujeres
FROM fact_poblacion JOIN dim_municipio USING (id_municipio)
WHERE anio BETWEEN 2002 AND 2025
