SELECT comarca, year(id_fecha)::INT AS anio,
    sum(poblacion_total)::BIGINT AS population,
    sum(nacimientos_total)::BIGINT AS births,
    sum(nacimientos_total) FILTER (nacimientos_total >= 0)::BIGINT AS births_known
FROM (FROM fact_poblacion UNION ALL BY NAME FROM fact_nacimientos)
JOIN dim_municipio USING (id_municipio)
WHERE anio BETWEEN 2002 AND 2025 AND comarca IS NOT NULL
GROUP BY comarca, anio
