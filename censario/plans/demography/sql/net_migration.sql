SELECT id_municipio, year(id_fecha)::INT AS anio,
    at_end - poblacion_total AS population_change,
    nacimientos_total::BIGINT - defunciones_total AS natural_growth,
    population_change - natural_growth AS net_migration,
    2000 * net_migration / nullif(at_end + poblacion_total, 0) AS migration_rate
FROM fact_poblacion
JOIN fact_nacimientos USING (id_fecha, id_municipio)
JOIN fact_defunciones USING (id_fecha, id_municipio)
JOIN (
    SELECT (id_fecha - INTERVAL 1 YEAR)::DATE AS id_fecha, id_municipio,
        poblacion_total::BIGINT AS at_end
    FROM fact_poblacion
) USING (id_fecha, id_municipio)
WHERE dayofyear(id_fecha) = 1
    AND poblacion_total >= 0 AND at_end >= 0 AND nacimientos_total >= 0 AND defunciones_total >= 0
