SELECT comarca, id_fecha,
    count(*) AS n_municipalities,
    sum(poblacion_total)::BIGINT AS population,
    sum(nacimientos_total)::BIGINT AS births,
    sum(defunciones_total)::BIGINT AS deaths,
    births - deaths AS natural_growth,
    1000 * births / nullif(population, 0) AS birth_rate,
    1000 * deaths / nullif(population, 0) AS death_rate
FROM fact_poblacion
JOIN fact_nacimientos USING (id_fecha, id_municipio)
JOIN fact_defunciones USING (id_fecha, id_municipio)
JOIN dim_municipio USING (id_municipio)
WHERE poblacion_total >= 0 AND nacimientos_total >= 0 AND defunciones_total >= 0
    AND comarca IS NOT NULL
GROUP BY comarca, id_fecha
