SELECT id_fecha, id_municipio,
    sum(by_age.mujeres)::BIGINT AS women,
    nacimientos_total::BIGINT AS births,
    1000 * births / nullif(women, 0) AS fertility_rate
FROM fact_poblacion_edad AS by_age
JOIN dim_grupo_edad USING (id_grupo_edad)
JOIN fact_nacimientos USING (id_fecha, id_municipio)
WHERE rango IN ('15-19', '20-24', '25-29', '30-34', '35-39', '40-44', '45-49')
    AND by_age.mujeres >= 0 AND nacimientos_total >= 0
GROUP BY id_fecha, id_municipio, nacimientos_total
HAVING count(*) = 7
