WITH series AS (
    SELECT id_municipio, year(id_fecha)::INT AS anio, poblacion_total::BIGINT AS total
    FROM fact_poblacion
    WHERE dayofyear(id_fecha) = 1 AND poblacion_total >= 0
),
changes AS (
    SELECT provincia, id_municipio, nombre,
        at_start.total::INT AS start_population,
        at_end.total::INT AS end_population,
        (at_end.total - at_start.total) / at_start.total AS growth,
        if(growth > 0, 'growing', 'shrinking') AS direction
    FROM dim_municipio
    JOIN series AS at_start USING (id_municipio)
    JOIN series AS at_end USING (id_municipio)
    WHERE at_end.anio = (SELECT year(max(id_fecha))::INT FROM fact_poblacion)
        AND at_start.anio = at_end.anio - 10
        AND at_start.total > 0 AND at_start.total <> at_end.total
        AND provincia IS NOT NULL
)
SELECT provincia, direction,
    row_number() OVER (
        PARTITION BY provincia, direction ORDER BY abs(growth) DESC, id_municipio
    )::INT AS growth_rank,
    id_municipio, nombre, start_population, end_population, growth
FROM changes
QUALIFY growth_rank <= 10
