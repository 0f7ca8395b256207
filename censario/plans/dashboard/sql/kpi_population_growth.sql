WITH totals AS (
    SELECT year(id_fecha)::INT AS anio, sum(poblacion_total)::BIGINT AS population
    FROM fact_poblacion
    GROUP BY anio
)
SELECT anio, population - lag(population) OVER (ORDER BY anio) AS population_change
FROM totals
QUALIFY anio NOT BETWEEN 2004 AND 2024
