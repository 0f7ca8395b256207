WITH classed AS (
    SELECT id_municipio, year(id_fecha) AS anio, poblacion_total::BIGINT AS total,
        list_max(list_filter(
            [0, 100, 500, 1000, 2000, 5000, 10000, 20000, 50000, 100000],
            lambda lowest: lowest <= poblacion_total
        )) AS size_class
    FROM fact_poblacion
    WHERE dayofyear(id_fecha) = 1 AND poblacion_total >= 0
)
SELECT at_start.size_class AS start_class, at_end.size_class AS end_class,
    count(*) AS n_municipalities,
    sum(at_end.total - at_start.total)::BIGINT AS population_change
FROM classed AS at_start JOIN classed AS at_end USING (id_municipio)
WHERE at_end.anio = (SELECT year(max(id_fecha)) FROM fact_poblacion)
    AND at_start.anio = at_end.anio - 10
GROUP BY start_class, end_class
