WITH years AS (
    SELECT comarca, year(id_fecha)::INT AS anio,
        sum(poblacion_total)::BIGINT AS population,
        first(nombre ORDER BY poblacion_total DESC NULLS LAST, id_municipio) AS focus_name,
        max(poblacion_total) AS focus_population,
        count(*) - 1 AS n_peers
    FROM fact_poblacion JOIN dim_municipio USING (id_municipio)
    WHERE dayofyear(id_fecha) = 1 AND comarca IS NOT NULL
    GROUP BY comarca, anio
)
SELECT comarca, anio, population,
    population - lag(population) OVER (PARTITION BY comarca ORDER BY anio) AS population_change,
    focus_name, focus_population,
    focus_population / nullif(population, 0) AS focus_share,
    n_peers
FROM years
QUALIFY anio = max(anio) OVER (PARTITION BY comarca)
