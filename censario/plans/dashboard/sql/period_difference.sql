WITH years AS (
    SELECT id_municipio, year(id_fecha)::INT AS anio, sum(poblacion_total)::BIGINT AS population
    FROM fact_poblacion
    GROUP BY ALL
)
SELECT this.*,
    before.anio AS previous_year,
    before.population AS previous_population,
    this.population - before.population AS population_change
FROM years AS this
ASOF LEFT JOIN years AS before
    ON this.id_municipio = before.id_municipio AND this.anio > before.anio
