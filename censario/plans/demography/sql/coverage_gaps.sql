WITH missing AS (
    SELECT id_municipio, unnest(range(2002, 2026)) AS anio FROM dim_municipio
    EXCEPT
    SELECT id_municipio, year(id_fecha) FROM fact_poblacion WHERE poblacion_total IS NOT NULL
),
runs AS (
    SELECT *, anio - row_number() OVER (PARTITION BY id_municipio ORDER BY anio) AS run FROM missing
)
SELECT id_municipio, min(anio)::INT AS first_year, max(anio)::INT AS last_year,
    CASE
        WHEN count(*) = 24 THEN 'all'
        WHEN first_year = 2002 THEN 'leading'
        WHEN last_year = 2025 THEN 'trailing'
        ELSE 'inner'
    END AS kind
FROM runs
GROUP BY id_municipio, run
