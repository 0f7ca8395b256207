WITH series AS (
    SELECT id_municipio, year(id_fecha)::INT AS anio, poblacion_total::BIGINT AS total
    FROM fact_poblacion
    WHERE dayofyear(id_fecha) = 1 AND poblacion_total >= 0
),
years AS (
    SELECT id_municipio, unnest(range(min(anio), max(anio) + 1))::INT AS anio
    FROM series
    GROUP BY id_municipio
)
SELECT years.*,
    before.total
        + (after.total - before.total) * (years.anio - before.anio)
        / greatest(after.anio - before.anio, 1) AS population,
    years.anio <> before.anio AS is_estimate
FROM years
ASOF JOIN series AS before ON years.id_municipio = before.id_municipio AND years.anio >= before.anio
ASOF JOIN series AS after ON years.id_municipio = after.id_municipio AND years.anio <= after.anio
