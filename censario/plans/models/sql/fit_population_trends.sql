WITH series AS (
    SELECT id_municipio, year(id_fecha)::INT AS anio, poblacion_total::BIGINT AS total
    FROM fact_poblacion
    WHERE dayofyear(id_fecha) = 1 AND poblacion_total >= 0
)
SELECT id_municipio, count(*)::INT AS n_years, max(anio) AS last_year,
    regr_slope(total, anio) AS slope,
    regr_intercept(total, anio) + slope * (last_year + 5) AS forecast
FROM series
GROUP BY id_municipio
HAVING count(*) >= 3
