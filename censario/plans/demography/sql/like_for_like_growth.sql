WITH series AS (
    SELECT id_municipio, year(id_fecha)::INT AS anio, poblacion_total::BIGINT AS total
    FROM fact_poblacion
    WHERE dayofyear(id_fecha) = 1 AND poblacion_total IS NOT NULL
),
years AS (
    SELECT anio, lag(anio) OVER (ORDER BY anio) AS previous_year
    FROM (SELECT DISTINCT anio FROM series)
    QUALIFY previous_year IS NOT NULL
),
now AS (SELECT years.*, id_municipio, total FROM years JOIN series USING (anio)),
before AS (
    SELECT years.*, id_municipio, total FROM years JOIN series ON series.anio = previous_year
)
SELECT anio, previous_year,
    count(now.total - before.total) AS n_common,
    coalesce(sum(now.total - before.total), 0)::BIGINT AS common_change,
    sum(if(before.total IS NULL, now.total, 0))::BIGINT AS entered,
    sum(if(now.total IS NULL, before.total, 0))::BIGINT AS departed,
    (sum(now.total) - sum(before.total))::BIGINT AS population_change
FROM now FULL JOIN before USING (anio, previous_year, id_municipio)
GROUP BY anio, previous_year
