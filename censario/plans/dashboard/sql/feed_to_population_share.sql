WITH counted AS (
    SELECT *, dato_n AS value
    FROM feed_poblacion
    WHERE tempo BETWEEN 2002 AND 2025
        AND cod_espazo IN (SELECT id_municipio FROM dim_municipio)
        AND sexo IN ('Homes', 'Mulleres', 'Total')
        AND abs(value) <= 2147483647
)
SELECT nombre, tempo AS anio,
    round(avg(value) FILTER (sexo = 'Total'))::BIGINT AS population,
    population / nullif(sum(population) OVER (), 0) AS share
FROM counted JOIN dim_municipio ON cod_espazo = id_municipio
WHERE tempo = (SELECT max(tempo) FROM counted)
GROUP BY id_municipio, nombre, tempo
