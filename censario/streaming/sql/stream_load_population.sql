WITH counted AS (
    SELECT *, dato_n AS value
    FROM feed_poblacion
    WHERE tempo BETWEEN 2002 AND 2025
        AND cod_espazo IN (SELECT id_municipio FROM dim_municipio)
        AND sexo IN ('Homes', 'Mulleres', 'Total')
        AND abs(value) <= 2147483647
),
per_download AS (
    SELECT make_date(tempo, 1, 1) AS id_fecha, cod_espazo AS id_municipio,
        round(avg(value) FILTER (sexo = 'Total'))::INT AS poblacion_total,
        round(avg(value) FILTER (sexo = 'Homes'))::INT AS hombres,
        round(avg(value) FILTER (sexo = 'Mulleres'))::INT AS mujeres,
        id_descarga, recibido
    FROM counted
    GROUP BY tempo, cod_espazo, id_descarga, recibido
)
SELECT * EXCLUDE (recibido)
FROM per_download ANTI JOIN fact_poblacion USING (id_fecha, id_municipio)
QUALIFY row_number() OVER (PARTITION BY id_fecha, id_municipio ORDER BY recibido, id_descarga) = 1
