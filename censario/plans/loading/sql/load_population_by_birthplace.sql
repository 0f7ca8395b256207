WITH counted AS (
    SELECT *, if(dato_n IS NULL OR isnan(dato_n), -1, dato_n) AS value
    FROM feed_lugar
    WHERE tempo BETWEEN 2002 AND 2025
        AND cod_espazo IN (SELECT id_municipio FROM dim_municipio)
        AND sexo IN ('Homes', 'Mulleres', 'Total')
        AND abs(value) <= 2147483647
        AND length(lugar_nacemento) <= 100
),
first_run AS (
    SELECT *, if(recibido < TIMESTAMP '2026-04-01', 1, 2) AS load_run
    FROM counted
    QUALIFY load_run = min(load_run) OVER (PARTITION BY tempo, cod_espazo)
)
SELECT make_date(tempo, 1, 1) AS id_fecha, cod_espazo AS id_municipio, lugar_nacemento AS lugar,
    round(avg(value) FILTER (sexo = 'Total'))::INT AS poblacion_total,
    round(avg(value) FILTER (sexo = 'Homes'))::INT AS hombres,
    round(avg(value) FILTER (sexo = 'Mulleres'))::INT AS mujeres,
    load_run
FROM first_run
GROUP BY tempo, cod_espazo, lugar_nacemento, load_run
