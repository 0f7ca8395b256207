WITH kept AS (
    FROM feed_nacimientos WHERE tempo >= 2000 AND cod_espazo IS NOT NULL AND sexo IS NOT NULL
),
new_pairs AS (
    SELECT id_descarga, tempo, cod_espazo,
        bool_or(NOT isnan(dato_n) AND abs(dato_n) > 2147483647) AS bad_value,
        cod_espazo NOT IN (SELECT id_municipio FROM dim_municipio) AS bad_place
    FROM kept
    ANTI JOIN (FROM fact_nacimientos WHERE dayofyear(id_fecha) = 1)
        ON year(id_fecha) = tempo AND id_municipio = cod_espazo
    GROUP BY id_descarga, tempo, cod_espazo
),
downloads AS (
    SELECT id_descarga, min(recibido) AS recibido,
        count(*) FILTER (
            tempo >= 2000 AND cod_espazo IS NOT NULL AND sexo NOT IN ('Homes', 'Mulleres', 'Total')
        ) AS n_bad_sex
    FROM feed_nacimientos
    GROUP BY id_descarga
),
verdicts AS (
    SELECT id_descarga, recibido,
        count(tempo) AS n_new,
        count(*) FILTER (tempo NOT BETWEEN 2002 AND 2025) AS n_bad_year,
        count(*) FILTER (bad_place) AS n_bad_place,
        count(*) FILTER (bad_value) AS n_bad_value,
        n_bad_sex,
        n_bad_year + n_bad_place + n_bad_value + n_bad_sex = 0 AS accepted
    FROM downloads LEFT JOIN new_pairs USING (id_descarga)
    GROUP BY id_descarga, recibido, n_bad_sex
),
written AS (
    SELECT first(id_descarga ORDER BY recibido, id_descarga) AS writer
    FROM new_pairs JOIN verdicts USING (id_descarga)
    WHERE accepted
    GROUP BY tempo, cod_espazo
)
SELECT * EXCLUDE (recibido), (SELECT count(*) FROM written WHERE writer = id_descarga) AS n_written
FROM verdicts
