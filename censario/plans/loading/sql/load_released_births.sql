WITH offered AS (
    SELECT *, if(dato_n IS NULL OR isnan(dato_n), -1, dato_n) AS value
    FROM feed_nacimientos
    WHERE (tempo IS NULL OR tempo >= 2000) AND cod_espazo IS NOT NULL
),
candidates AS (
    SELECT cod_espazo, first(espazo ORDER BY recibido, id_fila) AS nombre
    FROM offered ANTI JOIN dim_municipio ON cod_espazo = id_municipio
    WHERE length(espazo) <= 100
    GROUP BY cod_espazo
),
registered AS (
    SELECT min(cod_espazo) FROM candidates ANTI JOIN dim_municipio USING (nombre) GROUP BY nombre
),
released AS (
    SELECT make_date(tempo, 1, 1) AS id_fecha, cod_espazo AS id_municipio,
        round(avg(value) FILTER (sexo = 'Total'))::INT AS nacimientos_total,
        round(avg(value) FILTER (sexo = 'Homes'))::INT AS hombres,
        round(avg(value) FILTER (sexo = 'Mulleres'))::INT AS mujeres
    FROM offered
    WHERE tempo <= 2100 AND sexo IN ('Homes', 'Mulleres', 'Total') AND abs(value) <= 2147483647
        AND (
            cod_espazo IN (FROM registered)
            OR cod_espazo IN (SELECT id_municipio FROM dim_municipio)
                AND tempo NOT BETWEEN 2002 AND 2025
        )
    GROUP BY tempo, cod_espazo
)
FROM released ANTI JOIN fact_nacimientos USING (id_fecha, id_municipio)
