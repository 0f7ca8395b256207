WITH counted AS (
    SELECT *, dato_n AS value
    FROM feed_nacimientos
    WHERE tempo BETWEEN 2002 AND 2025
        AND cod_espazo IN (SELECT id_municipio FROM dim_municipio)
        AND sexo IN ('Homes', 'Mulleres', 'Total')
        AND value BETWEEN 0 AND 2147483647
    QUALIFY row_number() OVER (
        PARTITION BY tempo, cod_espazo, sexo ORDER BY recibido DESC, id_fila DESC
    ) = 1
),
newest AS (
    SELECT make_date(tempo, 1, 1) AS id_fecha, cod_espazo AS id_municipio,
        round(avg(value) FILTER (sexo = 'Total'))::INT AS nacimientos_total,
        round(avg(value) FILTER (sexo = 'Homes'))::INT AS hombres,
        round(avg(value) FILTER (sexo = 'Mulleres'))::INT AS mujeres
    FROM counted
    GROUP BY tempo, cod_espazo
),
merged AS (
    SELECT id_fecha, id_municipio,
        coalesce(new.nacimientos_total, old.nacimientos_total) AS nacimientos_total,
        coalesce(new.hombres, old.hombres) AS hombres,
        coalesce(new.mujeres, old.mujeres) AS mujeres
    FROM fact_nacimientos AS old FULL JOIN newest AS new USING (id_fecha, id_municipio)
),
changed AS (FROM merged EXCEPT FROM fact_nacimientos)
SELECT *, 'unchanged' AS outcome FROM (FROM merged INTERSECT FROM fact_nacimientos)
UNION ALL
SELECT *, 'updated' FROM changed SEMI JOIN fact_nacimientos USING (id_fecha, id_municipio)
UNION ALL
SELECT *, 'inserted' FROM changed ANTI JOIN fact_nacimientos USING (id_fecha, id_municipio)
