WITH counted AS (
    SELECT *, if(dato_n IS NULL OR isnan(dato_n), -1, dato_n) AS value
    FROM feed_edad
    WHERE tempo BETWEEN 2002 AND 2025
        AND cod_espazo IN (SELECT id_municipio FROM dim_municipio)
        AND sexo IN ('Homes', 'Mulleres', 'Total')
        AND abs(value) <= 2147483647
        AND length(grupo_idade) <= 20
),
incoming AS (
    SELECT make_date(tempo, 1, 1) AS id_fecha, cod_espazo AS id_municipio, grupo_idade AS rango,
        round(avg(value) FILTER (sexo = 'Total'))::INT AS poblacion_total,
        round(avg(value) FILTER (sexo = 'Homes'))::INT AS hombres,
        round(avg(value) FILTER (sexo = 'Mulleres'))::INT AS mujeres
    FROM counted
    GROUP BY tempo, cod_espazo, grupo_idade
)
SELECT *, true AS is_new FROM incoming ANTI JOIN fact_poblacion_edad USING (id_fecha, id_municipio)
UNION ALL BY NAME
SELECT * EXCLUDE (id_grupo_edad), false AS is_new
FROM fact_poblacion_edad JOIN dim_grupo_edad USING (id_grupo_edad)
