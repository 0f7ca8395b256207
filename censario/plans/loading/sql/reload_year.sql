WITH counted AS (
    SELECT *, if(dato_n IS NULL OR isnan(dato_n), -1, dato_n) AS value
    FROM feed_edad
    WHERE tempo = 2022
        AND cod_espazo IN (SELECT id_municipio FROM dim_municipio)
        AND sexo IN ('Homes', 'Mulleres', 'Total')
        AND abs(value) <= 2147483647
)
SELECT DATE '2022-01-01' AS id_fecha, cod_espazo AS id_municipio, id_grupo_edad,
    round(avg(value) FILTER (sexo = 'Total'))::INT AS poblacion_total,
    round(avg(value) FILTER (sexo = 'Homes'))::INT AS hombres,
    round(avg(value) FILTER (sexo = 'Mulleres'))::INT AS mujeres
FROM counted JOIN dim_grupo_edad ON grupo_idade = rango
GROUP BY cod_espazo, id_grupo_edad
UNION ALL BY NAME
FROM fact_poblacion_edad WHERE year(id_fecha) <> 2022
