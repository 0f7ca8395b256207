WITH slices AS (
    SELECT DISTINCT id_fecha, id_municipio FROM fact_poblacion_edad WHERE dayofyear(id_fecha) = 1
),
counted AS (
    SELECT id_fecha, id_municipio, id_grupo_edad, sexo,
        if(dato_n IS NULL OR isnan(dato_n), -1, dato_n) AS value
    FROM feed_edad
    JOIN dim_grupo_edad ON grupo_idade = rango
    JOIN slices ON year(id_fecha) = tempo AND id_municipio = cod_espazo
    WHERE sexo IN ('Homes', 'Mulleres', 'Total') AND abs(value) <= 2147483647
)
SELECT id_fecha, id_municipio, id_grupo_edad,
    round(avg(value) FILTER (sexo = 'Total'))::INT AS poblacion_total,
    round(avg(value) FILTER (sexo = 'Homes'))::INT AS hombres,
    round(avg(value) FILTER (sexo = 'Mulleres'))::INT AS mujeres
FROM counted ANTI JOIN fact_poblacion_edad USING (id_fecha, id_municipio, id_grupo_edad)
GROUP BY id_fecha, id_municipio, id_grupo_edad
