WITH figures AS (
    SELECT tempo, cod_espazo, round(last(dato_n ORDER BY recibido, id_fila))::BIGINT AS figure
    FROM feed_poblacion
    WHERE sexo = 'Total' AND tempo BETWEEN 2002 AND 2025 AND dato_n BETWEEN 0 AND 2147483647
    GROUP BY tempo, cod_espazo
)
SELECT comarca, tempo, count(*) AS n_municipalities, sum(figure)::BIGINT AS population
FROM figures JOIN dim_municipio ON cod_espazo = id_municipio
WHERE comarca IS NOT NULL
GROUP BY comarca, tempo
