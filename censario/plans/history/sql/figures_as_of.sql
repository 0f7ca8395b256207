WITH cut_offs AS (
    SELECT DISTINCT (date_trunc('month', recibido) + INTERVAL 1 MONTH)::DATE AS as_of
    FROM feed_poblacion
),
figures AS (
    SELECT as_of, tempo, round(last(dato_n ORDER BY recibido, id_fila))::BIGINT AS figure
    FROM feed_poblacion JOIN cut_offs ON recibido < as_of
    WHERE sexo = 'Total'
        AND tempo IS NOT NULL AND cod_espazo IS NOT NULL
        AND dato_n BETWEEN 0 AND 2147483647
    GROUP BY as_of, tempo, cod_espazo
)
SELECT as_of, tempo, count(*) AS n_municipalities, sum(figure)::BIGINT AS population
FROM figures
GROUP BY as_of, tempo
