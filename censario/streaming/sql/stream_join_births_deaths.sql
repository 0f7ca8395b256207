WITH born AS (
    SELECT tempo, cod_espazo, round(last(dato_n ORDER BY recibido, id_fila))::BIGINT AS figure
    FROM feed_nacimientos
    WHERE sexo = 'Total' AND tempo >= 2000 AND dato_n BETWEEN 0 AND 2147483647
    GROUP BY tempo, cod_espazo
),
died AS (
    SELECT tempo, cod_espazo, round(last(dato_n ORDER BY recibido, id_fila))::BIGINT AS figure
    FROM feed_defunciones
    WHERE sexo = 'Total' AND tempo >= 2000 AND dato_n BETWEEN 0 AND 2147483647
    GROUP BY tempo, cod_espazo
)
SELECT tempo, cod_espazo,
    born.figure AS births,
    died.figure AS deaths,
    born.figure - died.figure AS natural_growth
FROM born JOIN died USING (tempo, cod_espazo)
