WITH newest AS (
    FROM feed_poblacion
    WHERE sexo IN ('Homes', 'Mulleres', 'Total') AND dato_n BETWEEN 0 AND 2147483647
    QUALIFY row_number() OVER (
        PARTITION BY tempo, cod_espazo, sexo ORDER BY recibido DESC, id_fila DESC
    ) = 1
)
SELECT id_fecha, id_municipio, sexo,
    CASE sexo
        WHEN 'Homes' THEN hombres WHEN 'Mulleres' THEN mujeres ELSE poblacion_total
    END AS stored_value,
    round(dato_n)::INT AS newest_value,
    id_descarga
FROM newest JOIN fact_poblacion ON id_municipio = cod_espazo AND year(id_fecha) = tempo
WHERE dayofyear(id_fecha) = 1 AND stored_value IS DISTINCT FROM newest_value
