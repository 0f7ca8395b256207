WITH lines AS (
    SELECT DISTINCT tempo, cod_espazo, grupo_idade, sexo, recibido, id_fila,
        if(isnan(dato_n), NULL, dato_n) AS value
    FROM feed_edad
    WHERE tempo IS NOT NULL AND cod_espazo IS NOT NULL
        AND grupo_idade IS NOT NULL AND sexo IS NOT NULL
),
changes AS (
    FROM lines
    WINDOW cell AS (PARTITION BY tempo, cod_espazo, grupo_idade, sexo ORDER BY recibido, id_fila)
    QUALIFY row_number() OVER cell = 1 OR value IS DISTINCT FROM lag(value) OVER cell
)
SELECT tempo, cod_espazo, grupo_idade, sexo,
    (row_number() OVER cell)::INT AS version_no,
    value AS dato_n,
    recibido AS valid_from,
    lead(recibido) OVER cell AS valid_to
FROM changes
WINDOW cell AS (PARTITION BY tempo, cod_espazo, grupo_idade, sexo ORDER BY recibido, id_fila)
