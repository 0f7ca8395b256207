SELECT tempo, cod_espazo, grupo_idade, sexo, id_fila, if(isnan(dato_n), NULL, dato_n) AS dato_n
FROM feed_edad
WHERE tempo IS NOT NULL AND cod_espazo IS NOT NULL AND grupo_idade IS NOT NULL AND sexo IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY tempo, cod_espazo, grupo_idade, sexo ORDER BY recibido DESC, id_fila DESC
) = 1
