SELECT tempo, cod_espazo, grupo_idade, sexo,
    count(*) AS n_lines,
    count(DISTINCT id_descarga) AS n_downloads,
    count(DISTINCT dato_n) FILTER (NOT isnan(dato_n)) AS n_values,
    min(dato_n) FILTER (NOT isnan(dato_n)) AS min_value,
    max(dato_n) FILTER (NOT isnan(dato_n)) AS max_value
FROM feed_edad
WHERE tempo IS NOT NULL AND cod_espazo IS NOT NULL AND grupo_idade IS NOT NULL AND sexo IS NOT NULL
GROUP BY tempo, cod_espazo, grupo_idade, sexo
HAVING count(*) > 1
