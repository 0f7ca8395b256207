WITH lines AS (
    SELECT DISTINCT id_fila, if(isnan(dato_n), NULL, dato_n) AS dato_n, dato_t,
        CASE WHEN regexp_full_match(dato_t, '-?([0-9]+|[0-9]{1,3}(\.[0-9]{3})+)(,[0-9]+)?') THEN
            try_cast(replace(replace(dato_t, '.', ''), ',', '.') AS DOUBLE)
        END AS text_value
    FROM feed_poblacion
)
SELECT id_fila,
    CASE
        WHEN dato_n IS NULL AND text_value IS NOT NULL THEN 'number_missing'
        WHEN dato_n IS NOT NULL AND text_value IS NULL THEN 'text_unreadable'
        WHEN abs(dato_n - text_value) > 0.01 THEN 'differs'
    END AS problem,
    dato_n, dato_t, text_value
FROM lines
WHERE problem IS NOT NULL
