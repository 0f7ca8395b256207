WITH cells AS (
    SELECT tempo,
        round(first(dato_n ORDER BY recibido, id_fila))::BIGINT AS original,
        round(last(dato_n ORDER BY recibido, id_fila))::BIGINT - original AS revision
    FROM feed_poblacion
    WHERE tempo IS NOT NULL AND cod_espazo IS NOT NULL
        AND sexo IN ('Homes', 'Mulleres', 'Total')
        AND dato_n BETWEEN 0 AND 2147483647
    GROUP BY tempo, cod_espazo, sexo
)
SELECT tempo,
    count(*) AS n_cells,
    count(*) FILTER (revision <> 0) AS n_revised,
    sum(revision)::BIGINT AS net_revision,
    max(abs(revision)) AS largest_revision,
    sum(abs(revision)) / nullif(sum(original), 0) AS revised_share
FROM cells
GROUP BY tempo
