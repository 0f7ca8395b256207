WITH bands AS (
    SELECT age::INT AS age, if(age = 85, '85 e máis', age || '-' || (age + 4)) AS label
    FROM range(0, 90, 5) AS ages(age)
),
cells AS (
    SELECT tempo, cod_espazo, min(recibido) AS arrived
    FROM feed_edad
    WHERE tempo IS NOT NULL AND cod_espazo IS NOT NULL
        AND sexo IN ('Homes', 'Mulleres', 'Total')
        AND (grupo_idade = 'Total' OR grupo_idade IN (SELECT label FROM bands))
    GROUP BY tempo, cod_espazo, sexo, grupo_idade
)
SELECT tempo, cod_espazo,
    count(*)::INT AS n_cells,
    min(arrived) AS first_seen,
    if(count(*) = 57, max(arrived), NULL) AS completed_at
FROM cells
GROUP BY tempo, cod_espazo
