WITH bands AS (
    SELECT age::INT AS age, if(age = 85, '85 e máis', age || '-' || (age + 4)) AS label
    FROM range(0, 90, 5) AS ages(age)
),
figures AS (
    SELECT tempo, cod_espazo, sexo, age, round(avg(dato_n))::BIGINT AS figure
    FROM feed_edad JOIN bands ON grupo_idade = label
    WHERE sexo = 'Total'
        AND tempo IS NOT NULL AND cod_espazo IS NOT NULL
        AND dato_n BETWEEN 0 AND 2147483647
    GROUP BY ALL
)
SELECT cohort.cod_espazo, cohort.tempo, cohort.age AS age_from,
    cohort.figure AS start_count,
    later.figure AS end_count,
    end_count / nullif(start_count, 0) AS cohort_ratio
FROM figures AS cohort
JOIN figures AS later
    ON later.cod_espazo = cohort.cod_espazo
    AND later.tempo = cohort.tempo::BIGINT + 5
    AND later.age = cohort.age + 5
WHERE cohort.age <= 75
