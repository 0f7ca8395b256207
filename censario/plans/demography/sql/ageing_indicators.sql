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
SELECT tempo, cod_espazo,
    sum(figure) FILTER (age < 15)::BIGINT AS young,
    sum(figure) FILTER (age BETWEEN 15 AND 64)::BIGINT AS working,
    sum(figure) FILTER (age >= 65)::BIGINT AS elderly,
    100 * elderly / nullif(young, 0) AS ageing_index,
    100 * (young + elderly) / nullif(working, 0) AS dependency_ratio
FROM figures
GROUP BY tempo, cod_espazo
HAVING count(*) = 18
