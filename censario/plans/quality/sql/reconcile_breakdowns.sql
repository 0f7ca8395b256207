WITH lines AS (
    SELECT 'population' AS part, '' AS label, * FROM feed_poblacion
    UNION ALL BY NAME SELECT 'age' AS part, grupo_idade AS label, * FROM feed_edad
    UNION ALL BY NAME SELECT 'birthplace' AS part, lugar_nacemento AS label, * FROM feed_lugar
),
figures AS (
    SELECT part, tempo, cod_espazo, label, round(avg(dato_n))::BIGINT AS figure
    FROM lines
    WHERE sexo = 'Total' AND label <> 'Total'
        AND tempo IS NOT NULL AND cod_espazo IS NOT NULL
        AND dato_n BETWEEN 0 AND 2147483647
    GROUP BY ALL
),
sums AS (
    SELECT tempo, cod_espazo,
        sum(figure) FILTER (part = 'population')::BIGINT AS population,
        sum(figure) FILTER (part = 'age')::BIGINT AS age_sum,
        sum(figure) FILTER (part = 'birthplace')::BIGINT AS birthplace_sum
    FROM figures
    GROUP BY ALL
)
SELECT *, CASE
    WHEN population <> age_sum OR population <> birthplace_sum OR age_sum <> birthplace_sum
        THEN 'differs'
    WHEN population + age_sum + birthplace_sum IS NULL THEN 'incomplete'
    ELSE 'agrees'
END AS status
FROM sums
