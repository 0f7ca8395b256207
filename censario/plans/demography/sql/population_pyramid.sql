WITH bands AS (
    SELECT age::INT AS age, if(age = 85, '85 e máis', age || '-' || (age + 4)) AS label
    FROM range(0, 90, 5) AS ages(age)
),
figures AS (
    SELECT tempo, cod_espazo, sexo, age, round(avg(dato_n))::BIGINT AS figure
    FROM feed_edad JOIN bands ON grupo_idade = label
    WHERE sexo IN ('Homes', 'Mulleres')
        AND tempo IS NOT NULL AND cod_espazo IS NOT NULL
        AND dato_n BETWEEN 0 AND 2147483647
    GROUP BY ALL
),
sums AS (
    SELECT provincia, tempo, age AS age_from,
        sum(if(sexo = 'Homes', figure, 0))::BIGINT AS hombres,
        sum(if(sexo = 'Mulleres', figure, 0))::BIGINT AS mujeres
    FROM figures JOIN dim_municipio ON cod_espazo = id_municipio
    WHERE provincia IS NOT NULL
    GROUP BY ALL
)
SELECT *,
    hombres / nullif(sum(hombres + mujeres) OVER pyramid, 0) AS hombres_share,
    mujeres / nullif(sum(hombres + mujeres) OVER pyramid, 0) AS mujeres_share
FROM sums
WINDOW pyramid AS (PARTITION BY provincia, tempo)
