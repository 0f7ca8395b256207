WITH figures AS (
    SELECT tempo, cod_espazo, lugar_nacemento AS label, round(avg(dato_n))::BIGINT AS figure
    FROM feed_lugar
    WHERE sexo = 'Total'
        AND tempo IS NOT NULL AND cod_espazo IS NOT NULL
        AND label IN ('Mesmo concello', 'Mesma provincia', 'Resto do país', 'Estranxeiro')
        AND dato_n BETWEEN 0 AND 2147483647
    GROUP BY ALL
),
slices AS (
    SELECT tempo, cod_espazo,
        sum(figure)::BIGINT AS population,
        sum(figure) FILTER (label = 'Mesmo concello') AS born_locally,
        sum(figure) FILTER (label = 'Estranxeiro') AS born_abroad
    FROM figures
    GROUP BY tempo, cod_espazo
    HAVING count(*) = 4
)
SELECT tempo, cod_espazo, population,
    born_locally / nullif(population, 0) AS local_share,
    born_abroad / nullif(population, 0) AS foreign_share,
    foreign_share * sum(population) OVER one_year / nullif(sum(born_abroad) OVER one_year, 0)
        AS foreign_quotient
FROM slices
WINDOW one_year AS (PARTITION BY tempo)
