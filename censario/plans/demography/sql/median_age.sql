WITH bands AS (
    SELECT age::INT AS age, if(age = 85, '85 e máis', age || '-' || (age + 4)) AS label
    FROM range(0, 90, 5) AS ages(age)
),
stored AS (
    SELECT fact_poblacion_edad.*, age
    FROM fact_poblacion_edad
    JOIN dim_grupo_edad USING (id_grupo_edad)
    JOIN bands ON rango = label
),
counts AS (
    SELECT id_fecha, id_municipio, age, 'Homes' AS sexo, hombres AS n FROM stored
    UNION ALL SELECT id_fecha, id_municipio, age, 'Mulleres', mujeres FROM stored
    UNION ALL SELECT id_fecha, id_municipio, age, 'Total', poblacion_total FROM stored
),
running AS (
    SELECT *,
        (sum(n) OVER one_table)::BIGINT AS population,
        sum(n) OVER (one_table ORDER BY age) AS so_far
    FROM counts
    WHERE n >= 0
    WINDOW one_table AS (PARTITION BY id_fecha, id_municipio, sexo)
    QUALIFY count(*) OVER one_table = 18
)
SELECT id_fecha, id_municipio, sexo, population,
    age + 5 * (population / 2 - (so_far - n)) / n AS median_age
FROM running
WHERE 2 * so_far >= population AND 2 * (so_far - n) < population
