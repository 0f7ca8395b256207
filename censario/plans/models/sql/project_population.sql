WITH RECURSIVE bands AS (
    SELECT age::INT AS age, if(age = 85, '85 e máis', age || '-' || (age + 4)) AS label
    FROM range(0, 90, 5) AS ages(age)
),
stored AS (
    SELECT fact_poblacion_edad.*, age
    FROM fact_poblacion_edad
    JOIN dim_grupo_edad USING (id_grupo_edad)
    JOIN bands ON rango = label
),
tables AS (
    SELECT id_municipio, year(id_fecha)::INT AS anio,
        list(poblacion_total::DOUBLE ORDER BY age) AS n
    FROM stored
    WHERE poblacion_total >= 0 AND dayofyear(id_fecha) = 1
    GROUP BY id_municipio, anio
    HAVING count(*) = 18
),
bases AS (
    SELECT base.id_municipio, base.anio AS base_year, base.n,
        list_transform(
            list_zip(base.n[2:], list_append(before.n[:16], before.n[17] + before.n[18])),
            lambda pair: if(pair[2] = 0, 1, pair[1] / pair[2])
        ) AS ratios,
        coalesce(base.n[1] / nullif(list_sum(base.n[4:10]), 0), 0) AS child_ratio
    FROM tables AS base
    JOIN tables AS before ON base.id_municipio = before.id_municipio AND base.anio = before.anio + 5
    QUALIFY base.anio = max(base.anio) OVER (PARTITION BY base.id_municipio)
),
steps(id_municipio, anio, n) AS (
    SELECT id_municipio, base_year, n FROM bases
    UNION ALL
    SELECT id_municipio, anio + 5, list_prepend(child_ratio * list_sum(older[3:9]), older)
    FROM (
        SELECT id_municipio, anio, child_ratio, list_transform(
            list_zip(ratios, list_append(steps.n[:16], steps.n[17] + steps.n[18])),
            lambda pair: pair[1] * pair[2]
        ) AS older
        FROM steps JOIN bases USING (id_municipio)
        WHERE anio < base_year + 30
    )
)
SELECT id_municipio, anio, unnest(range(0, 90, 5))::INT AS age_from, base_year,
    unnest(steps.n) AS population
FROM steps JOIN bases USING (id_municipio)
WHERE anio > base_year
