WITH ranked AS (
    SELECT id_fecha, poblacion_total::HUGEINT AS size,
        row_number() OVER largest_first AS position,
        sum(size) OVER largest_first AS so_far,
        count(*) OVER (PARTITION BY id_fecha) AS n,
        sum(size) OVER (PARTITION BY id_fecha) AS everyone
    FROM fact_poblacion
    WHERE poblacion_total >= 0
    WINDOW largest_first AS (PARTITION BY id_fecha ORDER BY poblacion_total DESC, id_municipio)
)
SELECT id_fecha, n AS n_municipalities, everyone::BIGINT AS population,
    sum(size * (n + 1 - 2 * position)) / nullif(n * everyone, 0) AS gini,
    min(position) FILTER (everyone > 0 AND 2 * so_far >= everyone) AS n_for_half
FROM ranked
GROUP BY id_fecha, n, everyone
