WITH series AS (
    SELECT id_municipio, year(id_fecha)::INT AS anio, poblacion_total::BIGINT AS total
    FROM fact_poblacion
    WHERE dayofyear(id_fecha) = 1 AND poblacion_total >= 0
),
changes AS (
    SELECT this.id_municipio, this.anio, this.total - before.total AS change
    FROM series AS this
    JOIN series AS before ON this.id_municipio = before.id_municipio AND this.anio = before.anio + 1
),
centres AS (
    SELECT id_municipio, median(change::DOUBLE) AS usual_change
    FROM changes
    GROUP BY id_municipio
    HAVING count(*) >= 5
),
spreads AS (
    SELECT id_municipio, usual_change, median(abs(change - usual_change)) AS usual_deviation
    FROM changes JOIN centres USING (id_municipio)
    GROUP BY id_municipio, usual_change
)
SELECT id_municipio, anio, change AS population_change, usual_change, usual_deviation
FROM changes JOIN spreads USING (id_municipio)
WHERE abs(change - usual_change) > 10 * greatest(usual_deviation, 1)
