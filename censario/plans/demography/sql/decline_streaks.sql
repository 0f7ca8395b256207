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
falls AS (
    SELECT *, anio - row_number() OVER (PARTITION BY id_municipio ORDER BY anio) AS run
    FROM changes
    WHERE change < 0
),
streaks AS (
    SELECT id_municipio, min(anio) AS first_year, max(anio) AS last_year,
        count(*)::INT AS n_years, -sum(change)::BIGINT AS people_lost
    FROM falls
    GROUP BY id_municipio, run
)
SELECT streaks.*, last_year = latest AS is_ongoing
FROM streaks
JOIN (SELECT id_municipio, max(anio) AS latest FROM series GROUP BY ALL) USING (id_municipio)
QUALIFY row_number() OVER (PARTITION BY id_municipio ORDER BY n_years DESC, last_year DESC) = 1
