WITH lines AS (
    SELECT 'population' AS fact, tempo, cod_espazo, sexo, dato_n AS value FROM feed_poblacion
    UNION ALL
    SELECT 'births', tempo, cod_espazo, sexo, if(dato_n IS NULL OR isnan(dato_n), -1, dato_n)
    FROM feed_nacimientos
    UNION ALL
    SELECT 'deaths', tempo, cod_espazo, sexo, if(dato_n IS NULL OR isnan(dato_n), -1, dato_n)
    FROM feed_defunciones
),
incoming AS (
    SELECT fact, make_date(tempo, 1, 1) AS id_fecha, cod_espazo AS id_municipio,
        round(avg(value) FILTER (sexo = 'Total'))::INT AS total
    FROM lines
    WHERE tempo BETWEEN 2002 AND 2025
        AND sexo IN ('Homes', 'Mulleres', 'Total')
        AND abs(value) <= 2147483647
    GROUP BY fact, tempo, cod_espazo
),
given AS (
    SELECT 'population' AS fact, id_fecha, id_municipio, poblacion_total AS total FROM fact_poblacion
    UNION ALL SELECT 'births', id_fecha, id_municipio, nacimientos_total FROM fact_nacimientos
    UNION ALL SELECT 'deaths', id_fecha, id_municipio, defunciones_total FROM fact_defunciones
),
stored AS (
    SELECT *, 0 AS is_new FROM given
    UNION ALL
    SELECT *, 1 FROM incoming ANTI JOIN given USING (fact, id_fecha, id_municipio)
),
slices AS (
    SELECT comarca, year(id_fecha)::INT AS anio, sum(is_new) AS n_new,
        max(total) FILTER (fact = 'population' AND total >= 0) AS people,
        max(total) FILTER (fact = 'births' AND total >= 0) AS born,
        max(total) FILTER (fact = 'deaths' AND total >= 0) AS died,
        count(*) FILTER (total >= 0) = 3 AS complete
    FROM stored JOIN dim_municipio USING (id_municipio)
    WHERE comarca IS NOT NULL AND dayofyear(id_fecha) = 1 AND year(id_fecha) BETWEEN 2002 AND 2025
    GROUP BY comarca, id_fecha, id_municipio
)
SELECT comarca, anio, sum(n_new)::BIGINT AS n_new, sum(people)::BIGINT AS population,
    sum(born)::BIGINT AS births, sum(died)::BIGINT AS deaths,
    1000 * sum(born) FILTER (complete) / nullif(sum(people) FILTER (complete), 0) AS birth_rate,
    1000 * sum(died) FILTER (complete) / nullif(sum(people) FILTER (complete), 0) AS death_rate
FROM slices
GROUP BY comarca, anio
