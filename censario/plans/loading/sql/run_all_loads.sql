WITH lines AS (
    SELECT 'feed_poblacion' AS feed, * FROM feed_poblacion
    UNION ALL BY NAME SELECT 'feed_nacimientos' AS feed, * FROM feed_nacimientos
    UNION ALL BY NAME SELECT 'feed_defunciones' AS feed, * FROM feed_defunciones
    UNION ALL BY NAME SELECT 'feed_edad' AS feed, * FROM feed_edad
    UNION ALL BY NAME SELECT 'feed_lugar' AS feed, * FROM feed_lugar
),
counted AS (
    SELECT *,
        if(feed = 'feed_poblacion', dato_n, if(dato_n IS NULL OR isnan(dato_n), -1, dato_n))
            AS value
    FROM lines
    WHERE tempo BETWEEN 2002 AND 2025
        AND cod_espazo IN (SELECT id_municipio FROM dim_municipio)
        AND sexo IN ('Homes', 'Mulleres', 'Total')
        AND abs(value) <= 2147483647
        AND (feed <> 'feed_edad' OR length(grupo_idade) <= 20)
        AND (feed <> 'feed_lugar' OR length(lugar_nacemento) <= 100)
),
facts AS (
    SELECT feed, tempo,
        round(avg(value) FILTER (sexo = 'Total'))::INT AS total,
        round(avg(value) FILTER (sexo = 'Homes'))::INT AS hombres,
        round(avg(value) FILTER (sexo = 'Mulleres'))::INT AS mujeres
    FROM counted
    GROUP BY feed, tempo, cod_espazo, grupo_idade, lugar_nacemento
)
SELECT
    replace(feed, 'feed', if(feed IN ('feed_edad', 'feed_lugar'), 'fact_poblacion', 'fact'))
        AS fact_table,
    tempo AS anio,
    count(*) AS n_rows,
    sum(total)::BIGINT AS sum_total,
    sum(hombres)::BIGINT AS sum_hombres,
    sum(mujeres)::BIGINT AS sum_mujeres
FROM facts
GROUP BY feed, tempo
