WITH labels AS (
    SELECT 'age' AS dimension, grupo_idade AS label FROM feed_edad
    UNION ALL
    SELECT 'birthplace', lugar_nacemento FROM feed_lugar
),
counted AS (
    SELECT dimension, label,
        trim(regexp_replace(translate(
            label,
            'ABCDEFGHIJKLMNOPQRSTUVWXYZáéíóúüñÁÉÍÓÚÜÑ' || chr(160),
            'abcdefghijklmnopqrstuvwxyzaeiouunaeiouun '
        ), ' +', ' ', 'g'), ' ') AS folded,
        count(*) AS n_lines
    FROM labels
    WHERE label IS NOT NULL
    GROUP BY dimension, label
)
SELECT *,
    first(label) OVER (PARTITION BY dimension, folded ORDER BY n_lines DESC, label) AS preferred
FROM counted
QUALIFY count(*) OVER (PARTITION BY dimension, folded) > 1
