WITH labelled AS (
    SELECT 'age' AS dimension, id_grupo_edad AS id, min(rango) AS label
    FROM restored_labels WHERE table_name = 'dim_grupo_edad' GROUP BY id_grupo_edad
    UNION ALL
    SELECT 'birthplace', id_lugar_nacimiento, min(nombre)
    FROM restored_labels WHERE table_name = 'dim_lugar_nacimiento' GROUP BY id_lugar_nacimiento
),
folded AS (
    SELECT *, trim(regexp_replace(translate(
        label,
        'ABCDEFGHIJKLMNOPQRSTUVWXYZáéíóúüñÁÉÍÓÚÜÑ' || chr(160),
        'abcdefghijklmnopqrstuvwxyzaeiouunaeiouun '
    ), ' +', ' ', 'g'), ' ') AS spelling
    FROM labelled WHERE id IS NOT NULL AND label IS NOT NULL
),
members AS (
    SELECT dimension, id, min(id) OVER alike AS member_id, arg_min(label, id) OVER alike AS label
    FROM folded WINDOW alike AS (PARTITION BY dimension, spelling)
),
facts AS (
    SELECT *, 'age' AS dimension, id_grupo_edad AS id
    FROM restored_facts WHERE table_name = 'fact_poblacion_edad'
    UNION ALL
    SELECT *, 'birthplace', id_lugar_nacimiento
    FROM restored_facts WHERE table_name = 'fact_poblacion_lugar'
)
SELECT dimension, id_fecha, id_municipio, member_id, label,
    coalesce(round(avg(poblacion_total) FILTER (poblacion_total >= 0)), sign(min(poblacion_total)))
        ::INT AS poblacion_total,
    coalesce(round(avg(hombres) FILTER (hombres >= 0)), sign(min(hombres)))::INT AS hombres,
    coalesce(round(avg(mujeres) FILTER (mujeres >= 0)), sign(min(mujeres)))::INT AS mujeres
FROM facts JOIN members USING (dimension, id)
WHERE id_municipio IS NOT NULL
GROUP BY dimension, id_fecha, id_municipio, member_id, label
