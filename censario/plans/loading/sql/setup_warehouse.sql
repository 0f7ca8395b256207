WITH tables(table_name, names, n_rows) AS (
    VALUES
        ('dim_mes', 'id_mes nombre_es nombre_gl', 12),
        ('dim_fecha', 'id_fecha anio mes mes_nombre mes_nombre_gl dia trimestre',
            DATE '2026-01-01' - DATE '2002-01-01'),
        ('dim_municipio', 'id_municipio nombre', (SELECT count(*) FROM dim_municipio)),
        ('dim_grupo_edad', 'id_grupo_edad rango', 0),
        ('dim_lugar_nacimiento', 'id_lugar_nacimiento nombre', 0),
        ('fact_poblacion', 'id_fecha id_municipio poblacion_total hombres mujeres', 0),
        ('fact_nacimientos', 'id_fecha id_municipio nacimientos_total hombres mujeres', 0),
        ('fact_defunciones', 'id_fecha id_municipio defunciones_total hombres mujeres', 0),
        ('fact_poblacion_edad',
            'id_fecha id_municipio id_grupo_edad poblacion_total hombres mujeres', 0),
        ('fact_poblacion_lugar',
            'id_fecha id_municipio id_lugar_nacimiento poblacion_total hombres mujeres', 0)
)
SELECT table_name,
    unnest(string_split(names, ' ')) AS column_name,
    generate_subscripts(string_split(names, ' '), 1)::INT AS column_position,
    n_rows::BIGINT AS n_rows
FROM tables
