SELECT 'dim_municipio' AS table_name, column_name, n_rows, n_filled
FROM (SELECT count(*) AS n_rows, count(COLUMNS(*)) FROM dim_municipio)
UNPIVOT (n_filled FOR column_name IN (COLUMNS(* EXCLUDE (n_rows))))
UNION ALL
SELECT 'dim_grupo_edad' AS table_name, column_name, n_rows, n_filled
FROM (SELECT count(*) AS n_rows, count(COLUMNS(*)) FROM dim_grupo_edad)
UNPIVOT (n_filled FOR column_name IN (COLUMNS(* EXCLUDE (n_rows))))
UNION ALL
SELECT 'fact_poblacion' AS table_name, column_name, n_rows, n_filled
FROM (SELECT count(*) AS n_rows, count(COLUMNS(*)) FROM fact_poblacion)
UNPIVOT (n_filled FOR column_name IN (COLUMNS(* EXCLUDE (n_rows))))
UNION ALL
SELECT 'fact_nacimientos' AS table_name, column_name, n_rows, n_filled
FROM (SELECT count(*) AS n_rows, count(COLUMNS(*)) FROM fact_nacimientos)
UNPIVOT (n_filled FOR column_name IN (COLUMNS(* EXCLUDE (n_rows))))
UNION ALL
SELECT 'fact_defunciones' AS table_name, column_name, n_rows, n_filled
FROM (SELECT count(*) AS n_rows, count(COLUMNS(*)) FROM fact_defunciones)
UNPIVOT (n_filled FOR column_name IN (COLUMNS(* EXCLUDE (n_rows))))
UNION ALL
SELECT 'fact_poblacion_edad' AS table_name, column_name, n_rows, n_filled
FROM (SELECT count(*) AS n_rows, count(COLUMNS(*)) FROM fact_poblacion_edad)
UNPIVOT (n_filled FOR column_name IN (COLUMNS(* EXCLUDE (n_rows))))
