WITH days AS (
    SELECT day::DATE AS id_fecha, year(day)::INT AS anio, month(day)::INT AS mes
    FROM range(DATE '1900-01-01', DATE '2101-01-01', INTERVAL 1 DAY) AS days(day)
)
SELECT id_fecha, anio, mes,
    ['Enero', 'Febrero', 'Marzo', 'Abril', 'Mayo', 'Junio', 'Julio', 'Agosto', 'Septiembre',
        'Octubre', 'Noviembre', 'Diciembre'][mes] AS mes_nombre,
    ['Xaneiro', 'Febreiro', 'Marzo', 'Abril', 'Maio', 'Xuño', 'Xullo', 'Agosto', 'Setembro',
        'Outubro', 'Novembro', 'Decembro'][mes] AS mes_nombre_gl,
    day(id_fecha)::INT AS dia,
    quarter(id_fecha)::INT AS trimestre,
    anio NOT BETWEEN 2002 AND 2025 AS is_new
FROM days
WHERE anio BETWEEN 2002 AND 2025 OR anio IN (SELECT tempo FROM feed_poblacion)
