SELECT 2025 AS calendar_year,
    (SELECT year(max(id_fecha))::INT FROM fact_poblacion) AS population_year,
    (SELECT year(max(id_fecha))::INT FROM fact_nacimientos) AS births_year
