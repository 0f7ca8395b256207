WITH ranked AS (
    SELECT id_municipio, sum(nacimientos_total)::BIGINT AS all_births,
        row_number() OVER (ORDER BY all_births DESC, id_municipio)::INT AS member_rank
    FROM fact_nacimientos
    WHERE nacimientos_total >= 0
    GROUP BY id_municipio
)
SELECT id_municipio, id_fecha, nacimientos_total, all_births, member_rank
FROM fact_nacimientos JOIN ranked USING (id_municipio)
WHERE member_rank <= 10
