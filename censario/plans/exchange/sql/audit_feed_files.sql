WITH decoded AS (
    -- A blob cast to text shows other bytes than plain ASCII as \xNN, which is their Latin-1 code.
    SELECT * EXCLUDE (contenido), array_to_string(list_transform(
        string_split(contenido::VARCHAR, '\x'),
        lambda part, i: CASE WHEN i = 1 THEN part ELSE chr(('0x' || part[:2])::INT) || part[3:] END
    ), '') AS body
    FROM feed_files
),
texts AS (
    SELECT id_descarga, unnest(parts) AS text, generate_subscripts(parts, 1) AS line_no
    FROM (SELECT id_descarga, regexp_split_to_array(body, '\r?\n|\r$') AS parts FROM decoded)
),
records AS (
    SELECT id_descarga, line_no,
        if(line_no = 1 AND len(string_split(text, '"')) % 2 = 0, text || '"', text) AS record,
        regexp_extract_all(record || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1) AS raw,
        CASE WHEN array_to_string(raw, ',') = record THEN
            list_transform(raw, lambda f: if(f LIKE '"%', replace(f[2:-2], '""', '"'), f))
        END AS fields
    FROM texts
    WHERE text <> ''
),
files AS (
    SELECT decoded.*, coalesce(fields, []) AS header,
        list_filter(
            ['Sexo', 'CodTempo', 'Tempo', 'CodEspazo', 'Espazo', 'DatoN', 'DatoT', label_name],
            lambda name: NOT list_contains(coalesce(fields, []), name)
        ) AS lacking
    FROM (
        SELECT *, CASE dataset
            WHEN 142 THEN 'Grupos de idade' WHEN 143 THEN 'Lugar de nacemento'
        END AS label_name
        FROM decoded
    ) AS decoded
    LEFT JOIN (FROM records WHERE line_no = 1) USING (id_descarga)
),
bound AS (
    SELECT id_descarga, dataset, recibido, len(lacking) = 0 AS header_ok,
        coalesce(len(fields) = len(header), false) AS well_formed,
        list_transform(fields, lambda f: if(f IN ('', 'NA', 'N/A', 'NaN', 'null'), NULL, f)) AS v,
        v[list_position(header, 'Sexo')] AS sexo,
        v[list_position(header, 'Espazo')] AS espazo,
        v[list_position(header, label_name)] AS label,
        v[list_position(header, 'Tempo')] AS tempo_text,
        v[list_position(header, 'CodEspazo')] AS code_text,
        v[list_position(header, 'DatoN')] AS value_text
    FROM records JOIN files USING (id_descarga)
    WHERE line_no > 1
),
statuses AS (
    SELECT id_descarga, dataset,
        CASE
            WHEN coalesce(body, '') = '' THEN 'empty'
            WHEN len(lacking) > 0 THEN 'bad_header'
            ELSE 'ok'
        END AS status,
        if(status = 'bad_header', array_to_string(lacking, ','), NULL) AS missing_columns
    FROM files
)
SELECT id_descarga, dataset, status, missing_columns,
    if(status = 'ok', count(well_formed), NULL) AS n_lines,
    if(status = 'ok', count(*) FILTER (NOT well_formed), NULL) AS n_malformed,
    if(status = 'ok', count(*) FILTER (well_formed AND value_text IS NULL), NULL) AS n_missing
FROM statuses LEFT JOIN bound USING (id_descarga, dataset)
GROUP BY id_descarga, dataset, status, missing_columns
