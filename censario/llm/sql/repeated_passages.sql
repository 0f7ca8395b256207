WITH texts AS (
    SELECT doc_id, regexp_extract_all(hex(encode(coalesce(text, ''))), '..') AS bytes FROM documents
),
places AS (
    SELECT doc_id, unnest(bytes) AS byte, generate_subscripts(bytes, 1) AS place FROM texts
),
passages AS (
    SELECT *, string_agg(byte, '') OVER ahead AS passage
    FROM places
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
),
repeats AS (
    SELECT doc_id, place, byte,
        length(passage) = 100 AND min(doc_id) OVER (PARTITION BY passage) < doc_id AS starts_repeat
    FROM passages
),
marked AS (
    SELECT *, bool_or(starts_repeat) OVER (in_text ROWS 49 PRECEDING) AS removed,
        bool_or(starts_repeat) OVER (in_text ROWS BETWEEN 50 PRECEDING AND 1 PRECEDING) AS follows
    FROM repeats
    WINDOW in_text AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id, count(place) AS n_bytes, count(*) FILTER (removed) AS n_removed,
    count(*) FILTER (removed AND follows IS NOT TRUE) AS n_spans,
    sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT removed), '')))
        AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
