WITH classified AS (
    SELECT entity, file_name, texts[entity || '_id'] AS id,
        CASE WHEN coalesce(line, '') = '' THEN 'blank' WHEN cells IS NULL THEN 'malformed'
            WHEN id IS NULL THEN 'keyless' ELSE 'good' END AS class
    FROM source_lines LEFT JOIN line_fields USING (entity, line_id)
)
SELECT entity, file_name, count(*) AS total_lines, count(*) FILTER (class = 'blank') AS blank_lines,
    count(*) FILTER (class = 'malformed') AS malformed_lines, count(*) FILTER (class = 'keyless') AS keyless_lines,
    count(*) FILTER (class = 'good') AS good_lines, count(DISTINCT id) AS distinct_ids
FROM classified GROUP BY entity, file_name
