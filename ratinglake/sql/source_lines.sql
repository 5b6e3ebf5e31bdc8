-- Each source line with `cells`, its text by field name, which is null unless the line is a record.
WITH csv_lines AS (
    SELECT 'business' AS entity, * FROM business_csv UNION ALL SELECT 'user', * FROM user_csv
), csv_cells AS (
    SELECT *, string_split(header, ',') AS names, [
        nullif(CASE WHEN cell LIKE '"%' THEN replace(cell[2:-2], '""', '"') ELSE cell END, '')
        FOR cell IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
    ] AS pieces
    FROM csv_lines
)
SELECT entity, line_id, file_name, line, NULL::JSON AS doc,
    CASE WHEN line <> '' AND regexp_full_match(line || ',', '(?:(?:"(?:[^"]|"")*"|[^",]*),)+')
        AND len(pieces) <= len(names) THEN map(names, list_resize(pieces, len(names))) END AS cells
FROM csv_cells
UNION ALL
SELECT 'review', line_id, file_name, line, try_cast(line AS JSON) AS doc,
    CASE WHEN json_type(doc) = 'OBJECT' THEN map_from_entries([(k, doc ->> k) FOR k IN json_keys(doc)]) END
FROM review_jsonl
