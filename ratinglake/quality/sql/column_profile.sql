WITH fields AS (
    SELECT 'business' AS entity, column_name AS field_name FROM (DESCRIBE business_records)
    UNION ALL SELECT 'review', column_name FROM (DESCRIBE review_records)
    UNION ALL SELECT 'user', column_name FROM (DESCRIBE user_records)
), records AS (
    SELECT 'business' AS entity, to_json(business_records) AS doc FROM business_records
    UNION ALL SELECT 'review', to_json(review_records) FROM review_records
    UNION ALL SELECT 'user', to_json(user_records) FROM user_records
), cells AS (
    SELECT entity, field_name, doc,
        CASE WHEN json_type(doc -> field_name) = 'VARCHAR' THEN doc ->> field_name END AS text,
        CASE WHEN text IS NULL THEN nullif((doc ->> field_name)::DOUBLE, 'NaN') END AS number
    FROM fields LEFT JOIN records USING (entity)
    WHERE field_name NOT IN ('seq', 'arrived_at')
)
SELECT entity, field_name, count(doc) AS n_rows, count(doc) - count(text) - count(number) AS n_missing,
    count(DISTINCT text) + count(DISTINCT number) AS n_distinct,
    min(number) AS min_value, max(number) AS max_value, max(length(text))::INT AS max_length
FROM cells GROUP BY entity, field_name
