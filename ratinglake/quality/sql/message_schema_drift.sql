WITH objects AS (
    SELECT *, count(*) OVER (PARTITION BY topic) AS usable FROM topic_messages WHERE doc IS NOT NULL
), declared_fields AS (
    SELECT 'business' AS topic, column_name FROM (DESCRIBE SELECT * EXCLUDE (seq, arrived_at) FROM business_records)
    UNION ALL SELECT 'reviews', column_name FROM (DESCRIBE SELECT * EXCLUDE (seq, arrived_at) FROM review_records)
    UNION ALL SELECT 'users', column_name FROM (DESCRIBE SELECT * EXCLUDE (seq, arrived_at) FROM user_records)
), sent AS (
    SELECT topic, usable, sent_at, field_name,
        CASE WHEN json_type(doc -> field_name) = 'VARCHAR' THEN 'string'
            WHEN json_type(doc -> field_name) NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN lower(json_type(doc -> field_name))
            WHEN isnan((doc ->> field_name)::DOUBLE) THEN 'nan' ELSE 'number' END AS json_kind
    FROM objects, unnest(json_keys(doc)) AS names(field_name)
)
SELECT sent.topic, field_name, json_kind, column_name IS NOT NULL AS declared, count(*) AS messages,
    count(*) / min(usable) AS share, min(sent_at) AS first_sent, max(sent_at) AS last_sent
FROM sent LEFT JOIN declared_fields d ON d.topic = sent.topic AND column_name = field_name
GROUP BY ALL
