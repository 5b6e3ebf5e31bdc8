-- Each message of the three topics once, with its payload as `doc` if that is a JSON object.
SELECT topic, topic_partition, topic_offset, batch_id, payload, deliveries,
    timezone('UTC', sent_at) AS sent_at,
    CASE WHEN json_type(try(decode(payload)::JSON)) = 'OBJECT' THEN try(decode(payload)::JSON) END AS doc,
    CASE WHEN json_type(doc, id_field) = 'VARCHAR' THEN doc ->> id_field END AS record_id
FROM (
    SELECT 'business' AS topic, '$.business_id' AS id_field, *, count(*) AS deliveries
    FROM business_messages GROUP BY ALL
    UNION ALL SELECT 'reviews', '$.review_id', *, count(*) FROM review_messages GROUP BY ALL
    UNION ALL SELECT 'users', '$.user_id', *, count(*) FROM user_messages GROUP BY ALL
)
