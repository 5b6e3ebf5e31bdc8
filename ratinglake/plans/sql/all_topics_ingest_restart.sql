WITH staged AS (
    SELECT topic, record_id, CASE WHEN sent_at < TIMESTAMP '2024-01-08' THEN 1 ELSE 2 END AS read_in,
        topic <> 'business' OR (numbers['latitude'] IS NOT NULL AND texts['categories'] IS NOT NULL) AS kept
    FROM message_fields
)
SELECT run_no, topic,
    count(*) FILTER (read_in = run_no) AS messages_read,
    count(*) FILTER (read_in = run_no AND record_id IS NULL) AS quarantined,
    count(DISTINCT record_id) FILTER (read_in <= run_no AND kept) AS table_rows
FROM (SELECT unnest([1, 2, 3]) AS run_no, topic FROM unnest(['business', 'reviews', 'users']) AS topics(topic))
LEFT JOIN staged USING (topic)
GROUP BY run_no, topic
