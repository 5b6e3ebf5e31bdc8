SELECT topic_partition, topic_offset, batch_id,
    CASE WHEN repeats.batch_id IS NOT NULL THEN 'rejected_batch'
        WHEN coalesce(octet_length(payload), 0) = 0 THEN 'empty_payload'
        WHEN doc IS NULL THEN 'bad_json' WHEN record_id IS NULL THEN 'null_key' END AS reason
FROM topic_messages
LEFT JOIN (SELECT DISTINCT batch_id FROM decoded_users GROUP BY batch_id, user_id HAVING count(*) > 1) repeats
    USING (batch_id)
WHERE topic = 'users' AND reason IS NOT NULL
