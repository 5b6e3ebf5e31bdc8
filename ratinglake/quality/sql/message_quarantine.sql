SELECT topic, topic_partition, topic_offset, sent_at,
    CASE WHEN coalesce(octet_length(payload), 0) = 0 THEN 'empty_payload' WHEN doc IS NULL THEN 'bad_json'
        ELSE 'null_key' END AS reason,
    try(decode(payload)) AS payload_text
FROM topic_messages WHERE record_id IS NULL
