SELECT topic_partition, topic_offset, timezone('UTC', sent_at) AS sent_at, batch_id,
    octet_length(payload)::INT AS payload_bytes
FROM review_messages
