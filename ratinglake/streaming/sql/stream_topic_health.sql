SELECT topic, date_trunc('hour', sent_at) AS hour_start, sum(deliveries)::BIGINT AS deliveries, count(*) AS messages,
    sum(coalesce(octet_length(payload), 0))::BIGINT AS payload_bytes,
    max(coalesce(octet_length(payload), 0)) AS max_payload_bytes, count(*) FILTER (doc IS NULL) AS undecodable
FROM topic_messages GROUP BY topic, hour_start
