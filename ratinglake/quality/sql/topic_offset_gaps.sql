SELECT topic, topic_partition, lag(topic_offset) OVER in_order + 1 AS first_missing, topic_offset - 1 AS last_missing,
    topic_offset - first_missing AS missing, lag(sent_at) OVER in_order AS sent_before, sent_at AS sent_after
FROM topic_messages
WINDOW in_order AS (PARTITION BY topic, topic_partition ORDER BY topic_offset)
QUALIFY missing > 0
