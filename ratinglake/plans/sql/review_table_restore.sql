WITH replayed AS (
    SELECT * EXCLUDE (sent_at, topic_partition, topic_offset)
    FROM decoded_reviews
    WHERE review_id IS NOT NULL AND sent_at >= (SELECT coalesce(max(taken_at), '-infinity') FROM review_items)
    QUALIFY row_number() OVER (
        PARTITION BY review_id ORDER BY sent_at DESC, topic_partition DESC, topic_offset DESC
    ) = 1
)
SELECT *, 'replay' AS origin FROM replayed
UNION ALL
SELECT * EXCLUDE (snapshot_label, taken_at, readable), 'snapshot'
FROM review_items ANTI JOIN replayed USING (review_id)
WHERE taken_at = (SELECT max(taken_at) FROM review_items)
