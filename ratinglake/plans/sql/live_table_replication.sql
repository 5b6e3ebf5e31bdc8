WITH versions AS (
    SELECT 'business_table' AS source_table, business_id AS item_key, sent_at, topic_partition, topic_offset,
        to_json(shaped) AS fields
    FROM (
        SELECT b.* REPLACE (
            coalesce(state_name, b.state) AS state,
            try_cast(latitude::VARCHAR AS DECIMAL(10, 7)) AS latitude,
            try_cast(longitude::VARCHAR AS DECIMAL(10, 7)) AS longitude,
            try_cast(stars::VARCHAR AS DECIMAL(2, 1)) AS stars
        )
        FROM decoded_businesses b LEFT JOIN state_names n ON b.state = n.state
        WHERE b.latitude IS NOT NULL AND categories IS NOT NULL
    ) shaped
    UNION ALL
    SELECT 'review_table', review_id, sent_at, topic_partition, topic_offset, to_json(shaped)
    FROM decoded_reviews shaped
    UNION ALL
    SELECT 'user_table', user_id, sent_at, topic_partition, topic_offset, to_json(shaped)
    FROM (
        SELECT * EXCLUDE (batch_id, friends),
            coalesce(len([p FOR p IN string_split(friends, ',') IF trim(p, ' ') NOT IN ('', 'None')]), 0)
                AS friends_count
        FROM decoded_users
    ) shaped
), run_ends AS (
    SELECT run_no, source_table, item_key, arg_max(fields, (sent_at, topic_partition, topic_offset)) AS fields
    FROM versions
    JOIN (VALUES (1, TIMESTAMP '2024-01-05'), (2, TIMESTAMP '2024-01-10'), (3, TIMESTAMP 'infinity')) runs(run_no, cut)
        ON sent_at < cut
    WHERE item_key IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT *, [
        k FOR k IN list_sort(json_keys(fields))
        IF k NOT IN ('sent_at', 'topic_partition', 'topic_offset') AND (fields ->> k) IS DISTINCT FROM (earlier ->> k)
    ] AS differing
    FROM (SELECT *, lag(fields) OVER (PARTITION BY source_table, item_key ORDER BY run_no) AS earlier FROM run_ends)
)
SELECT run_no, source_table, item_key, CASE WHEN earlier IS NULL THEN 'INSERT' ELSE 'MODIFY' END AS event_name,
    CASE WHEN earlier IS NOT NULL THEN array_to_string(differing, ',') END AS changed_fields
FROM compared
WHERE earlier IS NULL OR len(differing) > 0
