SELECT snapshot_label,
    u.* EXCLUDE (seq, arrived_at, friends)
        REPLACE (try_cast(average_stars::VARCHAR AS DECIMAL(3, 2)) AS average_stars),
    coalesce(len(string_split(friends, ',')), -1)::INT AS friends_count
FROM user_records u JOIN export_times ON arrived_at <= taken_at
WHERE user_id IS NOT NULL
QUALIFY seq = max(seq) OVER (PARTITION BY snapshot_label, user_id)
