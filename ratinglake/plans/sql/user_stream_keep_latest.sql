SELECT * EXCLUDE (sent_at, topic_partition, topic_offset, batch_id, friends),
    coalesce(len([p FOR p IN string_split(friends, ',') IF trim(p, ' ') NOT IN ('', 'None')]), 0)::INT AS friends_count
FROM decoded_users
WHERE user_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY sent_at DESC, topic_partition DESC, topic_offset DESC) = 1
