SELECT * EXCLUDE (sent_at, topic_partition, topic_offset, batch_id, friends),
    coalesce(len(string_split(friends, ',')), -1)::INT AS friends_count
FROM decoded_users
WHERE user_id IS NOT NULL
    AND batch_id NOT IN (SELECT batch_id FROM decoded_users GROUP BY batch_id, user_id HAVING count(*) > 1)
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY sent_at DESC, topic_partition DESC, topic_offset DESC) = 1
