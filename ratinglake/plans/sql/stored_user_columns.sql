SELECT * EXCLUDE (arrived_at, friends) REPLACE (try_cast(average_stars::VARCHAR AS DECIMAL(3, 2)) AS average_stars),
    coalesce(len(string_split(friends, ',')), -1)::INT AS friends_count
FROM user_records WHERE user_id IS NOT NULL
