WITH links AS (
    SELECT user_id, friend_id, bool_or(outward) AS lists, bool_or(NOT outward) AS is_listed
    FROM (
        SELECT user_id, friend_id, true AS outward FROM friend_listings
        UNION ALL SELECT friend_id, user_id, false FROM friend_listings
    ) GROUP BY user_id, friend_id
), corners AS (
    SELECT a.user_id, count(*) AS triangles
    FROM links a JOIN links b ON b.user_id = a.user_id AND a.friend_id < b.friend_id
    JOIN links c ON c.user_id = a.friend_id AND c.friend_id = b.friend_id
    GROUP BY a.user_id
)
SELECT user_id, count(*) FILTER (lists) AS listed, count(*) FILTER (is_listed) AS listed_by,
    count(*) FILTER (lists AND is_listed) AS mutual, count(friend_id) AS linked,
    coalesce(max(triangles), 0) AS triangles
FROM current_users LEFT JOIN links USING (user_id) LEFT JOIN corners USING (user_id) GROUP BY user_id
