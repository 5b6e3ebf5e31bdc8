WITH ratings AS (SELECT user_id, business_id, arg_max(stars, seq) AS stars FROM rated_reviews GROUP BY ALL)
SELECT l.user_id, count(*) AS comparisons, count(DISTINCT friend_id) AS friends_compared,
    avg(abs(own.stars - other.stars)) AS mean_gap, avg((own.stars = other.stars)::INT) AS same_share
FROM friend_listings l
JOIN ratings own ON own.user_id = l.user_id
JOIN ratings other ON other.user_id = l.friend_id AND other.business_id = own.business_id
GROUP BY l.user_id
