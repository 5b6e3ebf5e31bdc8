WITH compared AS (
    SELECT *, CASE WHEN business_id IS NOT NULL THEN avg(stars) OVER (PARTITION BY business_id) END AS business_mean
    FROM counted_reviews
), people AS (
    SELECT user_id, fans, coalesce(list_sum([*COLUMNS('^compliment_')]), 0)::BIGINT AS compliments FROM current_users
)
SELECT user_id, fans, compliments, count(review_id) AS reviews, count(DISTINCT business_id) AS businesses,
    coalesce(sum(list_sum([useful, funny, cool])), 0)::BIGINT AS votes, min(review_ts) AS first_review,
    max(review_ts) AS last_review, avg(stars) AS mean_stars, avg(business_mean) AS peer_stars
FROM people LEFT JOIN compared USING (user_id) GROUP BY user_id, fans, compliments
