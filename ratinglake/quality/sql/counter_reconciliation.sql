WITH pairs AS (
    SELECT 'business' AS entity, business_id AS record_id, review_count, b.stars AS declared, r.stars
    FROM current_businesses b LEFT JOIN rated_reviews r USING (business_id)
    UNION ALL
    SELECT 'user', user_id, review_count, average_stars, stars
    FROM current_users LEFT JOIN rated_reviews USING (user_id)
)
SELECT entity, record_id, review_count AS declared_count, count(stars) AS held_count,
    review_count - count(stars) AS count_gap, if(isnan(declared), NULL, declared) AS declared_stars,
    avg(stars) AS held_stars
FROM pairs GROUP BY entity, record_id, review_count, declared
