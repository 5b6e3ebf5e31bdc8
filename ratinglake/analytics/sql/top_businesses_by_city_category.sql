WITH scores AS (
    SELECT business_id, count(*) AS reviews,
        (sum(stars) + 10 * (SELECT avg(stars) FROM rated_reviews)) / (count(*) + 10) AS score
    FROM rated_reviews GROUP BY business_id
)
SELECT state, city, category,
    (row_number() OVER (
        PARTITION BY state, city, category ORDER BY score DESC, reviews DESC, business_id
    ))::INT AS place,
    business_id, name, reviews, score
FROM current_businesses JOIN scores USING (business_id) JOIN business_categories USING (business_id)
WHERE is_open = 1 AND state IS NOT NULL AND city IS NOT NULL
QUALIFY place <= 5
