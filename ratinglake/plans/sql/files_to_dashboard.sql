WITH businesses AS (
    SELECT business_id, coalesce(state_name, state) AS state
    FROM business_lines LEFT JOIN state_names USING (state)
    WHERE latitude IS NOT NULL AND categories IS NOT NULL
    QUALIFY line_id = max(line_id) OVER (PARTITION BY business_id)
), reviews AS (
    SELECT * FROM review_lines WHERE review_id IS NOT NULL
    QUALIFY line_id = max(line_id) OVER (PARTITION BY review_id)
), users AS (
    SELECT DISTINCT texts['user_id'] AS user_id FROM line_fields WHERE entity = 'user'
)
SELECT state, count(*) AS reviews, count(DISTINCT b.business_id) AS businesses,
    count(DISTINCT u.user_id) AS reviewers, avg(stars) AS mean_stars
FROM reviews r
LEFT JOIN businesses b ON b.business_id = r.business_id
LEFT JOIN users u ON u.user_id = r.user_id
WHERE stars BETWEEN 1 AND 5
GROUP BY state
