WITH sides AS (
    SELECT review_date, business_id, stars, true AS is_old FROM timed_review_records
    WHERE review_id IS NOT NULL AND timezone('UTC', arrived_at) < TIMESTAMP '2023-12-01'
    QUALIFY seq = max(seq) OVER (PARTITION BY review_id)
    UNION ALL SELECT review_date, business_id, stars, false FROM current_reviews
)
SELECT review_date, business_id,
    count(*) FILTER (is_old) AS old_reviews, coalesce(sum(stars) FILTER (is_old), 0)::BIGINT AS old_star_sum,
    count(*) FILTER (NOT is_old) AS new_reviews, coalesce(sum(stars) FILTER (NOT is_old), 0)::BIGINT AS new_star_sum
FROM sides WHERE stars BETWEEN 1 AND 5 AND review_date IS NOT NULL
GROUP BY review_date, business_id
HAVING old_reviews <> new_reviews OR old_star_sum <> new_star_sum
