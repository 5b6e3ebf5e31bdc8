WITH usable AS (
    SELECT DISTINCT review_id, business_id, review_ts, review_date FROM timed_review_records
    WHERE review_id IS NOT NULL AND business_id IS NOT NULL AND review_ts IS NOT NULL
)
SELECT review_date - days_back AS period_start, business_id, count(*) AS reviews, max(review_ts) AS last_review
FROM (SELECT *, unnest([0, 1, 2, 3, 4, 5, 6]) AS days_back FROM usable)
GROUP BY period_start, business_id HAVING reviews >= 5
