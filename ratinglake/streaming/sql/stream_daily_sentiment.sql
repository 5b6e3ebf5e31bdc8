WITH ratings AS (
    SELECT business_id, stars, review_date, timezone('UTC', min(arrived_at)) > review_ts + INTERVAL 48 HOURS AS is_late
    FROM timed_review_records WHERE review_id IS NOT NULL AND stars BETWEEN 1 AND 5 AND review_ts IS NOT NULL
    GROUP BY review_id, business_id, stars, review_ts, review_date
)
SELECT review_date, state, count(*) FILTER (NOT is_late AND r.stars >= 4) AS positive,
    count(*) FILTER (NOT is_late AND r.stars = 3) AS neutral,
    count(*) FILTER (NOT is_late AND r.stars <= 2) AS negative, count(*) FILTER (is_late) AS late
FROM ratings r LEFT JOIN current_businesses USING (business_id) GROUP BY review_date, state
