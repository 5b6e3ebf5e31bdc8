WITH moments AS (
    SELECT user_id, review_ts, count(DISTINCT review_id) AS n,
        coalesce(review_ts > lag(review_ts) OVER (PARTITION BY user_id ORDER BY review_ts) + INTERVAL 30 MINUTES, true)
            AS opens
    FROM timed_review_records WHERE review_id IS NOT NULL AND user_id IS NOT NULL AND review_ts IS NOT NULL
    GROUP BY user_id, review_ts
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY user_id ORDER BY review_ts) AS session_no FROM moments
)
SELECT user_id, min(review_ts) AS session_start, max(review_ts) AS session_end, sum(n)::BIGINT AS reviews
FROM numbered GROUP BY user_id, session_no
