WITH firsts AS (
    SELECT seq, business_id, review_id, stars, timezone('UTC', arrived_at) AS arrived_at FROM review_records
    WHERE review_id IS NOT NULL AND business_id IS NOT NULL AND stars BETWEEN 1 AND 5
    QUALIFY seq = min(seq) OVER (PARTITION BY business_id, review_id)
)
SELECT seq, business_id, review_id, lag(arrived_at, 2) OVER in_order AS started_at, arrived_at AS alerted_at
FROM firsts
WINDOW in_order AS (PARTITION BY business_id ORDER BY seq)
QUALIFY stars <= 2 AND lag(stars) OVER in_order <= 2 AND lag(stars, 2) OVER in_order <= 2
    AND lag(stars, 3, 5) OVER in_order > 2
