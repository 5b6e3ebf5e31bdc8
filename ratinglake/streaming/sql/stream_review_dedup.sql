SELECT * EXCLUDE (arrived_at) FROM review_records
WHERE review_id IS NOT NULL
QUALIFY coalesce(epoch_us(arrived_at) - lag(epoch_us(arrived_at)) OVER (
    PARTITION BY review_id, user_id, business_id, stars, date, useful, funny, cool ORDER BY seq
) > 86400e6, true)
