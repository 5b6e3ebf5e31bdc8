WITH waits AS (
    SELECT seq, review_id, business_id, epoch_us(known_since) - epoch_us(arrived_at) AS micros
    FROM review_records
    LEFT JOIN (
        SELECT business_id, min(arrived_at) AS known_since FROM business_records GROUP BY ALL
    ) USING (business_id)
    WHERE review_id IS NOT NULL AND business_id IS NOT NULL
)
SELECT seq, review_id, business_id,
    CASE WHEN micros <= 0 THEN 'ready' WHEN micros <= 7 * 86400e6 THEN 'waited' ELSE 'unmatched' END AS status,
    CASE status WHEN 'ready' THEN 0 WHEN 'waited' THEN micros // 1000000 END AS wait_seconds
FROM waits
