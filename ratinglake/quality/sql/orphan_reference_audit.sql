WITH dangling AS (
    SELECT 'business' AS entity, business_id AS missing_id, arrived_at
    FROM current_reviews ANTI JOIN business_records USING (business_id)
    UNION ALL SELECT 'user', user_id, arrived_at FROM current_reviews ANTI JOIN user_records USING (user_id)
)
SELECT entity, missing_id, count(*) AS reviews,
    timezone('UTC', min(arrived_at)) AS first_arrived, timezone('UTC', max(arrived_at)) AS last_arrived
FROM dangling WHERE missing_id IS NOT NULL GROUP BY entity, missing_id
