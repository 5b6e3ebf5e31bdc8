WITH checked AS (
    SELECT 'business' AS entity, business_id AS id, stars, true AS has_time FROM business_records
    UNION ALL SELECT 'user', user_id, average_stars, true FROM user_records
    UNION ALL
    SELECT 'review', review_id, stars,
        strftime(try_cast(trim(date, ' ') AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = trim(date, ' ')
    FROM review_records
)
SELECT entity,
    CASE WHEN coalesce(trim(id, ' '), '') = '' THEN 'null_key'
        WHEN stars IS NULL OR isnan(stars) OR stars NOT BETWEEN 1 AND 5 THEN 'bad_stars'
        WHEN has_time IS NOT TRUE THEN 'bad_date' END AS reject_reason,
    count(*) AS records
FROM checked GROUP BY ALL
