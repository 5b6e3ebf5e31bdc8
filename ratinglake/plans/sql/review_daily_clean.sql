WITH trimmed AS (
    SELECT seq, stars, useful, funny, cool, nullif(trim(COLUMNS('_id$|^date$'), ' '), '') FROM review_records
)
SELECT seq, review_id, user_id, business_id, stars,
    CASE WHEN strftime(try_cast(date AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = date
        THEN try_cast(date AS TIMESTAMP) END AS review_ts,
    review_ts::DATE AS review_date, useful, funny, cool,
    CASE WHEN review_id IS NULL THEN 'null_key' WHEN stars IS NULL OR stars NOT BETWEEN 1 AND 5 THEN 'bad_stars'
        WHEN review_ts IS NULL THEN 'bad_date' END AS reject_reason
FROM trimmed
