WITH together AS (
    SELECT 'business' AS entity, seq, business_id AS record_id, name, city, state, stars FROM business_records
    UNION ALL SELECT 'user', seq, user_id, name, NULL, NULL, average_stars FROM user_records
), trimmed AS (
    SELECT entity, seq, nullif(trim(COLUMNS('record_id|name|city|state'), ' '), ''),
        if(isnan(stars), NULL, stars) AS stars
    FROM together
)
SELECT *, CASE WHEN record_id IS NULL THEN 'null_key'
    WHEN stars IS NULL OR stars NOT BETWEEN 1 AND 5 THEN 'bad_stars' END AS reject_reason
FROM trimmed
