-- Every review row with its time of writing, if its date is a real time in the standard format.
SELECT *,
    CASE WHEN strftime(try_cast(date AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = date
        THEN try_cast(date AS TIMESTAMP) END AS review_ts,
    review_ts::DATE AS review_date
FROM review_records
