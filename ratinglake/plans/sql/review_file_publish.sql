WITH rewritten AS (
    SELECT *, CASE WHEN length(date) = 10 THEN date || ' 00:00:00' ELSE replace(date, 'T', ' ') END AS standard
    FROM review_lines
)
SELECT * EXCLUDE (line_id, standard) REPLACE (
    CASE WHEN strftime(try_cast(standard AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = standard
        THEN standard ELSE date END AS date
)
FROM rewritten
