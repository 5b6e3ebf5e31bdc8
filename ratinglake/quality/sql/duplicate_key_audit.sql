WITH contents AS (
    SELECT 'business' AS entity, business_id AS id, copies
    FROM (SELECT * EXCLUDE (seq, arrived_at), count(*) AS copies FROM business_records GROUP BY ALL)
    UNION ALL SELECT 'review', review_id, copies
    FROM (SELECT * EXCLUDE (seq, arrived_at), count(*) AS copies FROM review_records GROUP BY ALL)
    UNION ALL SELECT 'user', user_id, copies
    FROM (SELECT * EXCLUDE (seq, arrived_at), count(*) AS copies FROM user_records GROUP BY ALL)
), ids AS (
    SELECT entity, id, sum(copies)::BIGINT AS n, count(*) AS versions FROM contents GROUP BY entity, id
)
SELECT entity, coalesce(sum(n), 0)::BIGINT AS n_rows, count(n) AS n_keys, n_rows > n_keys AS has_duplicates,
    coalesce(max(n) FILTER (id IS NULL), 0) AS null_key_rows, count(id) FILTER (n > 1) AS repeated_keys,
    count(id) FILTER (versions > 1) AS conflicting_keys, coalesce(max(n) FILTER (id IS NOT NULL), 0) AS max_rows_per_key
FROM unnest(['business', 'review', 'user']) AS entities(entity) LEFT JOIN ids USING (entity)
GROUP BY entity
