WITH sides AS (
    SELECT review_id, timezone('UTC', arrived_at) < TIMESTAMP '2023-12-01' AS is_stored,
        arg_max(struct_pack(user_id, business_id, stars, date, useful, funny, cool), seq) AS fields
    FROM review_records WHERE review_id IS NOT NULL GROUP BY ALL
)
SELECT review_id, unnest(coalesce(b.fields, s.fields)),
    CASE WHEN s.is_stored IS NULL THEN 'inserted' WHEN b.is_stored IS NULL THEN 'untouched'
        WHEN s.fields IS NOT DISTINCT FROM b.fields THEN 'unchanged' ELSE 'updated' END AS outcome
FROM (FROM sides WHERE is_stored) s FULL JOIN (FROM sides WHERE NOT is_stored) b USING (review_id)
