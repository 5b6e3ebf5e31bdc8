WITH starts AS (
    SELECT business_id, seq, timezone('UTC', arrived_at) AS valid_from,
        struct_pack(name, city, state, stars := if(isnan(stars), NULL, stars), is_open, categories) AS tracked
    FROM business_records WHERE business_id IS NOT NULL
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY business_id ORDER BY seq)
)
SELECT business_id, (row_number() OVER in_order)::INT AS version_no, tracked.*, valid_from,
    lead(valid_from) OVER in_order AS valid_to, valid_to IS NULL AS is_current
FROM starts
WINDOW in_order AS (PARTITION BY business_id ORDER BY seq)
