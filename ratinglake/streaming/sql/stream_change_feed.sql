WITH versions AS (
    SELECT seq, business_id, timezone('UTC', arrived_at) AS arrived_at, lag(seq) OVER in_order AS previous_seq,
        to_json(business_records) AS new_row, lag(to_json(business_records)) OVER in_order AS old_row
    FROM business_records WHERE business_id IS NOT NULL
    WINDOW in_order AS (PARTITION BY business_id ORDER BY seq)
)
SELECT seq, business_id, arrived_at, CASE WHEN old_row IS NULL THEN 'insert' ELSE 'update' END AS op, previous_seq,
    array_to_string(list_sort([
        k FOR k IN json_keys(old_row)
        IF k NOT IN ('seq', 'arrived_at') AND (old_row ->> k) IS DISTINCT FROM (new_row ->> k)
            AND NOT list_has_all([(old_row -> k)::VARCHAR, (new_row -> k)::VARCHAR], ['0.0', '-0.0'])
    ]), ',') AS changed_fields
FROM versions WHERE old_row IS NULL OR changed_fields <> ''
