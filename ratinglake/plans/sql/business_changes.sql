WITH earlier AS (
    SELECT * FROM business_records WHERE timezone('UTC', arrived_at) <= TIMESTAMP '2023-01-01'
    QUALIFY seq = max(seq) OVER (PARTITION BY business_id)
), sides AS (
    SELECT business_id, CASE WHEN e.seq IS NOT NULL THEN to_json(e) END AS old_row, to_json(b) AS new_row
    FROM current_businesses b LEFT JOIN earlier e USING (business_id)
)
SELECT business_id, CASE WHEN old_row IS NULL THEN 'insert' ELSE 'update' END AS op,
    array_to_string(list_sort([
        k FOR k IN json_keys(old_row)
        IF k NOT IN ('seq', 'arrived_at') AND (old_row ->> k) IS DISTINCT FROM (new_row ->> k)
            AND NOT list_has_all([(old_row -> k)::VARCHAR, (new_row -> k)::VARCHAR], ['0.0', '-0.0'])
    ]), ',') AS changed_fields
FROM sides WHERE old_row IS NULL OR changed_fields <> ''
