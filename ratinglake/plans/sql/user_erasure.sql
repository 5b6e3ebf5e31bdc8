WITH changes AS (
    SELECT DISTINCT source_table, item_key, change_seq, event_name, new_item AS item FROM table_changes
), gone AS (
    SELECT source_table, item_key FROM changes
    WHERE source_table = 'user_table' AND event_name IN ('INSERT', 'MODIFY', 'REMOVE')
    GROUP BY ALL HAVING arg_max(event_name, change_seq) = 'REMOVE'
), versions AS (
    SELECT source_table, item_key, try_cast(item AS JSON) -> 'user_id' -> 'S' AS writer
    FROM (SELECT * FROM snapshot_entries UNION ALL BY NAME SELECT * FROM changes)
    WHERE source_table = 'review_table'
), erased AS (
    SELECT *, true AS is_erased FROM gone
    UNION
    SELECT source_table, item_key, true FROM versions
    WHERE json_type(writer) = 'VARCHAR' AND (writer ->> '$') IN (SELECT item_key FROM gone)
)
SELECT 'snapshot' AS store, source_table, item_key, snapshot_label, NULL::BIGINT AS change_seq,
    NULL::VARCHAR AS event_name, item
FROM snapshot_entries ANTI JOIN erased USING (source_table, item_key)
UNION ALL
SELECT 'feed', source_table, item_key, NULL, change_seq, event_name, CASE WHEN is_erased IS NULL THEN item END
FROM changes LEFT JOIN erased USING (source_table, item_key)
WHERE is_erased IS NULL OR event_name = 'REMOVE'
