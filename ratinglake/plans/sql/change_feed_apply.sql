WITH deciding AS (
    SELECT DISTINCT source_table, item_key, new_item, change_seq, event_name
    FROM table_changes WHERE event_name IN ('INSERT', 'MODIFY', 'REMOVE')
    QUALIFY change_seq = max(change_seq) OVER (PARTITION BY source_table, item_key)
), last_snapshots AS (
    SELECT * FROM snapshot_entries QUALIFY snapshot_label = max(snapshot_label) OVER (PARTITION BY source_table)
)
SELECT source_table, item_key, new_item AS item, change_seq AS last_change_seq
FROM deciding WHERE event_name <> 'REMOVE'
UNION ALL
SELECT source_table, item_key, item, NULL FROM last_snapshots ANTI JOIN deciding USING (source_table, item_key)
