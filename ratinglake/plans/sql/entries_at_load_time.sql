SELECT source_table, snapshot_label, item_key, item
FROM snapshot_entries JOIN labels_at_load USING (source_table, snapshot_label)
