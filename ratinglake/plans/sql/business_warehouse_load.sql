SELECT * EXCLUDE (snapshot_label) FROM business_items
WHERE snapshot_label = (SELECT snapshot_label FROM labels_at_load WHERE source_table = 'business_table')
