SELECT * EXCLUDE (snapshot_label, taken_at, readable) FROM review_items
WHERE readable AND snapshot_label = (SELECT snapshot_label FROM labels_at_load WHERE source_table = 'review_table')
