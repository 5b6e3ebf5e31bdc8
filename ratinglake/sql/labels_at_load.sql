-- The snapshot of each table that a load at the default load time chooses.
SELECT source_table, max(snapshot_label) AS snapshot_label
FROM item_fields WHERE taken_at <= TIMESTAMP '2024-01-03 12:00:00' GROUP BY source_table
