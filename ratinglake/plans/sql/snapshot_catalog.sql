WITH sizes AS (SELECT source_table, snapshot_label, taken_at, count(*) AS entries FROM item_fields GROUP BY ALL)
SELECT source_table, snapshot_label, taken_at, lead(taken_at) OVER in_order AS superseded_at, entries,
    entries - lag(entries) OVER in_order AS entry_change,
    CASE WHEN lag(taken_at) OVER in_order IS NOT NULL
        THEN greatest(taken_at::DATE - lag(taken_at::DATE) OVER in_order - 1, 0)::INT END AS missed_days
FROM sizes
WINDOW in_order AS (PARTITION BY source_table, CASE WHEN taken_at IS NULL THEN snapshot_label END ORDER BY taken_at)
