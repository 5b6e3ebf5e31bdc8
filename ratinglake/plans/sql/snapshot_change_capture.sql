WITH numbered AS (
    SELECT *, dense_rank() OVER (PARTITION BY source_table ORDER BY snapshot_label) AS number FROM item_fields
), compared AS (
    SELECT source_table, number, item_key, older.item AS old_item, newer.item AS new_item,
        list_sort([
            k FOR k IN list_distinct(list_concat(map_keys(older.texts), map_keys(newer.texts)))
            IF older.texts[k] IS DISTINCT FROM newer.texts[k]
        ]) AS names
    FROM (SELECT * REPLACE (number + 1 AS number) FROM numbered) older
    FULL JOIN numbered newer USING (source_table, number, item_key)
)
SELECT source_table, snapshot_label, item_key,
    CASE WHEN old_item IS NULL THEN 'insert' WHEN new_item IS NULL THEN 'delete' ELSE 'update' END AS op,
    CASE WHEN op = 'update' THEN array_to_string(names, ',') END AS changed_fields, old_item, new_item
FROM compared JOIN (SELECT DISTINCT source_table, number, snapshot_label FROM numbered) USING (source_table, number)
WHERE number > 1 AND (op <> 'update' OR len(names) > 0)
