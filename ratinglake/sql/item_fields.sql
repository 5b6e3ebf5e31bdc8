-- Each snapshot entry with two maps: its attributes' text, and those that are whole 32-bit numbers.
SELECT *,
    CASE WHEN strftime(try_strptime(snapshot_label, '%Y-%m-%d-%H-%M-%S'), '%Y-%m-%d-%H-%M-%S') = snapshot_label
        THEN try_strptime(snapshot_label, '%Y-%m-%d-%H-%M-%S') END AS taken_at,
    CASE WHEN json_type(try_cast(item AS JSON)) = 'OBJECT' THEN try_cast(item AS JSON) END AS doc,
    map_from_entries([(k, coalesce(doc -> k ->> 'S', doc -> k ->> 'N')) FOR k IN json_keys(doc)]) AS texts,
    map_from_entries([
        (e.key, try_cast(e.value::DOUBLE AS INT)) FOR e IN map_entries(texts) IF try_cast(e.value AS DOUBLE) % 1 = 0
    ]) AS ints
FROM snapshot_entries
