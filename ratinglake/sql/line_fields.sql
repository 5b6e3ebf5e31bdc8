-- Each source record with three maps: its text fields, its finite numbers, and its whole 32-bit numbers.
SELECT entity, line_id,
    map_from_entries([e FOR e IN map_entries(cells) IF doc IS NULL OR json_type(doc -> e.key) = 'VARCHAR']) AS texts,
    map_from_entries([
        (e.key, e.value::DOUBLE) FOR e IN map_entries(cells)
        IF isfinite(try_cast(e.value AS DOUBLE)) AND (doc IS NULL OR json_type(doc -> e.key) <> 'VARCHAR')
    ]) AS numbers,
    map_from_entries([(e.key, try_cast(e.value AS INT)) FOR e IN map_entries(numbers) IF e.value % 1 = 0]) AS ints
FROM source_lines
WHERE cells IS NOT NULL
