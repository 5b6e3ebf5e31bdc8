-- Each message with three maps: its text fields, its numbers, and its whole 32-bit numbers.
SELECT * EXCLUDE (payload),
    map_from_entries([(k, doc ->> k) FOR k IN json_keys(doc) IF json_type(doc -> k) = 'VARCHAR']) AS texts,
    map_from_entries([
        (k, nullif((doc ->> k)::DOUBLE, 'NaN'))
        FOR k IN json_keys(doc) IF json_type(doc -> k) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
    ]) AS numbers,
    map_from_entries([(e.key, try_cast(e.value AS INT)) FOR e IN map_entries(numbers) IF e.value % 1 = 0]) AS ints
FROM topic_messages
