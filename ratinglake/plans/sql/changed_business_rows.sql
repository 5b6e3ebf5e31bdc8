WITH attributes AS (
    SELECT change_seq, event_name, try_cast(new_item AS JSON) AS doc,
        map_from_entries([(k, coalesce(doc -> k ->> 'S', doc -> k ->> 'N')) FOR k IN json_keys(doc)]) AS texts,
        map_from_entries([
            (e.key, try_cast(e.value::DOUBLE AS INT)) FOR e IN map_entries(texts)
            IF try_cast(e.value AS DOUBLE) % 1 = 0
        ]) AS ints
    FROM table_changes WHERE source_table = 'business_table'
)
SELECT change_seq, event_name, texts['business_id'] AS business_id, texts['name'] AS name, texts['city'] AS city,
    texts['state'] AS state, try_cast(texts['latitude'] AS DECIMAL(10, 7)) AS latitude,
    try_cast(texts['longitude'] AS DECIMAL(10, 7)) AS longitude, try_cast(texts['stars'] AS DECIMAL(2, 1)) AS stars,
    ints['review_count'] AS review_count, ints['is_open'] AS is_open, texts['category'] AS category
FROM attributes
