-- The readable entries of the business snapshots, typed.
SELECT snapshot_label, item_key AS business_id, texts['name'] AS name, texts['city'] AS city,
    texts['state'] AS state, try_cast(texts['latitude'] AS DECIMAL(10, 7)) AS latitude,
    try_cast(texts['longitude'] AS DECIMAL(10, 7)) AS longitude, try_cast(texts['stars'] AS DECIMAL(2, 1)) AS stars,
    ints['review_count'] AS review_count, ints['is_open'] AS is_open, texts['category'] AS category
FROM item_fields WHERE source_table = 'business_table' AND doc IS NOT NULL
