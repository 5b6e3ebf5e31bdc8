-- The entries of the review snapshots, typed.
SELECT snapshot_label, taken_at, doc IS NOT NULL AS readable, item_key AS review_id, texts['user_id'] AS user_id,
    texts['business_id'] AS business_id, ints['stars'] AS stars, texts['date'] AS date,
    ints['useful'] AS useful, ints['funny'] AS funny, ints['cool'] AS cool
FROM item_fields WHERE source_table = 'review_table'
