-- The records of the business files.
SELECT line_id, texts['business_id'] AS business_id, texts['name'] AS name, texts['city'] AS city,
    texts['state'] AS state, numbers['latitude'] AS latitude, numbers['longitude'] AS longitude,
    numbers['stars'] AS stars, ints['review_count'] AS review_count, ints['is_open'] AS is_open,
    texts['categories'] AS categories
FROM line_fields WHERE entity = 'business'
