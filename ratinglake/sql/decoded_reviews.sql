-- The messages of the reviews topic, decoded.
SELECT sent_at, topic_partition, topic_offset, texts['review_id'] AS review_id, texts['user_id'] AS user_id,
    texts['business_id'] AS business_id, ints['stars'] AS stars, texts['date'] AS date,
    ints['useful'] AS useful, ints['funny'] AS funny, ints['cool'] AS cool
FROM message_fields WHERE topic = 'reviews'
