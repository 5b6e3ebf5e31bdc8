WITH strict AS (
    SELECT * REPLACE (
        map_from_entries([e FOR e IN map_entries(ints) IF json_type(doc -> e.key) <> 'DOUBLE']) AS ints
    )
    FROM message_fields WHERE topic = 'reviews'
)
SELECT topic_partition, topic_offset, texts['review_id'] AS review_id, texts['user_id'] AS user_id,
    texts['business_id'] AS business_id, ints['stars'] AS stars, texts['date'] AS date,
    ints['useful'] AS useful, ints['funny'] AS funny, ints['cool'] AS cool
FROM review_messages JOIN strict USING (topic_partition, topic_offset)
