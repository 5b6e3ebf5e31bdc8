SELECT topic_partition, topic_offset, review_id, business_id, user_id, r.stars,
    CASE WHEN r.stars IN (4, 5) THEN 'positive' WHEN r.stars = 3 THEN 'neutral'
        WHEN r.stars IN (1, 2) THEN 'negative' END AS sentiment,
    b.name AS business_name, city, state, u.name AS user_name, fans
FROM decoded_reviews r LEFT JOIN current_businesses b USING (business_id) LEFT JOIN current_users u USING (user_id)
WHERE review_id IS NOT NULL
