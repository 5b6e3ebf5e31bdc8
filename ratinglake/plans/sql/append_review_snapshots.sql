SELECT review_id, user_id, business_id, stars, date, useful, funny, cool
FROM review_items
WHERE taken_at IS NOT NULL AND readable
