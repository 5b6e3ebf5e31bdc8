SELECT seq, to_json(struct_pack(review_id, user_id, business_id, stars, date, useful, funny, cool))::VARCHAR AS message
FROM review_records
