SELECT review_id, user_id, business_id, stars, date, useful, funny, cool FROM current_reviews
