SELECT review_id, r.user_id, r.business_id, r.stars, date, r.useful, r.funny, r.cool,
    b.seq IS NOT NULL AS business_found, b.name AS business_name, city, state, categories, is_open,
    if(isnan(b.stars), NULL, b.stars) AS business_stars,
    u.seq IS NOT NULL AS user_found, u.name AS user_name, fans,
    if(isnan(average_stars), NULL, average_stars) AS user_average_stars
FROM current_reviews r LEFT JOIN current_businesses b USING (business_id) LEFT JOIN current_users u USING (user_id)
