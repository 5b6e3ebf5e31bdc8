SELECT state, count(*) AS reviews, count(*) FILTER (r.stars >= 4) AS positive,
    count(*) FILTER (r.stars = 3) AS neutral, count(*) FILTER (r.stars <= 2) AS negative,
    positive / reviews AS positive_share, neutral / reviews AS neutral_share, negative / reviews AS negative_share
FROM rated_reviews r LEFT JOIN current_businesses USING (business_id) GROUP BY state
