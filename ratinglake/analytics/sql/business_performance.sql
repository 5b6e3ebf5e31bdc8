SELECT business_id, name, state, count(*) AS reviews, count(DISTINCT user_id) AS reviewers,
    sum(r.stars) / count(*) AS mean_stars,
    (row_number() OVER (PARTITION BY state ORDER BY mean_stars DESC, reviews DESC, business_id))::INT AS state_rank
FROM rated_reviews r JOIN current_businesses USING (business_id) GROUP BY business_id, name, state
