SELECT cells_per_degree, floor(latitude * cells_per_degree)::INT AS cell_y,
    floor(longitude * cells_per_degree)::INT AS cell_x, count(DISTINCT business_id) AS businesses,
    count(DISTINCT business_id) FILTER (is_open = 1) AS open_businesses,
    count(review_id) AS reviews, avg(r.stars) AS mean_stars
FROM (SELECT *, unnest([1, 16, 128]) AS cells_per_degree FROM current_businesses)
LEFT JOIN rated_reviews r USING (business_id)
WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND NOT isnan(latitude + longitude)
GROUP BY ALL
