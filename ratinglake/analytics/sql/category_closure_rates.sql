SELECT state, category, count(*) AS businesses, count(*) FILTER (is_open = 0) AS closed,
    closed / businesses AS closure_rate,
    avg(stars) FILTER (is_open = 1 AND stars BETWEEN 1 AND 5) AS open_mean_stars,
    avg(stars) FILTER (is_open = 0 AND stars BETWEEN 1 AND 5) AS closed_mean_stars
FROM current_businesses JOIN business_categories USING (business_id)
WHERE is_open IN (0, 1) GROUP BY state, category
