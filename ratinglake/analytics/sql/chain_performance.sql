WITH outlet_totals AS (
    SELECT business_id, lower(trim(name, ' ')) AS chain_name, state, is_open,
        count(review_id) AS n, sum(r.stars) AS total, avg(r.stars) AS mean
    FROM current_businesses LEFT JOIN rated_reviews r USING (business_id) GROUP BY ALL
)
SELECT chain_name, count(*) AS outlets, count(*) FILTER (is_open = 1) AS open_outlets,
    count(DISTINCT state) AS states, sum(n)::BIGINT AS reviews, sum(total) / sum(n) AS mean_stars,
    min(mean) AS worst_outlet_stars, max(mean) AS best_outlet_stars
FROM outlet_totals WHERE chain_name <> '' GROUP BY chain_name HAVING outlets >= 2
