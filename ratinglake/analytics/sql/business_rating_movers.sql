WITH years AS (
    SELECT business_id, year(review_date)::INT AS review_year, count(*) AS n, sum(stars) AS total
    FROM counted_reviews GROUP BY ALL HAVING n >= 5
)
SELECT y.business_id, y.review_year, y.n AS reviews, y.total / y.n AS mean_stars,
    p.n AS prior_reviews, p.total / p.n AS prior_mean_stars,
    CASE WHEN mean_stars > prior_mean_stars THEN 'up' ELSE 'down' END AS direction
FROM years y JOIN years p ON p.business_id = y.business_id AND p.review_year = y.review_year - 1
WHERE 2 * abs(y.total * p.n - p.total * y.n) >= y.n * p.n
