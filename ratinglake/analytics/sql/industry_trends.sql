SELECT category, date_trunc('month', review_date)::DATE AS review_month, count(*) AS reviews, avg(stars) AS mean_stars,
    mean_stars - lag(mean_stars) OVER (PARTITION BY category ORDER BY review_month) AS stars_change
FROM counted_reviews JOIN business_categories USING (business_id) GROUP BY category, review_month
