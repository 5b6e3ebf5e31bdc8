SELECT DISTINCT business_id, review_date,
    count(*) OVER recent AS reviews_90d, avg(stars) OVER recent AS mean_stars_90d,
    count(*) OVER to_date AS reviews_to_date, avg(stars) OVER to_date AS mean_stars_to_date
FROM counted_reviews WHERE business_id IS NOT NULL
WINDOW to_date AS (PARTITION BY business_id ORDER BY review_date),
    recent AS (PARTITION BY business_id ORDER BY review_date RANGE INTERVAL 89 DAYS PRECEDING)
