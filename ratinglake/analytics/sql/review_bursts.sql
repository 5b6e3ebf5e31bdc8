SELECT business_id, review_date, count(*) AS reviews,
    coalesce(sum(count(*)) OVER (
        PARTITION BY business_id ORDER BY review_date
        RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING
    ), 0)::BIGINT AS prior_reviews,
    avg(stars) AS mean_stars, count(*) FILTER (stars IN (1, 5)) / count(*) AS extreme_share
FROM counted_reviews WHERE business_id IS NOT NULL GROUP BY business_id, review_date
QUALIFY reviews >= 5 AND 28 * reviews >= 5 * prior_reviews
