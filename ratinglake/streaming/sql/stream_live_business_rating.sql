SELECT business_id, count(*) AS reviews, sum(stars)::BIGINT AS star_sum, avg(stars) AS mean_stars,
    count(*) FILTER (stars <= 2) AS negative
FROM rated_reviews WHERE business_id IS NOT NULL GROUP BY business_id
