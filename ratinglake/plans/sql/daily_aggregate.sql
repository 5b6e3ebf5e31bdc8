SELECT review_date, business_id, count(*) AS reviews, sum(stars)::BIGINT AS star_sum, avg(stars) AS mean_stars,
    sum(coalesce(useful, 0))::BIGINT AS useful_sum, sum(coalesce(funny, 0))::BIGINT AS funny_sum,
    sum(coalesce(cool, 0))::BIGINT AS cool_sum
FROM counted_reviews GROUP BY review_date, business_id
