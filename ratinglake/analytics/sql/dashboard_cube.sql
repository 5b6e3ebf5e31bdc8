WITH facts AS (
    SELECT r.*, state, year(review_date)::INT AS review_year
    FROM counted_reviews r LEFT JOIN current_businesses USING (business_id)
)
SELECT coalesce(nullif(concat_ws(',',
        CASE WHEN grouping(state) = 0 THEN 'state' END,
        CASE WHEN grouping(review_year) = 0 THEN 'review_year' END,
        CASE WHEN grouping(stars) = 0 THEN 'stars' END), ''), 'total') AS grouped_by,
    state, review_year, stars, count(*) AS reviews, count(DISTINCT user_id) AS reviewers,
    count(DISTINCT business_id) AS businesses, avg(stars) AS mean_stars,
    sum(coalesce(useful, 0))::BIGINT AS useful_sum, sum(coalesce(funny, 0))::BIGINT AS funny_sum,
    sum(coalesce(cool, 0))::BIGINT AS cool_sum
FROM facts GROUP BY CUBE (state, review_year, stars) HAVING count(*) > 0
