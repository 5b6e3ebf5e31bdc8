WITH businesses AS (
    SELECT business_id, coalesce(state_name, state) AS state, categories
    FROM decoded_businesses LEFT JOIN state_names USING (state)
    WHERE business_id IS NOT NULL AND latitude IS NOT NULL AND categories IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY business_id ORDER BY sent_at DESC, topic_partition DESC, topic_offset DESC
    ) = 1
), reviews AS (
    SELECT business_id, stars,
        CASE WHEN strftime(try_cast(date AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = date
            THEN date_trunc('month', try_cast(date AS TIMESTAMP))::DATE END AS review_month
    FROM decoded_reviews
    WHERE review_id IS NOT NULL
    QUALIFY stars BETWEEN 1 AND 5 AND row_number() OVER (
        PARTITION BY review_id ORDER BY sent_at DESC, topic_partition DESC, topic_offset DESC
    ) = 1
), counted AS (
    SELECT 'sentiment' AS report, state AS subject, NULL::DATE AS review_month, NULL::VARCHAR AS ranked_in, stars
    FROM reviews LEFT JOIN businesses USING (business_id)
    UNION ALL
    SELECT 'performance', business_id, NULL, state, stars FROM reviews JOIN businesses USING (business_id)
    UNION ALL
    SELECT 'trends', unnest(list_distinct([c FOR c IN string_split(categories, ', ') IF c <> ''])),
        review_month, NULL, stars
    FROM reviews JOIN businesses USING (business_id)
    WHERE review_month IS NOT NULL
)
SELECT report, subject, review_month, count(*) AS reviews, avg(stars) AS mean_stars,
    count(*) FILTER (stars >= 4) AS positive, count(*) FILTER (stars <= 2) AS negative,
    CASE WHEN report = 'performance' THEN row_number() OVER (
        PARTITION BY report, ranked_in ORDER BY sum(stars) / count(*) DESC, count(*) DESC, subject
    )::INT END AS state_rank
FROM counted
GROUP BY report, subject, review_month, ranked_in
