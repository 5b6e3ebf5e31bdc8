WITH visits AS (
    SELECT business_id, user_id, count(*) OVER (PARTITION BY business_id) AS audience
    FROM current_reviews WHERE user_id IS NOT NULL GROUP BY business_id, user_id
), pairs AS (
    SELECT a.business_id, b.business_id AS other_business_id, count(*) AS shared_reviewers,
        shared_reviewers / (a.audience + b.audience - shared_reviewers) AS similarity
    FROM visits a JOIN visits b ON a.user_id = b.user_id AND a.business_id <> b.business_id
    GROUP BY a.business_id, a.audience, b.business_id, b.audience HAVING shared_reviewers >= 3
)
SELECT business_id, (row_number() OVER (
        PARTITION BY business_id ORDER BY similarity DESC, shared_reviewers DESC, other_business_id
    ))::INT AS place,
    other_business_id, shared_reviewers, similarity
FROM pairs QUALIFY place <= 10
