WITH activity AS (
    SELECT user_id, review_date, date_trunc('month', min(review_date) OVER (PARTITION BY user_id))::DATE AS cohort_month
    FROM current_reviews WHERE user_id IS NOT NULL AND review_date IS NOT NULL
), cohorts AS (
    SELECT cohort_month, count(DISTINCT user_id) AS cohort_users FROM activity GROUP BY cohort_month
)
SELECT cohort_month, date_diff('month', cohort_month, review_date)::INT AS months_since, cohort_users,
    count(DISTINCT user_id) AS active_users, active_users / cohort_users AS retention
FROM activity JOIN cohorts USING (cohort_month) GROUP BY cohort_month, months_since, cohort_users
