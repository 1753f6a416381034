-- The share of each month's newcomers who post in each later month.
WITH posts AS (
    SELECT user_id, month, min(month) OVER (PARTITION BY user_id) AS cohort_month FROM real_posts
),
cohorts AS (SELECT cohort_month, count(DISTINCT user_id) AS cohort_size FROM posts GROUP BY 1)
SELECT
    cohort_month,
    date_diff('month', cohort_month, month)::INT AS month_offset,
    count(DISTINCT user_id) AS n_users,
    cohort_size,
    n_users / cohort_size AS retention
FROM posts
JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, month, cohort_size
