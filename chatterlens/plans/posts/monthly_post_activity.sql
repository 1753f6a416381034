-- Each month's posts, users and newcomers.
SELECT
    month,
    count(*) FILTER (type_id = '1') AS n_questions,
    count(*) FILTER (type_id = '2') AS n_responses,
    count(*) FILTER (label IS NULL) AS n_other,
    count(DISTINCT user_id) AS n_users,
    count(DISTINCT user_id) FILTER (month = first_month) AS n_new_users,
    (sum(n_new_users) OVER (ORDER BY month))::BIGINT AS total_users
FROM (SELECT *, min(month) OVER (PARTITION BY user_id) AS first_month FROM real_posts)
GROUP BY month
