-- The per-user summary over distinct dump lines.
SELECT
    user_id,
    count(*) AS n_posts,
    min(created) AS first_post,
    max(created) AS last_post,
    sum(length)::BIGINT AS total_length,
    total_length // n_posts AS avg_length
FROM (SELECT DISTINCT line, user_id, created, length FROM real_posts)
GROUP BY user_id
