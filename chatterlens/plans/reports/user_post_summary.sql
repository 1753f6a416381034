-- Each user's posts, their span and their average length.
SELECT
    user_id,
    count(*) AS n_posts,
    min(created) AS first_post,
    max(created) AS last_post,
    sum(length)::BIGINT // count(*) AS avg_length
FROM real_posts
GROUP BY user_id
