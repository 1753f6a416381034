-- The spread of each user's post lengths.
SELECT
    user_id,
    count(*) AS n_posts,
    min(length) AS min_length,
    median(length) AS median_length,
    max(length) AS max_length,
    stddev_samp(length) AS stddev_length
FROM real_posts
GROUP BY user_id
