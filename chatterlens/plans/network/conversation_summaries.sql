-- The starter, size, depth and span of each conversation of several tweets.
WITH first_lines AS (
    SELECT * FROM real_tweets QUALIFY line_id = min(line_id) OVER (PARTITION BY tweet_id)
)
SELECT
    root_id,
    any_value(handle) FILTER (depth = 0) AS starter,
    count(*) AS n_tweets,
    count(DISTINCT handle) AS n_handles,
    max(depth) AS max_depth,
    min(created) AS first_at,
    max(created) AS last_at
FROM reply_threads
JOIN first_lines USING (tweet_id)
WHERE thread_size > 1
GROUP BY root_id
