-- The root and depth of every tweet.
WITH RECURSIVE tweets AS (
    SELECT tweet_id, first(reply_to ORDER BY line_id) AS reply_to
    FROM real_tweets
    WHERE tweet_id IS NOT NULL
    GROUP BY tweet_id
),
parents AS MATERIALIZED (
    SELECT child.tweet_id, parent.tweet_id AS parent_id
    FROM tweets AS child
    LEFT JOIN tweets AS parent
        ON parent.tweet_id = child.reply_to AND parent.tweet_id < child.tweet_id
),
traced AS (
    SELECT tweet_id, tweet_id AS root_id, 0 AS depth FROM parents WHERE parent_id IS NULL
    UNION ALL
    SELECT parents.tweet_id, root_id, depth + 1
    FROM parents
    JOIN traced ON parent_id = traced.tweet_id
)
SELECT *, count(*) OVER (PARTITION BY root_id) AS thread_size FROM traced
