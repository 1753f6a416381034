-- The handles at, below and above each tweet count.
WITH histogram AS (
    SELECT tweet_count, count(*) AS n_handles, sum(tweet_count) AS tweets
    FROM handle_totals
    GROUP BY tweet_count
)
SELECT
    tweet_count,
    n_handles,
    (sum(n_handles) OVER (ORDER BY tweet_count) - n_handles)::BIGINT AS handles_below,
    (sum(n_handles) OVER (ORDER BY tweet_count DESC) - n_handles)::BIGINT AS handles_above,
    (sum(tweets) OVER (ORDER BY tweet_count DESC) - tweets) / nullif(sum(tweets) OVER (), 0)
        AS tweet_share_above
FROM histogram
