-- Each handle's runs of tweets that are at most thirty minutes apart.
WITH gaps AS (
    SELECT *, created - lag(created) OVER (PARTITION BY handle ORDER BY created) AS gap
    FROM dated_tweets
),
numbered AS (
    SELECT
        *,
        count(*) FILTER (gap > INTERVAL 30 MINUTE) OVER (PARTITION BY handle ORDER BY created)
            AS session
    FROM gaps
)
SELECT
    handle,
    min(created) AS session_start,
    max(created) AS session_end,
    count(*) AS n_tweets,
    sum(len(words))::BIGINT AS n_words
FROM numbered
GROUP BY handle, session
