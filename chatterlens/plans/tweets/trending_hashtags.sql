-- Each day's ten hashtags whose users grew most.
WITH daily AS (
    SELECT day, hashtag, count(DISTINCT handle) AS n
    FROM (SELECT day, handle, unnest(hashtags) AS hashtag FROM dated_tweets)
    GROUP BY ALL
),
compared AS (
    SELECT
        today.day,
        today.hashtag,
        today.n AS n_handles,
        coalesce(earlier.n, 0) AS previous_handles,
        n_handles - previous_handles AS growth
    FROM daily AS today
    LEFT JOIN daily AS earlier ON earlier.hashtag = today.hashtag AND earlier.day = today.day - 1
)
SELECT
    day,
    (row_number() OVER (PARTITION BY day ORDER BY growth DESC, hashtag))::INT AS rank,
    hashtag, n_handles, previous_handles, growth
FROM compared
WHERE growth > 0
QUALIFY rank <= 10
