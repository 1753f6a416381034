-- Each handle's first and last follower counts, and its tweets between them.
WITH counted AS (
    SELECT
        handle,
        min(load_date) AS first_load,
        max(load_date) AS last_load,
        first(followers ORDER BY load_date, line_id DESC) AS first_followers,
        last(followers ORDER BY load_date, line_id) AS last_followers,
        last_followers - first_followers AS growth
    FROM real_profiles
    WHERE followers >= 0
    GROUP BY handle
)
SELECT counted.*, count(day) AS n_tweets
FROM counted
LEFT JOIN dated_tweets AS t ON t.handle = counted.handle AND day >= first_load AND day < last_load
WHERE first_load < last_load
GROUP BY ALL
