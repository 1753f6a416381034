-- Each handle's activity on each day.
SELECT
    day,
    handle,
    count(*) AS n_tweets,
    sum(len(words))::BIGINT AS n_words,
    count(*) FILTER (load_date > day) AS n_late,
    max(load_date) AS last_load
FROM dated_tweets
GROUP BY ALL
