-- The Georgia cohort's totals and averages for each day.
SELECT
    day,
    count(DISTINCT handle) AS n_users,
    count(*) AS n_tweets,
    sum(n_alnum_words)::BIGINT AS n_words,
    n_tweets // n_users AS avg_tweets,
    n_words // n_tweets AS avg_words
FROM dated_tweets
JOIN parsed_profiles USING (handle)
WHERE in_cohort
GROUP BY day
