-- Totals and averages over every pair of a tweet line and a cohort line of the same handle.
SELECT
    count(DISTINCT handle) AS n_users,
    count(*) AS n_tweets,
    coalesce(sum(n_alnum_words), 0)::BIGINT AS n_words,
    n_tweets // nullif(n_users, 0) AS avg_tweets,
    n_words // nullif(n_tweets, 0) AS avg_words
FROM parsed_tweets
JOIN parsed_profiles USING (handle)
WHERE in_cohort
