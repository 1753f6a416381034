-- Every author's totals, home and cohort mark.
SELECT
    handle,
    count(*) AS n_tweets,
    sum(len(words))::BIGINT AS n_words,
    sum(n_alnum_words)::BIGINT AS n_alnum_words,
    sum(favs)::BIGINT AS total_favs,
    max(favs) AS max_favs,
    min(created) AS first_tweet,
    max(created) AS last_tweet,
    count(DISTINCT created::DATE) AS active_days,
    location,
    handle IN (SELECT handle FROM parsed_profiles WHERE in_cohort) AS in_cohort
FROM real_tweets
LEFT JOIN homes USING (handle)
GROUP BY handle, location
