-- The tweets that hold each term per location and week, and their share of all tweets there.
WITH located AS (
    SELECT
        line_id,
        location,
        date_trunc('week', day)::DATE AS week,
        count(*) OVER (PARTITION BY location, date_trunc('week', day)) AS all_tweets
    FROM dated_tweets
    JOIN homes USING (handle)
)
SELECT
    term, case_sensitive, location, week,
    count(DISTINCT line_id) AS n_tweets,
    n_tweets / any_value(all_tweets) AS share
FROM tweet_term_matches
JOIN located USING (line_id)
GROUP BY term, case_sensitive, location, week
