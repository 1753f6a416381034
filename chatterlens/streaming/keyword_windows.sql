-- The tokens that hold each term, in hours that start every half hour.
SELECT
    time_bucket(INTERVAL 30 MINUTE, created) - to_minutes(earlier) AS window_start,
    term,
    case_sensitive,
    count(*) AS n
FROM tweet_term_matches, (VALUES (0), (30)) AS windows (earlier)
GROUP BY ALL
