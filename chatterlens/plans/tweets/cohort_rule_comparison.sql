-- The Georgia report under each way of choosing and counting its members.
WITH marked AS (
    SELECT searched, handle, row_number() OVER (PARTITION BY searched, handle) AS listing
    FROM parsed_profiles, (VALUES ('line'), ('location_raw')) AS choices (searched)
    WHERE regexp_matches(if(searched = 'line', line, location_raw), 'GA|Georgia')
)
SELECT
    searched,
    counted_once,
    count(DISTINCT handle) AS n_users,
    count(*) AS n_tweets,
    sum(n_alnum_words)::BIGINT AS n_words,
    n_tweets // n_users AS avg_tweets,
    n_words // n_tweets AS avg_words
FROM marked
JOIN parsed_tweets USING (handle)
JOIN (VALUES (false), (true)) AS countings (counted_once) ON listing = 1 OR NOT counted_once
GROUP BY searched, counted_once
