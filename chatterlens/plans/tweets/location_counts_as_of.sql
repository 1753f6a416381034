-- Tweets by the location that their author had last given.
WITH placed AS (
    SELECT handle, p.location, homes.location AS home
    FROM dated_tweets AS t
    JOIN parsed_profiles AS p USING (handle)
    JOIN homes USING (handle)
    WHERE p.location IS NOT NULL AND p.load_date <= t.day
    QUALIFY row_number() OVER (PARTITION BY t.line_id ORDER BY p.load_date DESC, p.line_id DESC) = 1
)
SELECT
    location,
    count(*) AS n_tweets,
    count(DISTINCT handle) AS n_handles,
    count(*) FILTER (location <> home) AS n_moved
FROM placed
GROUP BY location
