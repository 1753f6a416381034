-- The greatest location for each of a day's five highest tweet counts.
SELECT
    day,
    (row_number() OVER (PARTITION BY day ORDER BY n_tweets DESC))::INT AS rank,
    max(location) AS location,
    n_tweets
FROM (
    SELECT day, location, count(*) AS n_tweets
    FROM dated_tweets
    JOIN homes USING (handle)
    GROUP BY ALL
)
GROUP BY day, n_tweets
QUALIFY rank <= 5
