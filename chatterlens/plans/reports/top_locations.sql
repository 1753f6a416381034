-- The greatest location for each of the five highest line counts.
SELECT max(location) AS location, n_tweets
FROM (SELECT location, count(*) AS n_tweets FROM location_bins GROUP BY location)
GROUP BY n_tweets
ORDER BY n_tweets DESC
LIMIT 5
