-- All homes ranked by their lines.
SELECT
    location,
    count(DISTINCT handle) AS n_residents,
    count(DISTINCT handle) FILTER (line IS NOT NULL) AS n_authors,
    count(line) AS n_tweets,
    rank() OVER (ORDER BY count(line) DESC) AS rank,
    count(line) / nullif(sum(count(line)) OVER (), 0) AS share
FROM homes
LEFT JOIN parsed_tweets USING (handle)
GROUP BY location
