-- The last line for each of a location's ten highest favourite counts.
SELECT
    location,
    (dense_rank() OVER (PARTITION BY location ORDER BY favs DESC))::INT AS rank,
    favs, line_id, handle, text
FROM rankable_tweets
JOIN homes USING (handle)
QUALIFY rank <= 10 AND line_id = max(line_id) OVER (PARTITION BY location, favs)
