-- The last line for each of the ten highest favourite counts.
SELECT
    (row_number() OVER (ORDER BY favs DESC))::INT AS rank,
    favs,
    max(line_id) AS line_id,
    arg_max(handle, line_id) AS handle,
    arg_max(line, line_id) AS tweet_line
FROM rankable_tweets
GROUP BY favs
QUALIFY rank <= 10
