-- The tweet lines that compete in rankings by favourites.
SELECT *
FROM parsed_tweets
WHERE handle NOT IN ('', 'handle') AND text NOT IN ('', 'Tweet') AND favs IS NOT NULL
