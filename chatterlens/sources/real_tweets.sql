-- The tweet lines that have an author and some text.
SELECT * FROM parsed_tweets WHERE text <> '' AND handle NOT IN ('', 'Handle')
