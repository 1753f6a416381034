-- Each sanitised tweet line under its author's home.
SELECT line_id, location, regexp_replace(line, '[^A-Za-z0-9, ]', '', 'g') AS text
FROM parsed_tweets
JOIN homes USING (handle)
