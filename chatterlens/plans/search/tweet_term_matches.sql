-- One row per token of a dated tweet and term that the token holds.
WITH tokens AS (
    SELECT line_id, handle, created, unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS token
    FROM dated_tweets
)
SELECT line_id, handle, created, term, case_sensitive
FROM (SELECT *, lower(token) AS lowered FROM tokens)
JOIN distinct_terms ON contains(if(case_sensitive, token, lowered), term)
