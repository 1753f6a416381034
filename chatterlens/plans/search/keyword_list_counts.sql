-- The tokens and lines of the free text that hold each term.
SELECT term, case_sensitive, count(*) AS n_tokens, count(DISTINCT line_id) AS n_lines
FROM (SELECT line_id, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS token FROM text_lines)
JOIN distinct_terms ON contains(if(case_sensitive, token, lower(token)), term)
GROUP BY ALL
