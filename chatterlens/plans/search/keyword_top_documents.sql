-- The ten documents with the most tokens that hold each term.
WITH tokens AS (
    SELECT doc_id, token, lower(token) AS lowered, count(*) AS n
    FROM (SELECT doc_id, unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS token FROM documents)
    GROUP BY ALL
)
SELECT
    term,
    case_sensitive,
    (row_number() OVER by_use)::INT AS rank,
    doc_id,
    sum(n)::BIGINT AS n_tokens
FROM tokens
JOIN distinct_terms ON contains(if(case_sensitive, token, lowered), term)
GROUP BY term, case_sensitive, doc_id
WINDOW by_use AS (PARTITION BY term, case_sensitive ORDER BY sum(n) DESC, doc_id)
QUALIFY rank <= 10
